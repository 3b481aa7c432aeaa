"""Core analytics logic, written as DataFrame transformations that are independent of storage paths."""
