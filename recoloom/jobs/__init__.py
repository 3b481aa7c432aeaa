"""Batch jobs that read from and write to directories. Each job is safe to rerun."""
