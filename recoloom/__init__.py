"""Product recommendations, A/B experiments and service monitoring on Apache Spark."""

__version__ = "0.1.0"
