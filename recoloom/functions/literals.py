"""Helpers for literals that are too large to build element by element."""

import json
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def array_literal(values: Iterable, element_type: str) -> Column:
    """Build an array literal. Unlike ``lit``, this avoids a JVM call and a plan node per element."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
