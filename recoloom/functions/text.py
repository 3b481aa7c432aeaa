"""Word tokenization and bigram extraction."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    size,
    zip_with,
)

WORD_PATTERN = r"[\p{L}\p{N}_]{2,}"


def words(text: Column, stop_words: Sequence[str]) -> Column:
    """Extract lowercased words of at least two characters, in order, excluding stop words."""
    return F.filter(
        regexp_extract_all(lower(text), lit(WORD_PATTERN), 0),
        lambda word: ~word.isin(*stop_words),
    )


def word_bigrams(tokens: Column) -> Column:
    """Return each pair of adjacent tokens, joined by a space."""
    count = greatest(size(tokens) - 1, lit(0))
    return zip_with(
        F.slice(tokens, 1, count),
        F.slice(tokens, 2, count),
        lambda a, b: concat_ws(" ", a, b),
    )
