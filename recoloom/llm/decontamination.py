"""Detect benchmark contamination in training documents using winnowing (Schleimer, Wilkerson and Aiken, 2003).

The minimum k-gram hash in each sliding window of words is selected as its fingerprint. Two texts
that share a full window select the same k-gram, so there are no false negatives even though fewer
than a third of the k-grams are looked up. Each fingerprint match is expanded to the surrounding
windows, which are then compared exactly. Only built-in Spark expressions are used.
"""

from collections import defaultdict
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_set,
    concat_ws,
    conv,
    explode,
    inline,
    least,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    translate,
    when,
    xxhash64,
)

from recoloom.llm.corpus import join_findings, row_key, sanitize_text, with_findings
from recoloom.llm.expressions import (
    covered_positions,
    ngram_hashes,
    hash_part,
    ngram_position,
    split_into_runs,
    sliding_reduce,
)
from recoloom.llm.sieve import JoinPrefilter
from recoloom.operators.joins import join_dimension
from recoloom.operators.lineage import materialize, with_column_once

WINDOW_WORDS = 10
GRAM_WORDS = 5
# Matches digits, ASCII letters and all non-ASCII characters.
WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
# Including the phrase in the join key avoids fan-out when many distinct windows share a k-gram.
WINDOW_KEY = ["fingerprint", "phrase"]


class WinnowingLevel(NamedTuple):
    """Parameters guaranteed to detect any match of ``span`` consecutive words, and thus windows of the given ``lengths``."""

    span: int
    gram: int
    lengths: list[int]

    def minima(self, words: Column) -> Column:
        """Return the minimum k-gram hash of each ``span``-word window, with its position in the low bits."""
        hashes = ngram_hashes(words, self.gram)
        if self.span == self.gram:
            return hashes
        return sliding_reduce(
            hashes,
            self.span - self.gram + 1,
            lambda window_hashes, _: least(*window_hashes),
        )

    def extensions(self) -> Column:
        """Return the backward offset (``back``) and ``length`` of each window that could have selected a k-gram."""
        window_specs = [
            (offset, length)
            for offset in range(self.span - self.gram + 1)
            for length in self.lengths
        ]
        return array(
            *(
                struct(lit(offset).alias("back"), lit(length).alias("length"))
                for offset, length in window_specs
            )
        )


def _winnowing_levels(
    lengths: list[int], window: int, gram: int
) -> list[WinnowingLevel]:
    """Group similar item lengths into levels to limit work per text. Items shorter than a window need a smaller span."""
    lengths_by_span = defaultdict(list)
    for length in sorted(lengths) or [window]:
        lengths_by_span[
            window if length == window else 2 ** (length.bit_length() - 1)
        ].append(length)
    return [
        WinnowingLevel(span, min(span, gram), level_lengths)
        for span, level_lengths in lengths_by_span.items()
    ]


def _with_words(df: DataFrame) -> DataFrame:
    words = regexp_extract_all(
        translate("text", ascii_uppercase, ascii_lowercase), lit(WORD_PATTERN), 0
    )
    return with_column_once(df, "words", words).drop("text")


def _fingerprint() -> Column:
    return xxhash64(hash_part(col("minimum"))).alias("fingerprint")


def _phrase(start: Column) -> Column:
    return array_join(F.slice("words", start + 1, col("length")), " ").alias("phrase")


def _item_windows(items: DataFrame, levels: list[WinnowingLevel]) -> DataFrame:
    """Return the distinct (``fingerprint``, ``phrase``, ``item``) rows for all benchmark item windows."""
    length = col("length")
    minima = coalesce(
        *(
            when(length.isin(level.lengths), level.minima(col("words")))
            for level in levels
        )
    )
    windows = items.select(
        "*",
        posexplode(F.slice(minima, 1, size("words") - length + 1)).alias(
            "at", "minimum"
        ),
    )
    return windows.select(_fingerprint(), _phrase(col("at")), "item").distinct()


def _document_fingerprints(docs: DataFrame, levels: list[WinnowingLevel]) -> DataFrame:
    minima_by_level = array(
        *(array_distinct(level.minima(col("words"))) for level in levels)
    )
    per_level = docs.select(
        "key", "words", posexplode(minima_by_level).alias("level", "minima")
    )
    exploded = per_level.withColumn("minimum", explode("minima"))
    return exploded.select(
        "key",
        "words",
        "level",
        ngram_position(col("minimum")).alias("at"),
        _fingerprint(),
    )


def _find_candidate_windows(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int,
    gram: int,
    doc_id: str,
    text: str,
) -> tuple[DataFrame, DataFrame]:
    """Return the document windows around fingerprint matches (with ``key`` and ``span``) and the benchmark windows."""
    items = _with_words(
        benchmark.select(
            col("item_id").cast("string").alias("item"),
            sanitize_text("text").alias("text"),
        )
    )
    items = items.withColumn("length", least(size("words"), lit(window))).filter(
        col("length") > 0
    )
    levels = _winnowing_levels(
        [row.length for row in items.select("length").distinct().collect()],
        window,
        gram,
    )
    item_windows = materialize(_item_windows(items, levels))

    tokenized = _with_words(
        docs.select(
            row_key(doc_id, text).alias("key"), sanitize_text(text).alias("text")
        )
    )
    hits = JoinPrefilter(item_windows, col("fingerprint")).suspects(
        _document_fingerprints(tokenized, levels)
    )
    expanded = hits.select(
        "*", inline(array(*(level.extensions() for level in levels))[col("level")])
    )
    start = col("at") - col("back")
    end = start + col("length")
    candidates = expanded.filter((start >= 0) & (end <= size("words"))).select(
        "key",
        "fingerprint",
        _phrase(start),
        struct(start.alias("start"), end.alias("end")).alias("span"),
    )
    return candidates, item_windows


def _with_item_set_digest(item_windows: DataFrame) -> DataFrame:
    """Return one row per window, with an order-independent ``item_set`` digest of the items that contain it."""
    digest = sha2("item", 256)
    sums = (
        F.sum(conv(substring(digest, start, 16), 16, 10).cast("decimal(28, 0)"))
        for start in (1, 17)
    )
    return item_windows.groupBy(*WINDOW_KEY).agg(
        concat_ws(":", *sums).alias("item_set")
    )


def _find_contamination(candidates: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return the ``key``, matched word positions (``hit``) and matched ``items`` of each contaminated document.

    To avoid a many-to-many join on passages shared by many items and documents, item-set digests are
    collected per document and then resolved to items once per distinct combination of digests.
    """
    item_sets = _with_item_set_digest(item_windows)
    matches_by_doc = join_dimension(candidates, item_sets, WINDOW_KEY, "inner").groupBy(
        "key"
    )
    hit_positions = covered_positions(collect_set("span"))
    digests = sort_array(collect_set("item_set"))
    contaminated = materialize(
        matches_by_doc.agg(hit_positions.alias("hit"), digests.alias("item_sets"))
    )

    set_members = (
        join_dimension(item_windows, item_sets, WINDOW_KEY, "inner")
        .select("item_set", "item")
        .distinct()
    )
    combination_key = sha2(array_join("item_sets", ","), 256).alias("mix")
    combinations = (
        contaminated.select(combination_key, "item_sets")
        .distinct()
        .select("mix", explode("item_sets").alias("item_set"))
    )
    members_by_combination = join_dimension(
        combinations, set_members, "item_set", "inner"
    ).groupBy("mix")
    items = members_by_combination.agg(sort_array(collect_set("item")).alias("items"))
    return join_dimension(
        contaminated.select("key", "hit", combination_key), items, "mix", "inner"
    ).drop("mix")


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = GRAM_WORDS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Annotate each document with the passages that match ``window`` consecutive words of a benchmark item.

    ``benchmark`` must have ``item_id`` and ``text``. Shorter items count as a single window, and items with
    no words never match. Tokenization lowercases only A-Z and treats ASCII punctuation as a separator.

    Adds ``n_words``, ``n_hit``, ``passages`` (runs of matched words, as ``first`` position and ``length``),
    ``item_ids`` (sorted as strings) and ``contaminated``. Null and empty texts have no words, and texts
    are never truncated. Duplicate documents get the same result, and duplicate items count once.
    Items with a null ID flag documents but are not listed, and an empty benchmark matches nothing.
    Existing columns are preserved unless an output column has the same name. Empty input returns no rows.
    """
    contaminated = _find_contamination(
        *_find_candidate_windows(docs, benchmark, window, gram, doc_id, text)
    )
    passages = split_into_runs(
        col("hit"),
        lambda previous, position: position == previous + 1,
        lambda first, length: struct(first.alias("first"), length.alias("length")),
    )
    findings = contaminated.select(
        "key", size("hit").alias("n_hit"), passages.alias("passages"), "items"
    )

    def add_result_columns(df: DataFrame, finding: Column) -> DataFrame:
        return df.withColumns(
            {
                "n_hit": coalesce(finding["n_hit"], lit(0)).cast("long"),
                "passages": coalesce(finding["passages"], array()),
                "item_ids": coalesce(finding["items"], array()),
                "contaminated": finding.isNotNull(),
            }
        )

    # Count words before the join so the text column is not shuffled if the caller drops it.
    docs_with_counts = docs.withColumn(
        "n_words", regexp_count(sanitize_text(text), lit(WORD_PATTERN)).cast("long")
    )
    return with_findings(
        docs_with_counts, row_key(doc_id, text), findings, add_result_columns
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = GRAM_WORDS,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop the rows that :func:`find_benchmark_passages` would flag, leaving the rest unchanged."""
    candidates, item_windows = _find_candidate_windows(
        docs, benchmark, window, gram, doc_id, text
    )
    matches = join_dimension(
        candidates, item_windows.select(*WINDOW_KEY).distinct(), WINDOW_KEY, "left_semi"
    )
    return join_findings(
        docs,
        row_key(doc_id, text),
        matches.select("key").distinct(),
        "left_anti",
        sift=True,
    )
