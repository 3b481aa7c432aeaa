"""Detect credentials in text and use ownership counts to distinguish live secrets from examples.

Regex patterns find candidates. Distinct repositories and owners are then counted per value hash
over the whole corpus: a value shared by many owners was copied from a tutorial, while a value with
only one or two owners is probably live. Only hashes leave the task that read the text, never the
values. Only built-in Spark expressions are used.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    contains,
    count,
    exists,
    isnull,
    length,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    unhex,
    when,
    zeroifnull,
)

from recoloom.llm.corpus import row_key, sanitize_text, with_findings
from recoloom.llm.expressions import let
from recoloom.operators.joins import join_dimension
from recoloom.operators.lineage import materialize


class Detector(NamedTuple):
    """A rule for leftmost non-overlapping regex matches whose ``value_group`` has at least ``min_length`` characters.

    Matches of a ``tentative`` detector are reported only if they look live. Texts containing none of the
    ``needles`` substrings can't match and are skipped.
    """

    kind: str
    pattern: str
    value_group: int = 0
    min_length: int = 0
    tentative: bool = False
    needles: Sequence[str] = ("",)


# Token prefixes used by well-known services.
VENDOR_PREFIXES = (
    "ghp_",
    "gho_",
    "ghs_",
    "glpat-",
    "xoxb-",
    "xoxp-",
    "sk_live_",
    "AIza",
    "npm_",
)
DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*+[:=]\x20*+["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        min_length=8,
        needles=(":", "="),
    ),
    Detector("access", r"AKIA[A-Z0-9]{12,}+"),
    Detector("hex", r"[0-9a-f]{32,}+"),
    Detector(
        "vendor_token",
        rf"(?<![\w-])(?:{'|'.join(VENDOR_PREFIXES)})[\w-]{{20,}}+",
        tentative=True,
        needles=VENDOR_PREFIXES,
    ),
    Detector(
        "jwt",
        r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{16,}+",
        tentative=True,
        needles=["eyJ"],
    ),
    Detector("bearer", r"Bearer ([\w+/.=-]{20,}+)", value_group=1, tentative=True),
    Detector(
        "url_password",
        r"://[^\s:/@]++:([^\s/@]{6,}+)@",
        value_group=1,
        tentative=True,
        needles=["://"],
    ),
    Detector(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([\w+/=\s]{64,}+)(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
        value_group=1,
        tentative=True,
    ),
)
PLACEHOLDER_PATTERN = (
    r"(?i)example|change_?me|placeholder|dummy|redacted|^your[_-]|x{6}|^(.)\1*+$"
)


@dataclass(frozen=True)
class ScanConfig:
    """Detectors, input columns, and the minimum owner and repository counts that classify a value as an example."""

    doc_id: str = "doc_id"
    text: str = "text"
    owner: str = "source"
    repository: str = "doc_id"
    example_owners: int = 3
    example_repositories: int = 5
    detectors: Sequence[Detector] = DETECTORS


def _find_matches(text: Column, detector: Detector) -> Column:
    """Return each match with the ``gap`` since the previous match, from which its offset is derived."""

    def with_gaps(matches: Column) -> Column:
        gaps = F.slice(split(text, detector.pattern), 1, size(matches))
        values = regexp_extract_all(text, lit(detector.pattern), detector.value_group)
        zipped = arrays_zip(gaps, matches, values).cast(
            "array<struct<gap: string, match: string, value: string>>"
        )
        return when(size(matches) > 0, zipped)

    may_match = exists(
        lit(list(detector.needles)), lambda needle: contains(text, needle)
    )
    return when(
        may_match, let(regexp_extract_all(text, lit(detector.pattern), 0), with_gaps)
    )


def _find_candidates(docs: DataFrame, config: ScanConfig) -> DataFrame:
    """Return one row per match, with lengths instead of text. ``value_hash`` is null if the value is too short."""
    ownership_cols = col(config.owner).cast("string").alias("owner"), col(
        config.repository
    ).cast("string").alias("repository")
    matches = let(
        sanitize_text(config.text),
        lambda text: array(
            *(_find_matches(text, detector) for detector in config.detectors)
        ),
    )
    key = row_key(config.doc_id, config.text).alias("key")
    per_detector = docs.select(
        key, *ownership_cols, posexplode(matches).alias("detector", "matches")
    )
    per_match = per_detector.select(
        "key",
        "owner",
        "repository",
        "detector",
        posexplode("matches").alias("number", "hit"),
    )
    min_length = lit([detector.min_length for detector in config.detectors])[
        col("detector")
    ]
    return per_match.withColumns(
        {
            "gap_chars": length("hit.gap"),
            "chars": length("hit.match"),
            "gap_bytes": octet_length("hit.gap"),
            "bytes": octet_length("hit.match"),
            "value_hash": when(
                length("hit.value") >= min_length, unhex(sha2("hit.value", 256))
            ),
            "placeholder": col("hit.value").rlike(PLACEHOLDER_PATTERN),
        }
    ).drop("hit")


def _ownership_counts(candidates: DataFrame) -> DataFrame:
    """Compute ``n_owners`` and ``n_repositories`` per value, aggregating in stages to avoid hot keys."""
    ownership = (
        candidates.select("value_hash", "owner", "repository")
        .dropna(subset="value_hash")
        .distinct()
    )
    per_owner = ownership.groupBy("value_hash", "owner").count()
    return per_owner.groupBy("value_hash").agg(
        count("*").alias("n_owners"), F.sum("count").alias("n_repositories")
    )


def _classify_spans(docs: DataFrame, config: ScanConfig) -> DataFrame:
    """Return the spans to report, each with its code point offsets, byte offsets and ``verdict``."""
    candidates = materialize(_find_candidates(docs, config))
    running_window = Window.partitionBy("key", "detector").orderBy("number")
    end_offsets = {
        "end": F.sum(col("gap_chars") + col("chars")).over(running_window).cast("int"),
        "byte_end": F.sum(col("gap_bytes") + col("bytes"))
        .over(running_window)
        .cast("int"),
    }
    with_offsets = (
        candidates.drop("owner", "repository").distinct().withColumns(end_offsets)
    )
    is_example = (col("n_owners") >= config.example_owners) & (
        col("n_repositories") >= config.example_repositories
    )
    spans = join_dimension(
        with_offsets, _ownership_counts(candidates), "value_hash", "inner"
    ).withColumns(
        {
            "kind": lit([detector.kind for detector in config.detectors])[
                col("detector")
            ],
            "start": col("end") - col("chars"),
            "byte_start": col("byte_end") - col("bytes"),
            "verdict": when(col("placeholder"), "placeholder")
            .when(is_example, "example")
            .otherwise("live"),
        }
    )
    is_tentative = lit([detector.tentative for detector in config.detectors])[
        col("detector")
    ]
    return spans.filter(~is_tentative | (col("verdict") == "live"))


def find_secrets(docs: DataFrame, config: ScanConfig = ScanConfig()) -> DataFrame:
    """Add ``secrets``: full-match spans sorted by ``start`` and detector, in code points with an exclusive ``end``.

    Each span has its ``kind``, the ``n_owners`` and ``n_repositories`` that share its value, and a ``verdict``:
    ``placeholder`` if the value matches the placeholder pattern, ``example`` if it is widely copied, else ``live``.

    Null and empty texts have no spans, and texts are never truncated. Null owners count as one owner, and
    an owner's null repositories count as one repository. Duplicate rows get the same spans and count once.
    Other columns are preserved unless an output column has the same name. Empty input returns no rows.
    """
    entry = struct(
        "start", "detector", "end", "kind", "verdict", "n_owners", "n_repositories"
    )
    spans = transform(
        sort_array(collect_list(entry)), lambda span: span.dropFields("detector")
    )
    findings = _classify_spans(docs, config).groupBy("key").agg(spans.alias("spans"))

    def add_secrets(df: DataFrame, finding: Column) -> DataFrame:
        return df.withColumn("secrets", coalesce(finding["spans"], array()))

    return with_findings(
        docs, row_key(config.doc_id, config.text), findings, add_secrets
    )


def redact_secrets(
    docs: DataFrame,
    config: ScanConfig = ScanConfig(),
    verdicts: Sequence[str] = ("live",),
    marker: str = "[SECRET]",
    derived: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Replace the spans from :func:`find_secrets` whose verdict is in ``verdicts`` with ``marker``.

    Overlapping or adjacent spans share one marker. All rows are kept, and other texts, including nulls, are unchanged.
    Columns that are ``derived`` from the text are recomputed in the redacted rows.
    """
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("byte_start", "byte_end")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    spans = _classify_spans(docs, config).filter(col("verdict").isin(*verdicts))
    spans = spans.withColumn("cleared", F.max("byte_end").over(preceding_window))
    gap = struct(zeroifnull("cleared").alias("start"), col("byte_start").alias("end"))
    starts_new_span = isnull("cleared") | (col("byte_start") > col("cleared"))
    findings = spans.groupBy("key").agg(
        sort_array(collect_list(when(starts_new_span, gap))).alias("pieces"),
        F.max("byte_end").alias("tail"),
    )

    def redact(df: DataFrame, finding: Column) -> DataFrame:
        # Slicing bytes takes constant time, while slicing a string scans its characters from the start.
        def rebuild_text(raw_bytes: Column) -> Column:
            segments = transform(
                finding["pieces"],
                lambda span: substring(
                    raw_bytes, span["start"] + 1, span["end"] - span["start"]
                ),
            )
            return array_join(
                array_append(segments, substr(raw_bytes, finding["tail"] + 1)).cast(
                    "array<string>"
                ),
                marker,
            )

        redacted = let(sanitize_text(config.text).cast("binary"), rebuild_text)
        for name, value in {config.text: redacted, **(derived or {})}.items():
            df = df.withColumn(name, when(finding.isNull(), col(name)).otherwise(value))
        return df

    return with_findings(
        docs, row_key(config.doc_id, config.text), findings, redact, sift=True
    )
