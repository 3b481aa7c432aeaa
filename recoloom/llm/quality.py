"""Quality rules based on repetition within a text and divergence from a per-language reference.

Each text yields two histograms: character classes and short words. Each is compared with a language
reference by Jensen-Shannon distance, provided the text is long enough for a meaningful comparison.
References hold the median relative frequency over all documents of a language, which makes them robust
to junk and to large groups of duplicates. Only built-in Spark expressions are used.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_prepend,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat_ws,
    create_map,
    desc,
    explode,
    get,
    greatest,
    inline,
    isnull,
    least,
    lit,
    log2,
    map_from_entries,
    pmod,
    regexp_count,
    regexp_replace,
    rint,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from recoloom.llm.corpus import (
    sanitize_text,
    unique_column_name,
    with_struct_fields,
    with_findings,
)
from recoloom.llm.expressions import (
    covered_positions,
    ngram_hashes,
    hash_part,
    let,
    ngram_position,
    split_into_runs,
)
from recoloom.operators.joins import join_dimension
from recoloom.operators.lineage import materialize, with_column_once
from recoloom.operators.ranking import top_list

WHITESPACE = r"[\x20\x09-\x0D]"
NOT_WHITESPACE = r"[^\x20\x09-\x0D]"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 5
# Function words are short in most languages, so longer words don't need their own bins.
SHORT_WORD_CHARS = 4
# Character classes. Markup and other symbols match none of them and fall into the remainder bin.
PLAIN_CHARS_PATTERN = r"[\p{Ll}\x20\p{Lo}\p{Lm}\p{M}]+"
CHAR_CLASS_PATTERNS = {
    "capital": r"[\p{Lu}\p{Lt}]+",
    "digit": r"\p{N}+",
    "layout": r"[\s\p{Z}]+",
    "punctuation": r"""[.,;:?'"()。，、\p{Pd}\p{Pi}\p{Pf}]+""",
}
HISTOGRAM_TYPES = ("characters", "words")
SHARE_STEPS = 1000
FOLDS = 5
# Sentinel bin added to every histogram in order to count them. It can't collide with a word.
TOTAL_BIN = " "


class DivergenceLimit(NamedTuple):
    """Maximum distance between a histogram and its reference, from 0 (identical) to 1 (disjoint).

    Texts shorter than ``min_length`` aren't compared. Sampling noise is inversely proportional to length,
    so ``noise / length`` is added to the squared ``distance`` as a tolerance.
    """

    distance: float
    noise: float
    min_length: int

    def at(self, length: Column) -> Column:
        return sqrt(self.distance**2 + try_divide(lit(self.noise), length))


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules."""

    min_words: int = 10
    max_repeat_percent: int = 20
    characters: DivergenceLimit = DivergenceLimit(
        distance=0.12, noise=8, min_length=200
    )
    words: DivergenceLimit = DivergenceLimit(distance=0.26, noise=3, min_length=80)
    # Number of top words per reference. These are stable across prose, even if near duplicates of one text dominate.
    common_words: int = 12
    # A language with fewer comparable documents has no reference.
    min_reference_documents: int = 10
    # A text that doesn't match its own language may be mislabelled, so the largest languages are tried as well.
    fallback_languages: int = 8


class _ParsedText(NamedTuple):
    """A text and intermediate values shared by several metrics. ``marks`` is the text with plain characters removed."""

    whole: Column
    chars: Column
    pieces: Column
    marks: Column
    words: Column


def _with_parsed_text(text: Column, body: Callable[[_ParsedText], Column]) -> Column:
    """Apply ``body`` to the parsed text, evaluating each field only once."""

    def parse(raw_text: Column) -> Column:
        fields = (
            raw_text,
            F.length(raw_text),
            split(raw_text, WHITESPACE),
            regexp_replace(raw_text, PLAIN_CHARS_PATTERN, ""),
        )
        return struct(
            *(field.alias(name) for field, name in zip(fields, _ParsedText._fields))
        )

    def with_words(parsed: Column) -> Column:
        fields = [parsed[name] for name in _ParsedText._fields[:-1]]
        return let(
            array_remove(parsed["pieces"], ""),
            lambda words: body(_ParsedText(*fields, words)),
        )

    return let(let(text, parse), with_words)


def _find_duplicates(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the values whose ``key`` occurs more than once. Sorting the values must also order them by ``key``."""

    def filter_duplicates(sorted_values: Column) -> Column:
        def is_duplicate(value: Column, index: Column) -> Column:
            prev_key, next_key = (
                key(get(sorted_values, index + offset)) for offset in (-1, 1)
            )
            return (key(value) == prev_key) | (key(value) == next_key)

        return F.filter(sorted_values, is_duplicate)

    return let(sort_array(values), filter_duplicates)


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Phrases are built only for n-grams with matching hashes."""

    def to_phrase_span(ngram: Column) -> Column:
        start = ngram_position(ngram)
        phrase = concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return struct(
            phrase.alias("phrase"),
            start.alias("start"),
            (start + REPEAT_WINDOW).alias("end"),
        )

    candidates = transform(
        _find_duplicates(ngram_hashes(words, REPEAT_WINDOW), hash_part), to_phrase_span
    )
    return size(
        covered_positions(_find_duplicates(candidates, lambda span: span["phrase"]))
    )


def _text_counts(text: _ParsedText) -> Column:
    lines = F.filter(split(text.whole, "\n"), lambda line: line.rlike(NOT_WHITESPACE))
    counts = {
        "n_words": size(text.words),
        "word_chars": text.chars - (size(text.pieces) - 1),
        "n_symbols": regexp_count(text.marks, lit(SYMBOL_PATTERN)),
        "n_dup_lines": let(
            lines, lambda bound: size(bound) - size(array_distinct(bound))
        ),
        "n_repeat_words": _count_repeated_words(text.words),
    }
    return struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _bin(name: Column, share: Column) -> Column:
    return struct(name.alias("bin"), share.alias("share"))


def _char_class_shares(text: _ParsedText) -> Column:
    n_marks = F.length(text.marks)
    counts = {
        name: n_marks - F.length(regexp_replace(text.marks, pattern, ""))
        for name, pattern in CHAR_CLASS_PATTERNS.items()
    }
    counts["plain"] = text.chars - n_marks
    return array(
        *(_bin(lit(name), count / text.chars) for name, count in counts.items())
    )


def _histograms(text: _ParsedText, rules: QualityRules) -> Column:
    """Build histograms of ``characters`` by class and of short ``words``; each is null if the text is too short."""
    short_words = sort_array(
        F.filter(text.words, lambda word: F.length(word) <= SHORT_WORD_CHARS)
    )
    word_shares = split_into_runs(
        short_words,
        operator.eq,
        lambda word, count: _bin(word, count / size(text.words)),
    )
    return struct(
        when(
            text.chars >= max(1, rules.characters.min_length), _char_class_shares(text)
        ).alias("characters"),
        when(size(text.words) >= max(1, rules.words.min_length), word_shares).alias(
            "words"
        ),
    )


def _count_bin_shares(
    docs: DataFrame, rules: QualityRules, text: str, lang: str
) -> DataFrame:
    """Count documents by language, histogram type, fold, bin and quantized share (``step``)."""
    labelled_docs = docs.select(
        col(lang).cast("string").alias("lang"), sanitize_text(text).alias("text")
    ).dropna(subset="lang")
    fold = pmod(xxhash64("text"), lit(FOLDS))
    metrics = _with_parsed_text(
        col("text"), lambda parsed: _histograms(parsed, rules).withField("fold", fold)
    )
    by_family = create_map(lit("characters"), "characters", lit("words"), "words")
    histograms = with_struct_fields(labelled_docs, metrics).select(
        "lang", "fold", explode(by_family).alias("family", "bins")
    )
    shares = histograms.select(
        "*", inline(array_append("bins", _bin(lit(TOTAL_BIN), lit(1.0))))
    )
    step = rint(col("share") * SHARE_STEPS).cast("int").alias("step")
    return (
        shares.filter(step > 0).groupBy("lang", "family", "fold", "bin", step).count()
    )


def fit_references(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """Return one row per language: ``lang``, its number of ``documents``, and median ``characters`` and ``words`` shares.

    Documents are assigned to folds by text hash, and each share is the median of the per-fold medians. Exact
    duplicates fall into the same fold, so no number of them can dominate the result. Shares are quantized
    to thousandths, so the medians cover all documents and cost one small shuffle.
    """
    bin_counts = materialize(_count_bin_shares(docs, rules, text, lang))
    fold_keys = ["lang", "family", "fold"]
    fold_sizes = bin_counts.filter(col("bin") == TOTAL_BIN).select(
        *fold_keys, col("count").alias("documents")
    )
    cumulative_count = F.sum("count").over(
        Window.partitionBy(*fold_keys, "bin").orderBy(desc("step"))
    )
    cumulative_bins = join_dimension(
        bin_counts.withColumn("at_least", cumulative_count),
        fold_sizes,
        fold_keys,
        "inner",
    )
    majority_steps = cumulative_bins.filter(2 * col("at_least") > col("documents"))
    fold_medians = majority_steps.groupBy(*fold_keys, "bin", "documents").agg(
        F.max("step").alias("step")
    )
    median_step = get(sort_array(collect_list("step"), asc=False), FOLDS // 2)
    median_shares = fold_medians.groupBy("lang", "family", "bin").agg(
        (median_step / SHARE_STEPS).alias("share"),
        F.sum("documents").alias("documents"),
    )

    def collect_top_bins(family: str, max_bins: int) -> Column:
        entry = when(
            (col("family") == family) & (col("bin") != TOTAL_BIN),
            struct("share", "bin"),
        )
        return F.slice(sort_array(collect_list(entry), asc=False), 1, max_bins).alias(
            family
        )

    by_language = (
        median_shares.dropna()
        .filter(col("documents") >= rules.min_reference_documents)
        .groupBy("lang")
    )
    histograms = collect_top_bins(
        "characters", len(CHAR_CLASS_PATTERNS) + 1
    ), collect_top_bins("words", rules.common_words)
    return by_language.agg(F.max("documents").alias("documents"), *histograms)


def jensen_shannon_distance(histogram: Column, reference: Column) -> Column:
    """Compute the distance between two ``array<struct<bin, share>>`` over the reference's bins plus a remainder bin.

    Returns null if ``histogram`` is null or ``reference`` has no bins.
    """

    def array_sum(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x)

    def to_distribution(shares: Column) -> Column:
        def normalize_with_remainder(share_sum: Column) -> Column:
            total = greatest(share_sum, lit(1.0))
            return transform(
                array_append(shares, total - share_sum), lambda share: share / total
            )

        return let(array_sum(shares), normalize_with_remainder)

    def divergence(p: Column, q: Column) -> Column:
        return (
            sum(
                when(share > 0, share * log2(2 * share / (p + q))).otherwise(0.0)
                for share in (p, q)
            )
            / 2
        )

    def align_to_reference(share_by_bin: Column) -> Column:
        return transform(
            reference["bin"], lambda name: coalesce(share_by_bin[name], lit(0.0))
        )

    observed = let(
        let(map_from_entries(histogram), align_to_reference), to_distribution
    )
    js_divergence = array_sum(
        zip_with(observed, let(reference["share"], to_distribution), divergence)
    )
    return when(
        histogram.isNotNull() & (size(reference) > 0),
        sqrt(greatest(js_divergence, lit(0.0))),
    )


def _match_reference(histograms: Column, limits: Column, references: Column) -> Column:
    """Find the first reference within both limits, or else the nearest. ``excess`` is the larger distance-to-limit ratio."""

    def score_reference(reference: Column) -> Column:
        def build_match(distances: Column) -> Column:
            excess = greatest(distances[0] / limits[0], distances[1] / limits[1])
            return struct(
                excess.alias("excess"),
                reference["lang"].alias("lang"),
                distances.alias("both"),
            )

        return let(
            array(
                *(
                    jensen_shannon_distance(histograms[family], reference[family])
                    for family in HISTOGRAM_TYPES
                )
            ),
            build_match,
        )

    def update_best(best: Column, reference: Column) -> Column:
        return when(
            best.isNull() | (best["excess"] > 1),
            least(best, score_reference(reference)),
        ).otherwise(best)

    no_match = lit(None).cast(
        "struct<excess: double, lang: string, both: array<double>>"
    )
    return aggregate(references, no_match, update_best)


def _assess_text(text: Column, references: Column, rules: QualityRules) -> Column:
    def compute_metrics(parsed: _ParsedText) -> Column:
        limits = array(
            rules.characters.at(parsed.chars), rules.words.at(size(parsed.words))
        )
        histograms = _histograms(parsed, rules).withField("limits", limits)
        match = let(
            histograms,
            lambda bound: _match_reference(bound, bound["limits"], references),
        )
        return struct(_text_counts(parsed).alias("counts"), match.alias("fit"))

    def apply_rules(metrics: Column) -> Column:
        counts, match = metrics["counts"], metrics["fit"]
        is_repetitive = (
            100 * counts["n_repeat_words"]
            > rules.max_repeat_percent * counts["n_words"]
        )
        base_failed = (counts["n_words"] < rules.min_words) | is_repetitive
        return (
            counts.withField("base_failed", base_failed)
            .withField("kept", ~base_failed & coalesce(match["excess"] <= 1, lit(True)))
            .withField(
                "reference_lang", when(match["excess"].isNotNull(), match["lang"])
            )
            .withField("character_distance", match["both"][0])
            .withField("word_distance", match["both"][1])
        )

    return let(_with_parsed_text(text, compute_metrics), apply_rules)


def _with_assessment(
    docs: DataFrame,
    references: DataFrame | None,
    rules: QualityRules,
    text: str,
    lang: str,
    output_col: str,
) -> DataFrame:
    """Add each row's quality assessment to ``docs`` as the struct column ``output_col``."""
    references = materialize(
        fit_references(docs, rules, text, lang) if references is None else references
    )
    reference_structs = references.select(
        "documents", struct("lang", "characters", "words").alias("reference")
    )
    top_languages = top_list(
        reference_structs,
        [-col("documents"), "reference"],
        rules.fallback_languages,
        "place",
    )
    fallbacks = top_languages.select("entries.reference").scalar()

    def assess(df: DataFrame, lang_entry: Column) -> DataFrame:
        candidates = when(
            lang_entry.isNotNull(), array_prepend(fallbacks, lang_entry["reference"])
        ).when(isnull(lang), fallbacks)
        return with_column_once(
            df.withColumn(output_col, candidates),
            output_col,
            _assess_text(sanitize_text(text), col(output_col), rules),
        )

    by_language = reference_structs.select(
        col("reference.lang").alias("key"), "reference"
    )
    return with_findings(docs, col(lang).cast("string"), by_language, assess)


def assess_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """Compute quality metrics and apply the rules to each document. ``references`` are fitted on ``docs`` if omitted.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words`` (words covered by
    repeated 5-grams), ``base_failed`` (too short or too repetitive) and ``kept``, as well as
    ``reference_lang``, ``character_distance`` and ``word_distance``, which are null where nothing was compared.

    Null and empty texts have no words and fail. Texts are never truncated. A null language is compared with
    the largest languages; a language too rare for a reference is checked by the base rules only. A distance
    equal to its limit passes. Duplicate rows get the same result, and each counts towards the references.
    Other columns are preserved unless an output column has the same name. Empty input returns no rows.
    """
    quality_col = unique_column_name(docs, "_quality")
    return with_struct_fields(
        _with_assessment(docs, references, rules, text, lang, quality_col),
        col(quality_col),
    ).drop(quality_col)


def filter_by_quality(
    docs: DataFrame,
    references: DataFrame | None = None,
    rules: QualityRules = QualityRules(),
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """Return the rows that pass :func:`assess_quality`, unchanged."""
    quality_col = unique_column_name(docs, "_quality")
    return (
        _with_assessment(docs, references, rules, text, lang, quality_col)
        .filter(col(quality_col)["kept"])
        .drop(quality_col)
    )
