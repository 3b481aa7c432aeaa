import random
import re

from pyspark.sql.functions import array_distinct, lit, sequence, size

from recoloom.llm import decontamination, queries
from tests.llm import plain
from tests.llm.corpora import (
    documents,
    collect_sorted_by_doc_id,
    generate_text,
    create_dataframe,
)


def run_and_verify_decontamination(spark, texts, items):
    docs_df = documents(spark, texts)
    benchmark_df = create_dataframe(spark, "benchmark", items)
    results = collect_sorted_by_doc_id(
        decontamination.find_benchmark_passages(docs_df, benchmark_df)
    )
    expected = [plain.compute_contamination(text, items) for text in texts]
    assert [
        {name: row[name] for name in expected_row}
        for row, expected_row in zip(results, expected, strict=True)
    ] == expected
    return results


def test_detects_ten_word_overlap_but_not_nine_at_any_offset(spark):
    item_words = generate_text(40, seed=1).split()
    passages = [
        " ".join(item_words[start : start + length])
        for length in (10, 9)
        for start in range(31)
    ]
    texts = [
        f"{'x ' * (n % 7)}{passage}{' y' * (n % 3)}"
        for n, passage in enumerate(passages)
    ]
    results = run_and_verify_decontamination(spark, texts, [(1, " ".join(item_words))])
    assert [row["n_hit"] for row in results] == [10] * 31 + [0] * 31


def test_matches_reference_with_tied_hashes_and_varied_item_lengths(
    spark, no_broadcasts
):
    rng = random.Random(3)
    items = [(n, " ".join(rng.choices("ab", k=n % 14 + 2))) for n in range(30)] + [
        (100, "a " * 12),
        (101, "c"),
    ]
    run_and_verify_decontamination(
        spark,
        [" ".join(rng.choices("aab", k=rng.randint(0, 40))) for _ in range(150)]
        + ["a " * 30, "b c"],
        items,
    )


def test_lowercases_ascii_only_and_handles_null_empty_and_duplicate_items(spark):
    items = [
        (2, "Éa, b_c"),
        (10, "ÉA B C"),
        (10, "ÉA B C"),
        (3, None),
        (4, "?!"),
        (None, "secret item"),
    ]
    results = run_and_verify_decontamination(
        spark, ["so ÉA-b\nC éa b c", "Éa b c", None, "", "a secret item"], items
    )
    assert results[0]["item_ids"] == ["10", "2"]
    assert results[0]["passages"] == [{"first": 1, "length": 3}]
    assert [row["contaminated"] for row in results] == [True, False, False, False, True]


def test_drops_long_document_ending_in_benchmark_passage(spark):
    item = generate_text(12, seed=2)
    docs_df = documents(
        spark,
        [f"{generate_text(200_000, seed=3)} {item}", generate_text(50, seed=4), None],
    )
    clean_df = decontamination.drop_contaminated(
        docs_df.union(docs_df), create_dataframe(spark, "benchmark", [(1, item)])
    )
    assert [row["doc_id"] for row in collect_sorted_by_doc_id(clean_df)] == [1, 1, 2, 2]


def test_handles_instruction_shared_by_many_items_and_documents(spark, many_ranges):
    instruction = generate_text(30, seed=500)
    items = [(n, f"{instruction} {generate_text(12, n)}") for n in range(40)] + [
        (n, generate_text(12, n)) for n in range(40, 45)
    ]
    texts = [f"{instruction} {generate_text(12, n)}" for n in range(35, 60)] + [
        generate_text(12, 3),
        generate_text(12, 41),
        generate_text(12, 99),
    ]
    results = run_and_verify_decontamination(
        spark, texts, [*items, (None, instruction)]
    )
    assert [len(row["item_ids"]) for row in results] == [40] * 5 + [41] * 5 + [
        40
    ] * 15 + [1, 1, 0]


def test_winnowing_selects_about_two_in_seven_ngrams(spark):
    minima = decontamination.WinnowingLevel(10, 5, [10]).minima(
        sequence(lit(1), lit(7000))
    )
    assert 1900 < spark.range(1).select(size(array_distinct(minima))).first()[0] < 2100


def test_report_does_not_shuffle_text_when_broadcast_is_disabled(
    spark, sample_dir, no_broadcasts
):
    report_df = queries.benchmark_contamination(spark, sample_dir)
    plan = spark._jvm.PythonSQLUtils.explainString(
        report_df._jdf.queryExecution(), "formatted"
    )
    exchange_inputs = re.findall(r"Exchange\nInput (.*)", plan)
    assert exchange_inputs and not any(
        "text#" in columns for columns in exchange_inputs
    )
