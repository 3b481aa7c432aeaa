import pytest
from pyspark.sql.functions import col, xxhash64

from recoloom.llm import corpus, sieve
from tests.support import assert_same_rows


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(30_000)
    prefilter = sieve.JoinPrefilter(spark.range(0, 30_000, 3), xxhash64("id"))
    unmatched_ids = prefilter.cleared(df).toArrow()["id"].to_numpy()
    assert (unmatched_ids % 3).all() and len(unmatched_ids) > 19_990
    assert prefilter.suspects(df).count() == 30_000 - len(unmatched_ids)


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
@pytest.mark.parametrize("capacity", [0, 1000])
def test_join_findings_matches_regular_join_with_undersized_or_disabled_prefilter(
    spark, no_broadcasts, monkeypatch, how, capacity
):
    monkeypatch.setattr(sieve, "SLOTS", 2)
    monkeypatch.setattr(sieve, "CAPACITY", capacity)
    df = spark.range(300).selectExpr(
        "nullif(id % 200, 6) AS slot", "id AS set_bits", "0 AS _key", "1 AS `a.b`"
    )
    findings_df = spark.range(0, 250, 5).selectExpr("id AS key", "-id AS note")
    expected_df = df.join(findings_df, col("slot") == col("key"), how).drop("key")
    assert_same_rows(
        corpus.join_findings(df, col("slot"), findings_df, how, sift=True), expected_df
    )
