import random
from fractions import Fraction
from math import ceil

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, percentile, row_number

from recoloom.operators.arrays import to_matrix
from recoloom.operators.joins import join_dimension
from recoloom.operators.lineage import compute_stats, new_work_dir
from recoloom.operators.matrices import MAX_SLICE, VectorTable, multiply, residuals
from recoloom.operators.ordered import exact_percentiles, row_numbers, running_totals
from recoloom.operators.ranking import score_desc_keys, top_rows
from recoloom.operators.sampling import flag_exact_fraction, sample_exactly
from recoloom.operators.spread import cross_join
from recoloom.operators.summaries import collect_at_most
from recoloom.session import overridden, get_default_task_count, estimate_task_count
from tests.support import assert_same_rows, frame, records


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(1)
    groups = [
        rng.choice(["hot"] * 6 + ["warm", "warm", None, f"rare {i}"])
        for i in range(400)
    ]
    values = [
        rng.choice([None, 7.0, 7.0, rng.uniform(-50, 50), rng.uniform(-50, 50)])
        for _ in groups
    ]
    return frame(spark, id=range(400), group=groups, value=values)


@pytest.mark.usefixtures("many_ranges")
@pytest.mark.parametrize("group", [["group"], []])
class TestOrderedOperatorsMatchSparkBuiltins:
    def test_running_totals(self, skewed, group):
        window = Window.partitionBy(*group)
        expected_df = skewed.withColumns(
            {
                "id_so_far": F.sum("id").over(window.orderBy(desc("value"), "id")),
                "id_total": F.sum("id").over(window),
            }
        )
        assert_same_rows(
            running_totals(skewed, group, [desc("value"), "id"], ["id"]), expected_df
        )

    def test_row_numbers(self, skewed, group):
        expected_df = skewed.withColumn(
            "n",
            row_number().over(Window.partitionBy(*group).orderBy("value", "id")) - 1,
        )
        assert_same_rows(
            row_numbers(skewed, group, ["value", "id"], "n", start=0), expected_df
        )

    def test_percentiles(self, skewed, group):
        fractions = {"lowest": 0.0, "p25": 0.25, "p95": 0.95, "highest": 1.0}
        grouped = skewed.dropna(subset="value").groupBy(*group)
        expected_df = grouped.agg(
            *(
                percentile("value", fraction).alias(name)
                for name, fraction in fractions.items()
            )
        )
        assert_same_rows(
            exact_percentiles(skewed, group, "value", fractions), expected_df
        )


def test_scores_within_float_tolerance_are_ordered_by_id(spark):
    scores_df = frame(
        spark, id=["c", "b", "a", "d"], score=[0.3 + 1e-13, 0.1 + 0.2, 0.3, 0.4]
    )
    ranked_df = top_rows(scores_df, score_desc_keys("score", "id"), 3, "rank")
    assert sorted((row.rank, row.id) for row in ranked_df.collect()) == [
        (1, "d"),
        (2, "a"),
        (3, "b"),
    ]


@pytest.mark.parametrize("rows", [0, 1, 7, 1001])
@pytest.mark.parametrize("share", [Fraction(1, 5), Fraction(1)])
def test_flags_exact_fraction_of_rows(spark, rows, share):
    flagged_rows = records(
        flag_exact_fraction(spark.range(rows), ["id"], share, 42, "chosen")
    )
    assert sorted(row["id"] for row in flagged_rows) == list(range(rows))
    assert sum(row["chosen"] for row in flagged_rows) == ceil(rows * share)


def test_sampling_depends_on_seed_not_partitioning(spark):
    def flag_and_sample(df, seed):
        flagged_df = flag_exact_fraction(
            df, ["id"], Fraction(1, 5), seed, "chosen"
        ).filter("chosen")
        return {row.id for row in flagged_df.collect()}, sorted(
            sample_exactly(df, ["id"], 100, seed, "n").collect()
        )

    flagged, sampled = flag_and_sample(spark.range(10_000), 1)
    assert (flagged, sampled) == flag_and_sample(
        spark.range(9_999, -1, -1).repartition(5), 1
    )
    assert all(
        first != second
        for first, second in zip(
            (flagged, sampled), flag_and_sample(spark.range(10_000), 2)
        )
    )
    assert 900 <= sum(row_id < 5_000 for row_id in flagged) <= 1100
    assert 30 <= sum(row.id < 5_000 for row in sampled) <= 70


@pytest.mark.parametrize("max_inlined_rows", [100, 2])
def test_cross_join_returns_cartesian_product(spark, max_inlined_rows):
    joined_df = cross_join(
        spark.range(20), frame(spark, label=["a", "b", None]), max_inlined_rows
    )
    assert_same_rows(
        joined_df,
        [
            {"id": row_id, "label": label}
            for row_id in range(20)
            for label in ("a", "b", None)
        ],
    )


@pytest.mark.parametrize(
    ("width", "max_broadcast_bytes"),
    [(3, 2**20), (2 * MAX_SLICE + 1, 2**20), (MAX_SLICE + 1, 0)],
)
def test_sparse_dense_multiplication(spark, width, max_broadcast_bytes):
    vectors = np.random.default_rng(0).normal(size=(2, width))
    sparse_df = frame(
        spark,
        row="rrrst",
        column=["a", "b", "unknown", "b", None],
        value=[2.0, -1.0, 9.0, 3.0, 9.0],
    )
    product_df = multiply(
        sparse_df,
        VectorTable(frame(spark, id=["a", "b"], vector=list(vectors))),
        max_broadcast_bytes,
    )
    expected = {"r": 2 * vectors[0] - vectors[1], "s": 3 * vectors[1]}
    assert_same_rows(
        product_df,
        [
            {"id": row_id, "vector": vector.tolist()}
            for row_id, vector in expected.items()
        ],
    )


@pytest.mark.parametrize("max_broadcast_bytes", [2**20, 0])
def test_residuals_skip_entries_with_missing_vectors(spark, max_broadcast_bytes):
    sparse_df = frame(
        spark,
        row="rrrst",
        column=["a", "b", "unknown", "b", "a"],
        value=[2.0, -1.0, 9.0, 3.0, 9.0],
    )
    left = frame(spark, id=["r", "s"], vector=[[1.0, 2.0], [0.0, 1.0]])
    right = VectorTable(frame(spark, id=["a", "b"], vector=[[3.0, 4.0], [1.0, 1.0]]))
    assert sorted(
        row.residual
        for row in residuals(sparse_df, left, right, max_broadcast_bytes).collect()
    ) == [-2, 4, 9]


def test_residuals_read_broadcast_vectors_without_copying(spark, broadcasts):
    vectors_df = frame(spark, id="abcdef", vector=[[1.0, 2.0]] * 6)
    result_df = residuals(
        frame(spark, row="a", column="b", value=[1.0]),
        vectors_df,
        VectorTable(vectors_df.repartition(3)),
    )
    assert result_df.first().residual == 4
    [broadcast_table] = broadcasts
    assert np.shares_memory(
        to_matrix(broadcast_table["vector"]), to_matrix(broadcast_table["vector"])
    )


def test_join_dimension_matches_keys_of_different_types(spark):
    int_key_df = spark.range(5).select(col("id").cast("int"))
    assert join_dimension(int_key_df, spark.range(5), "id", "inner").count() == 5


def test_task_counts_depend_on_config_and_data_size(spark):
    with overridden(spark, {"spark.sql.shuffle.partitions": "20000"}):
        assert get_default_task_count(spark) == 20_000
    assert [
        estimate_task_count(spark, size, 10, 1000) for size in (0, 20, 500, 10**7)
    ] == [1, 2, 3, 10_000]


def test_collect_at_most_raises_when_limit_exceeded(spark):
    assert len(collect_at_most(spark.range(3), 3, "numbers")) == 3
    with pytest.raises(ValueError, match="more than 2 numbers"):
        collect_at_most(spark.range(3), 2, "numbers")


def test_compute_stats_returns_zeros_for_empty_dataframe(spark):
    assert compute_stats(spark.range(0), largest=F.max("id")).asDict() == {
        "rows": 0,
        "largest": 0,
    }


def test_work_dirs_are_unique_and_under_checkpoint_dir(spark, tmp_path):
    with overridden(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with overridden(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            first_dir = new_work_dir(spark, "job")
            second_dir = new_work_dir(spark, "job")
    assert first_dir != second_dir
    assert first_dir.startswith(f"{tmp_path}/job-")
