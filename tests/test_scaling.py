"""Tests for query plan scalability properties that results on small datasets cannot reveal."""

from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, spark_partition_id
from recoloom.operators.joins import broadcast_if_small, join_dimension
from recoloom.operators.lineage import get_checkpoint_dir
from recoloom.operators.ordered import row_numbers
from recoloom.plans.lists import first_per_category
from recoloom.queries.monitoring import dashboard_history, trailing_request_alerts
from recoloom.session import overridden


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_join_dimension_uses_skew_join_with_aggregated_dimension(spark):
    fact_df = spark.range(60_000, numPartitions=6).selectExpr(
        "id", "if(id % 3 > 0, 0, id) AS key"
    )
    spark_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "20",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }
    with overridden(spark, spark_conf):
        joined_df = join_dimension(fact_df, fact_df.groupBy("key").count(), "key")
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize(("max_bytes", "is_broadcast"), [(10_000, True), (100, False)])
def test_dimension_is_broadcast_only_within_size_threshold(
    spark, max_bytes, is_broadcast
):
    with overridden(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = join_dimension(
            spark.range(1000), broadcast_if_small(spark.range(50), max_bytes), "id"
        )
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == is_broadcast


@pytest.mark.usefixtures("many_ranges")
def test_row_numbers_splits_single_group_across_partitions(spark):
    numbered_df = row_numbers(
        spark.range(9000).withColumn("group", lit("all")), ["group"], ["id"], "n"
    )
    assert (
        max(
            row["count"]
            for row in numbered_df.groupBy(spark_partition_id()).count().collect()
        )
        < 1500
    )


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
