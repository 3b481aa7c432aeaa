"""A/B test analysis: variant metrics, significance tests and winner selection.

Events are aggregated per variant first, so every window partition here has at most three rows.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    greatest,
    lit,
    max_by,
    sort_array,
    struct,
    try_divide,
    var_pop,
    when,
)

from recoloom.functions.clock import HOUR, elapsed
from recoloom.functions.distributions import chi_square_p_value, f_test_p_value
from recoloom.functions.literals import array_literal
from recoloom.operators.lineage import materialize
from recoloom.operators.ordered import exact_percentiles
from recoloom.operators.ranking import SCORE_DECIMALS
from recoloom.plans.experiments import first_events, traffic_allocation
from recoloom.plans.requests import MODEL_NAMES

P_VALUE_DECIMALS = 6

VARIANT_KEY = ("experiment_id", "model_name")
EVENT_COLUMNS = (
    "request_id",
    "event_ts",
    "user_id",
    "model_name",
    "response_time_ms",
    "user_action",
    "conversion_value",
)
SUMMARY_COLUMNS = (
    "experiment_id",
    "experiment_name",
    "start_ts",
    "total_events",
    "duration_hours",
    "models_tested",
    "winning_model",
    "winning_score",
    "ctr_significant",
    "latency_significant",
)


def _over_experiment(agg_expr: Column) -> Column:
    return agg_expr.over(Window.partitionBy("experiment_id"))


def variant_metrics(attributed_events: DataFrame) -> DataFrame:
    """Compute latency, click, conversion, revenue and traffic metrics for each variant."""
    n_requests = col("total_requests")
    measures = {
        "total_requests": lit(1),
        "latency": col("response_time_ms"),
        "clicks": col("has_click").cast("int"),
        "purchases": col("has_purchase").cast("int"),
        "total_revenue": col("conversion_value"),
    }
    with_measures = attributed_events.withColumns(measures)
    totals = exact_percentiles(
        with_measures,
        VARIANT_KEY,
        "response_time_ms",
        {"p95_response_time_ms": 0.95},
        list(measures),
    )
    return totals.select(
        *VARIANT_KEY,
        n_requests,
        (col("latency") / n_requests).alias("avg_response_time_ms"),
        "p95_response_time_ms",
        (col("clicks") / n_requests).alias("click_through_rate"),
        (col("purchases") / n_requests).alias("conversion_rate"),
        (col("total_revenue") / n_requests).alias("avg_conversion_value"),
        "total_revenue",
        (100 * n_requests / _over_experiment(F.sum(n_requests))).alias(
            "traffic_percentage"
        ),
    )


def _with_significance(
    test_stats: DataFrame, p_value: Column, experiments: DataFrame
) -> DataFrame:
    confidence_levels = experiments.select("experiment_id", "confidence_level")
    with_p_value = test_stats.withColumn("tail", p_value).join(
        confidence_levels, "experiment_id"
    )
    return with_p_value.select(
        *test_stats.columns,
        F.round("tail", P_VALUE_DECIMALS).alias("p_value"),
        (col("tail") < 1 - col("confidence_level")).alias("significant"),
    )


def click_rate_test(attributed_events: DataFrame, experiments: DataFrame) -> DataFrame:
    """Run a chi-square test of independence between clicks and variant, with Yates' correction for two variants."""
    totals = attributed_events.groupBy(*VARIANT_KEY).agg(
        count("*").alias("requests"), count_if("has_click").alias("clicks")
    )
    n_requests = col("requests")
    n_variants = col("variants")
    pooled_rate = col("pooled_rate")
    pooled = totals.withColumns(
        {
            "variants": _over_experiment(count("*")).cast("int"),
            "pooled_rate": _over_experiment(F.sum("clicks"))
            / _over_experiment(F.sum(n_requests)),
        }
    )
    # A variant's clicks and non-clicks have the same absolute deviation from their expected counts.
    deviation = greatest(
        F.abs(col("clicks") - n_requests * pooled_rate)
        - when(n_variants == 2, 0.5).otherwise(0.0),
        lit(0.0),
    )
    contribution = coalesce(
        try_divide(deviation**2, n_requests * pooled_rate * (1 - pooled_rate)), lit(0.0)
    )
    dof = when((pooled_rate > 0) & (pooled_rate < 1), n_variants - 1).otherwise(0)
    test_stats = pooled.groupBy("experiment_id", "variants").agg(
        F.max(when(n_variants > 1, dof)).alias("dof"),
        F.sum(when(n_variants > 1, contribution)).alias("chi2_statistic"),
    )
    return _with_significance(
        test_stats, chi_square_p_value(col("chi2_statistic"), col("dof")), experiments
    )


def latency_test(events: DataFrame, experiments: DataFrame) -> DataFrame:
    """Run a one-way ANOVA of response time by variant."""
    variant_stats = events.groupBy(*VARIANT_KEY).agg(
        count("*").alias("requests"),
        avg("response_time_ms").alias("mean"),
        var_pop("response_time_ms").alias("variance"),
        (F.min("response_time_ms") < F.max("response_time_ms")).alias("varies"),
    )
    n_requests = col("requests")
    mean = col("mean")
    pooled = variant_stats.withColumn(
        "grand_mean",
        _over_experiment(F.sum(n_requests * mean))
        / _over_experiment(F.sum(n_requests)),
    )
    mean_square_between = try_divide(
        F.sum(n_requests * (mean - col("grand_mean")) ** 2), count("*") - 1
    )
    mean_square_within = try_divide(
        F.sum(n_requests * col("variance")), F.sum(n_requests) - count("*")
    )
    test_stats = pooled.groupBy("experiment_id").agg(
        F.sum(n_requests).alias("total_events"),
        count("*").cast("int").alias("variants"),
        when(
            bool_or("varies"), try_divide(mean_square_between, mean_square_within)
        ).alias("f_statistic"),
    )
    p_value = f_test_p_value(
        col("f_statistic"), col("variants") - 1, col("total_events") - col("variants")
    )
    return _with_significance(test_stats, p_value, experiments)


def select_winners(metrics: DataFrame, experiments: DataFrame) -> DataFrame:
    """For each experiment with events, collect variant metrics and select the top scorer meeting ``min_sample_size``."""
    # Score weights: 0.4 each for click-through and conversion rate (in percent), 0.2 for latency headroom below 100 ms.
    latency_score = greatest(100 - col("avg_response_time_ms"), lit(0.0))
    score = F.round(
        40 * col("click_through_rate")
        + 40 * col("conversion_rate")
        + 0.2 * latency_score,
        SCORE_DECIMALS,
    )
    precedence = array_position(array_literal(MODEL_NAMES, "string"), col("model_name"))
    is_eligible = col("total_requests") >= col("min_sample_size")
    metrics_struct = struct(*metrics.drop("experiment_id").columns).alias("figures")
    return (
        metrics.join(experiments, "experiment_id")
        .groupBy("experiment_id")
        .agg(
            F.sum("total_requests").alias("total_events"),
            sort_array(collect_list(struct(precedence, metrics_struct)))[
                "figures"
            ].alias("variants"),
            max_by("model_name", when(is_eligible, struct(score, -precedence))).alias(
                "winning_model"
            ),
            F.max(when(is_eligible, score)).alias("winning_score"),
        )
    )


def reports(
    attributed_events: DataFrame, experiments: DataFrame, as_of: Column
) -> DataFrame:
    """Build a nested report for each experiment.

    Each report contains :data:`SUMMARY_COLUMNS`, traffic allocation, variant metrics, test results and first events.
    """
    attributed_events = materialize(
        attributed_events.select(
            "experiment_id", *EVENT_COLUMNS, "has_click", "has_purchase"
        )
    )

    def nest_columns(df: DataFrame, output_col: str) -> DataFrame:
        return df.select(
            "experiment_id", struct(*df.drop("experiment_id").columns).alias(output_col)
        )

    event_sample = sort_array(collect_list(struct("event_no", *EVENT_COLUMNS))).alias(
        "first_events"
    )
    joined = (
        experiments.join(
            select_winners(variant_metrics(attributed_events), experiments),
            "experiment_id",
            "left",
        )
        .join(
            nest_columns(click_rate_test(attributed_events, experiments), "ctr_test"),
            "experiment_id",
            "left",
        )
        .join(
            nest_columns(latency_test(attributed_events, experiments), "latency_test"),
            "experiment_id",
            "left",
        )
        .join(
            first_events(attributed_events).groupBy("experiment_id").agg(event_sample),
            "experiment_id",
            "left",
        )
    )
    no_winner_reason = when(col("variants").isNull(), "insufficient_data").otherwise(
        "insufficient_sample_size"
    )
    report = joined.withColumns(
        {
            "total_events": coalesce("total_events", lit(0)),
            "duration_hours": elapsed("start_ts", as_of, HOUR),
            "models_tested": coalesce("variants.model_name", array()),
            "winning_model": coalesce("winning_model", no_winner_reason),
            "ctr_significant": col("ctr_test.significant"),
            "latency_significant": col("latency_test.significant"),
            "traffic_allocation": traffic_allocation(),
            "variants": coalesce("variants", array()),
            "first_events": coalesce("first_events", array()),
        }
    )
    detail_columns = [
        "traffic_allocation",
        "variants",
        "ctr_test",
        "latency_test",
        "first_events",
    ]
    return report.select(*SUMMARY_COLUMNS, *detail_columns)
