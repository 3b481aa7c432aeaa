"""Upper-tail p-values for statistical tests, computed in the JVM with Spark's bundled Commons Math."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, reflect, try_divide, when


def _call_special_function(class_name: str, method: str, *args: Column) -> Column:
    double_args = [arg.cast("double") for arg in args]
    result = reflect(
        lit(f"org.apache.commons.math3.special.{class_name}"), lit(method), *double_args
    )
    return when(sum(double_args).isNotNull(), result.cast("double"))


def chi_square_p_value(statistic: Column, dof: Column) -> Column:
    """Return P(X > statistic) for a chi-square distribution, or 1 if ``dof`` is 0."""
    return when(dof == 0, 1.0).otherwise(
        _call_special_function("Gamma", "regularizedGammaQ", dof / 2, statistic / 2)
    )


def f_test_p_value(
    statistic: Column, numerator_dof: Column, denominator_dof: Column
) -> Column:
    """Return P(X > statistic) for an F distribution."""
    beta_x = try_divide(denominator_dof, denominator_dof + numerator_dof * statistic)
    return _call_special_function(
        "Beta", "regularizedBeta", beta_x, denominator_dof / 2, numerator_dof / 2
    )
