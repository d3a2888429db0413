"""Regression evaluation metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, sqrt, try_divide, var_pop


def regression_metrics(
    df: DataFrame,
    group_cols: Sequence[str] = (),
    actual: str = "price",
    predicted: str = "predicted",
) -> DataFrame:
    """Compute `n`, `mape` in percent, `mae`, `mse`, `rmse`, the `variance` of the actual values, and `r2` per group.

    Rows are weighted equally. `mape` skips actual values of 0, and `r2` is null if the actual values are constant.
    """
    error = col(actual) - col(predicted)
    metrics_df = df.groupBy(*group_cols).agg(
        count("*").alias("n"),
        (100 * avg(F.abs(try_divide(error, actual)))).alias("mape"),
        avg(F.abs(error)).alias("mae"),
        avg(error * error).alias("mse"),
        var_pop(actual).alias("variance"),
    )
    return metrics_df.withColumns(
        {"rmse": sqrt("mse"), "r2": 1 - try_divide("mse", "variance")}
    )
