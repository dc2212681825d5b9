"""Forecast each switch's outbound load with a small autoregressive model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expm1,
    greatest,
    lit,
    log1p,
    struct,
    try_divide,
    when,
)

from hopscope.functions.arithmetic import floor_div
from hopscope.functions.packets import MICROS_PER_SECOND, to_microseconds
from hopscope.operators.network import get_outbound_packets
from hopscope.plans.lineage import checkpoint_df

# Lag 0 is the target variable.
LAGS = (0, 1, 2)


def _compute_lagged_sums(load: DataFrame) -> DataFrame:
    """Compute per-switch sums of lagged values and their products, plus the lag features of the forecast bucket.

    Empty buckets contribute zero to all of these, so they are counted but never materialised.
    """
    period = load.agg(
        struct(F.min("bucket").alias("first"), F.max("bucket").alias("last"))
    ).scalar()
    t = col("t")
    first = col("period.first")
    last = col("period.last")

    def sum_if(value: Column, condition: Column) -> Column:
        return F.sum(when(condition, value).otherwise(0.0))

    lagged = (
        load.withColumn("lag", explode(lit(list(LAGS))))
        .groupBy("switch_name", (col("bucket") + col("lag")).alias("t"))
        .agg(*(sum_if(col("y"), col("lag") == lag).alias(f"y{lag}") for lag in LAGS))
        .withColumn("period", period)
        .withColumns(
            {
                "fitted": t.between(first + 2, last),
                "is_next": t == last + 1,
                "span": last - first - 1,
            }
        )
    )
    y = [col(f"y{lag}") for lag in LAGS]
    is_training = col("fitted")
    return lagged.groupBy("switch_name").agg(
        greatest(F.max("span"), lit(0)).alias("bucket_count"),
        *(sum_if(y[a], is_training).alias(f"sum{a}") for a in LAGS),
        *(
            sum_if(y[a] * y[b], is_training).alias(f"sum{a}{b}")
            for a in LAGS
            for b in LAGS[a:]
        ),
        *(sum_if(y[a], col("is_next")).alias(f"next{a}") for a in LAGS[1:]),
    )


def forecast_switch_load(
    packets: DataFrame,
    ports: DataFrame,
    switches: DataFrame,
    bucket_seconds: int = 5,
    penalty: float = 1.0,
) -> DataFrame:
    """Fit ``y(t) = intercept + lag1 y(t-1) + lag2 y(t-2)`` per switch, and forecast the next bucket's bytes.

    ``y`` is ln(1 + bytes) over the combined time range of all switches. With a positive ridge ``penalty``, the fit
    has a closed-form solution in a few sums, so a single aggregation fits all models.
    """
    load = checkpoint_df(
        get_outbound_packets(packets, ports, switches)
        .groupBy(
            "switch_name",
            floor_div(to_microseconds(), bucket_seconds * MICROS_PER_SECOND).alias(
                "bucket"
            ),
        )
        .agg(log1p(F.sum(greatest("total_length", lit(0)))).alias("y"))
    )

    def mean_per_bucket(value: Column) -> Column:
        return try_divide(value, "bucket_count")

    def scatter_entry(a: int, b: int) -> Column:
        return col(f"sum{a}{b}") - mean_per_bucket(col(f"sum{a}") * col(f"sum{b}"))

    diag1 = scatter_entry(1, 1) + penalty
    diag2 = scatter_entry(2, 2) + penalty
    off_diag = scatter_entry(1, 2)
    determinant = diag1 * diag2 - off_diag * off_diag
    lag1, lag2 = col("lag1"), col("lag2")
    forecast = expm1(col("intercept") + lag1 * col("next1") + lag2 * col("next2"))
    return (
        _compute_lagged_sums(load)
        .withColumn(
            "lag1",
            (scatter_entry(0, 1) * diag2 - scatter_entry(0, 2) * off_diag)
            / determinant,
        )
        .withColumn(
            "lag2",
            (scatter_entry(0, 2) * diag1 - scatter_entry(0, 1) * off_diag)
            / determinant,
        )
        .withColumn(
            "intercept",
            mean_per_bucket(col("sum0") - lag1 * col("sum1") - lag2 * col("sum2")),
        )
        .withColumn("forecast_bytes", when(forecast < 0, 0.0).otherwise(forecast))
        .select(
            "switch_name", "bucket_count", "intercept", "lag1", "lag2", "forecast_bytes"
        )
    )
