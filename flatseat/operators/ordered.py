"""Order-dependent operators that avoid sorting a whole table or skewed group in one task."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flatseat.functions.arrays import ColumnOrName

# Maximum number of ranges in `running_max_before`, which collects one value each to the driver.
MAX_RANGES = 4096
# Ranges are hash partitioned, so several per task are needed to balance the load.
_RANGES_PER_TASK = 4


def preview_rows(
    df: DataFrame,
    columns: Sequence[ColumnOrName],
    n: int,
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    """Return the first `n` rows by `order_by`, with a 1-based row number in `preview_no`."""
    row_number = F.row_number().over(Window.orderBy(*order_by))
    return (
        df.orderBy(*order_by).limit(n).select(row_number.alias("preview_no"), *columns)
    )


def running_max_before(
    df: DataFrame, order: str, value_col: str, alias: str
) -> DataFrame:
    """Deduplicate rows and add the maximum `value_col` over rows with a lower `order`, or null.

    Both columns must be non-null integers. Two passes, neither of which shuffles the input rows,
    split the table into ranges of similar size and find each range's maximum. A window then
    computes the running maximum within each range, seeded with the maximum of all earlier ranges.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = min(_RANGES_PER_TASK * num_partitions, MAX_RANGES)
    bounds = df.approxQuantile(
        order, [i / num_ranges for i in range(1, num_ranges)], 0.25 / num_ranges
    )
    splits = sorted({-math.inf, 0.0, *bounds, math.inf})
    bucketed = Bucketizer(splits=splits, inputCol=order, outputCol="_range").transform(
        df
    )

    max_by_range = dict(bucketed.groupBy("_range").agg(F.max(value_col)).collect())
    prefix_maxima, running_max = [], None
    for range_id in range(len(splits)):
        prefix_maxima.append(running_max)
        running_max = max(
            (m for m in (running_max, max_by_range.get(range_id)) if m is not None),
            default=None,
        )

    range_window = Window.partitionBy("_range").orderBy(order)
    local_max = F.max(value_col).over(
        range_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    prefix_max = F.get(
        F.lit(prefix_maxima).cast("array<bigint>"), F.col("_range").cast("int")
    )
    return (
        bucketed.distinct()
        .withColumn(alias, F.greatest(local_max, prefix_max))
        .drop("_range")
    )


def count_flips(
    df: DataFrame,
    keys: Sequence[str],
    bucket_col: str,
    order_by: Sequence[str],
    state_col: str,
) -> DataFrame:
    """Count `observations` and boolean state transitions (`rises` and `falls`) per key.

    `bucket_col` is a coarse column that increases with `order_by`, such as the hour. Each bucket of
    a key is sorted separately and reduced to its counts and first and last states. Only these
    summaries are merged in a single task, so a key's history can be arbitrarily long.
    """
    sort_key = F.struct(*order_by)
    lagged_state = F.lag(state_col).over(
        Window.partitionBy(*keys, bucket_col).orderBy(*order_by)
    )
    current = F.col(state_col)
    previous = F.col("_previous")
    bucket_summaries = (
        df.withColumn("_previous", lagged_state)
        .groupBy(*keys, bucket_col)
        .agg(
            F.count("*").alias("observations"),
            F.count_if(current & ~previous).alias("rises"),
            F.count_if(previous & ~current).alias("falls"),
            F.min_by(state_col, sort_key).alias(state_col),
            F.max_by(state_col, sort_key).alias("_last"),
        )
    )
    previous_bucket_state = F.lag("_last").over(
        Window.partitionBy(*keys).orderBy(bucket_col)
    )
    return (
        bucket_summaries.withColumn("_previous", previous_bucket_state)
        .groupBy(*keys)
        .agg(
            F.sum("observations").alias("observations"),
            (F.sum("rises") + F.count_if(current & ~previous)).alias("rises"),
            (F.sum("falls") + F.count_if(previous & ~current)).alias("falls"),
        )
    )


def with_median(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    alias: str,
) -> DataFrame:
    """Add each group's exact median to a histogram with one row per group and distinct value.

    Using counts per value makes the cost scale with a group's distinct values rather than its row
    count. The median of an even number of rows is the mean of the middle two.
    """
    window = Window.partitionBy(*keys)
    total_weight = F.sum(weight_col).over(window)
    cum_weight = F.sum(weight_col).over(
        window.orderBy(value_col).rowsBetween(Window.unboundedPreceding, 0)
    )
    is_middle = (2 * cum_weight >= total_weight) & (
        2 * (cum_weight - F.col(weight_col)) <= total_weight
    )
    with_middle = histogram.withColumn("_middle", F.when(is_middle, F.col(value_col)))
    return with_middle.withColumn(
        alias, F.avg("_middle").over(window).cast("double")
    ).drop("_middle")
