"""Table-backed streaming state for deduplication and running aggregates."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from flatseat.operators.aggregates import count_by_key, dedupe_by_key
from flatseat.operators.joins import semi_join, anti_join
from flatseat.sources.store import TableStore
from flatseat.sources.streams import commit_to_store
from flatseat.sources.workspace import cached

SUMMARY = "summary"


@contextmanager
def first_seen(
    store: TableStore,
    table: str,
    batch: DataFrame,
    keys: DataFrame,
    order_by: Sequence[str],
    days_apart: int | None = 0,
) -> Iterator[DataFrame]:
    """Yield the batch's first row per key, excluding keys already in the `day`-partitioned table.

    `keys` holds the key and `day` of every batch row. It may be a superset, so it can be selected
    before any expensive parsing. The batch itself is computed and shuffled once, after map-side
    deduplication. Only the table's key column is scanned, and only in partitions within
    `days_apart` days of the batch; None scans all partitions.
    """
    key_col = keys.columns[0]
    deduped = dedupe_by_key(batch, [key_col], order_by)
    if not store.partitions(table):
        yield deduped
        return
    with cached(keys):
        daily_counts = count_rows_per_day(keys)
        days = None if days_apart is None else expand_days(daily_counts, days_apart)
        row_count = sum(daily_counts.values())
        stored_keys = store.read(table, days).select(key_col)
        yield anti_join(
            deduped,
            semi_join(stored_keys, keys.select(key_col), row_count).distinct(),
            row_count,
        )


def count_rows_per_day(df: DataFrame) -> dict[date | None, int]:
    """Return the row count for each `day` in a batch."""
    return dict(count_by_key(df, ["day"]).collect())


def expand_days(days: Iterable[date | None], max_offset: int) -> set[date | None]:
    """Return the given days plus all days within `max_offset` days of them."""
    return {
        day and day + timedelta(offset)
        for day in days
        for offset in range(-max_offset, max_offset + 1)
    }


def summary_writer(
    facts: DataFrame,
    path: str,
    partition_by: str,
    keys: Sequence[str],
    merge_exprs: Mapping[str, Column],
) -> DataStreamWriter:
    """Return a writer that upserts running aggregates into a table with one row per key.

    Each row of `facts` is a partial aggregate for one event. `merge_exprs` maps each column to the
    aggregate that merges it, such as sum for a count or max for a latest value. Each micro-batch
    is merged with the stored partitions it affects. `partition_by` must be determined by the keys.
    """
    group_cols = list(dict.fromkeys([partition_by, *keys]))
    aggregates = [expr.alias(name) for name, expr in merge_exprs.items()]

    def aggregate_by_key(summaries: DataFrame) -> DataFrame:
        return summaries.groupBy(*group_cols).agg(*aggregates)

    def merge_batch(store: TableStore, batch: DataFrame, batch_id: int) -> None:
        with cached(aggregate_by_key(batch)) as batch_summary:
            affected_partitions = store.partitions_in(batch_summary)
            summary = aggregate_by_key(
                batch_summary.unionByName(store.read(SUMMARY, affected_partitions))
            )
            store.commit(
                {SUMMARY: summary.hint("rebalance", partition_by)},
                affected_partitions,
                batch_id,
            )

    TableStore(facts.sparkSession, path, partition_by).declare(
        {SUMMARY: aggregate_by_key(facts).schema}
    )
    return commit_to_store(facts, path, merge_batch)


def read_summary(spark: SparkSession, path: str) -> DataFrame:
    """Read the table maintained by `summary_writer` as of its latest micro-batch."""
    return TableStore(spark, path).read(SUMMARY)
