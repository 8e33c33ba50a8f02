"""A table of the latest full message for each transaction, partitioned by day."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flatseat.flatten.deliveries import require_delivery_time, keep_last_delivery
from flatseat.functions.arrays import array_length
from flatseat.functions.request import transaction_id
from flatseat.loads.merge import (
    compare_versions,
    read_current,
    replace_partitions,
    superseded,
    with_commit_no,
)
from flatseat.operators.aggregates import dedupe_by_key
from flatseat.operators.filters import filter_null
from flatseat.operators.joins import hash_semi_join, shuffle_join
from flatseat.operators.slices import range_partition_messages
from flatseat.schema import STORED_COLUMNS
from flatseat.sources.payloads import readable_messages
from flatseat.sources.store import TableStore
from flatseat.sources.tables import capture_order, read_envelopes, read_messages
from flatseat.sources.workspace import cached, stage, new_work_dir

MESSAGES = "messages"

_KEY = "transaction_id"


def overwrite_archive(store: TableStore, messages: DataFrame) -> None:
    """Overwrite the table with the latest archived message for each transaction.

    Selection uses only ids and timestamps, so full messages are sorted only in bounded partitions.
    """
    versions = _with_version_columns(
        filter_null(messages, _KEY), "received_at", message_id=F.col("message_id")
    )
    versions = versions.withColumn("version", _version_sort_key())
    with cached(
        keep_last_delivery(versions.select(_KEY, "version"), "version", key=_KEY)
    ) as latest:
        num_keys = latest.count()
        sort_cols = ["version_at", _KEY]
        candidates = range_partition_messages(
            hash_semi_join(versions, latest, num_keys), sort_cols, num_keys
        )
        current = dedupe_by_key(candidates, sort_cols, ["message_id"], last=True).drop(
            "version"
        )
        replace_partitions(
            store, _build_daily_tables(store, current), store.partitions(MESSAGES)
        )


def merge_envelopes(store: TableStore, envelopes: DataFrame) -> DataFrame:
    """Upsert each transaction's latest readable body if it is newer than the stored version.

    Returns the `action` taken for each incoming transaction id: 'inserted', 'updated' or 'stale'.
    The comparison uses only ids and timestamps; only the bodies to be upserted are fully parsed.
    """

    def get_latest_versions(messages: DataFrame) -> DataFrame:
        latest = keep_last_delivery(
            messages, "enqueued_at", *capture_order(envelopes), key=_KEY
        )
        return _with_version_columns(
            latest, "enqueued_at", envelope_id=F.col("envelope_id")
        )

    store.declare(
        {
            MESSAGES: _build_daily_tables(
                store, get_latest_versions(readable_messages(envelopes))
            )[MESSAGES].schema
        }
    )
    with cached(get_latest_versions(readable_messages(envelopes, _KEY))) as incoming:
        actions = stage(
            compare_versions(store, MESSAGES, incoming, _KEY, _version_sort_key()),
            "actions",
        )
    sort_cols = ["enqueued_at", "envelope_id"]
    upsert_keys = actions.filter(F.col("action") != "stale").select(
        "version_at", "envelope_id"
    )
    num_keys = upsert_keys.count()
    candidates = range_partition_messages(
        hash_semi_join(envelopes, upsert_keys.toDF(*sort_cols), num_keys),
        sort_cols,
        num_keys,
    )
    parsed = filter_null(readable_messages(candidates), _KEY)
    deduped = dedupe_by_key(
        parsed, [*sort_cols, _KEY], capture_order(envelopes), last=True
    )
    upserts = _with_version_columns(
        deduped, "enqueued_at", envelope_id=F.col("envelope_id")
    )
    store.commit(_build_daily_tables(store, upserts) | superseded(store, actions, _KEY))
    return actions.select(_KEY, "action")


def message_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the captured envelopes into the archive and report each transaction's outcome."""
    store = TableStore(spark, new_work_dir(spark, "current-messages"))
    overwrite_archive(store, read_messages(spark, data_dir))
    actions = merge_envelopes(store, read_envelopes(spark, data_dir))
    current = read_current(store, MESSAGES).select(
        _KEY,
        "version_at",
        "message_id",
        "envelope_id",
        F.col("sales_city").alias("salesCity"),
        array_length("pricings.pricingid").alias("pricings"),
    )
    return shuffle_join(current, actions, [_KEY], "left").select(
        transaction_id(),
        F.coalesce("action", F.lit("untouched")).alias("action"),
        *current.drop(_KEY).columns,
    )


def _with_version_columns(
    messages: DataFrame, timestamp_col: str, **source_id: Column
) -> DataFrame:
    id_cols = {
        name: F.lit(None).cast("bigint") for name in ("message_id", "envelope_id")
    } | source_id
    return messages.select(
        require_delivery_time(timestamp_col).alias("version_at"),
        *(value.alias(name) for name, value in id_cols.items()),
        *(name for name in messages.columns if name in STORED_COLUMNS.values()),
    )


def _version_sort_key() -> Column:
    """Order versions by timestamp, breaking ties in favor of archived messages, then higher ids."""
    is_archived = F.isnotnull("message_id").alias("archived")
    return F.struct(
        "version_at", is_archived, F.coalesce("message_id", "envelope_id").alias("id")
    )


def _build_daily_tables(store: TableStore, messages: DataFrame) -> dict[str, DataFrame]:
    return {
        MESSAGES: with_commit_no(store, messages).withColumn(
            "day", F.to_date("version_at")
        )
    }
