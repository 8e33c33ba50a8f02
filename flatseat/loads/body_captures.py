"""Incrementally load the offer table from body-only capture files.

Order and day are derived from each file's dated path and each record's position in the file. Every
record is audited in the same commit as the offers: `records` logs the valid ones, and `quarantine`
stores the rest with their original bytes.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatseat.flatten.digest import digest_envelopes
from flatseat.flatten.options import DEFAULT_OPTIONS, FlattenOptions
from flatseat.functions.scalars import amount, first_matching_label, total
from flatseat.loads.merge import read_current
from flatseat.loads.offer_table import OFFERS, OfferTable
from flatseat.operators.joins import shuffle_join
from flatseat.sources.avro import captured_at
from flatseat.sources.replay import (
    SECOND_LOAD_START,
    Replay,
    load_number,
    original_name,
)
from flatseat.sources.store import TableStore
from flatseat.sources.streams import (
    commit_envelopes,
    run_available_now,
    read_capture_stream,
)
from flatseat.sources.tables import read_envelopes
from flatseat.sources.workspace import cached, new_work_dir

RECORDS = "records"
QUARANTINE = "quarantine"

_POSITION_COLUMNS = ("capture_file", "record_no")


def load_bodies(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    options: FlattenOptions = DEFAULT_OPTIONS,
) -> None:
    """Upsert unprocessed files under `landing_dir` into the offer table.

    Each transaction keeps the rows from its latest record. A record is quarantined if it is
    unreadable, has no transaction id, or has an invalid timestamp in its file path.
    """

    def upsert_batch(store: TableStore, envelopes: DataFrame, batch_id: int) -> None:
        if "record_no" not in envelopes.columns:
            if not envelopes.isEmpty():
                raise ValueError(
                    f"the records under {landing_dir} have ids; use an upsert for them"
                )
            return
        with cached(_validate_records(envelopes, options)) as records:
            valid_records = records.filter("sound").drop("sound", "body")
            OfferTable(store, options).upsert_digests(
                valid_records, batch_id, _build_audit_tables(records)
            )

    captures = read_capture_stream(spark, landing_dir)
    run_available_now(commit_envelopes(captures, table_path, upsert_batch))
    store = TableStore(spark, table_path)
    if not store.has_table(RECORDS):
        OfferTable(store, options).declare(captures)
        validated = _validate_records(
            captures.withColumn("record_no", F.lit(None).cast("bigint")), options
        )
        store.declare(
            {name: df.schema for name, df in _build_audit_tables(validated).items()}
        )


def record_outcomes(store: TableStore) -> DataFrame:
    """Return the `status`, stored row count and price total of each record `load_bodies` read."""
    offer_totals = (
        read_current(store, OFFERS)
        .groupBy("transactionId")
        .agg(
            F.count("*").alias("flat_rows"),
            total(amount("optionalServices_price")).alias("price_sum"),
        )
    )
    transactions = (
        OfferTable(store)
        .transactions()
        .select("transactionId", *_POSITION_COLUMNS, "load_no")
    )
    current = shuffle_join(transactions, offer_totals, ["transactionId"], "left").drop(
        "transactionId"
    )
    quarantined = store.read(QUARANTINE).drop("body")
    records = store.read(RECORDS).unionByName(quarantined, allowMissingColumns=True)
    status = first_matching_label(
        quarantined=F.isnull("transactionId"),
        current=F.isnotnull("load_no"),
        superseded=F.lit(True),
    )
    return shuffle_join(records, current, _POSITION_COLUMNS, "left").select(
        *_POSITION_COLUMNS,
        "captured_at",
        status.alias("status"),
        "transactionId",
        *(F.zeroifnull(name).alias(name) for name in ("flat_rows", "price_sum")),
    )


def body_only_capture_load(
    spark: SparkSession, data_dir: str, cutoff: date = SECOND_LOAD_START
) -> DataFrame:
    """Load body-only captures into a new offer table in two batches and report record outcomes."""
    capture_file = F.col("capture_file")
    load_no_col = load_number(captured_at(capture_file), cutoff)
    replay = Replay.of_bodies(read_envelopes(spark, data_dir), load_no_col)
    table_path = new_work_dir(spark, "offer-table")
    for load_no in (1, 2, 2):
        replay.land(load_no)
        load_bodies(spark, replay.landing, table_path)
    return record_outcomes(TableStore(spark, table_path)).withColumn(
        "capture_file", original_name(capture_file)
    )


def _validate_records(envelopes: DataFrame, options: FlattenOptions) -> DataFrame:
    """Add each record's digest and validity flag (`sound`), keeping the body only if invalid."""
    is_valid = F.isnotnull("transactionId") & F.isnotnull("enqueued_at")
    records = digest_envelopes(envelopes, options, keep_all=True)
    return records.withColumns(
        {"sound": is_valid, "body": F.when(~is_valid, F.col("body"))}
    )


def _build_audit_tables(records: DataFrame) -> dict[str, DataFrame]:
    enqueued_at = F.col("enqueued_at")
    audit_cols = (
        *_POSITION_COLUMNS,
        enqueued_at.alias("captured_at"),
        F.to_date(enqueued_at).alias("day"),
    )
    tables = {
        RECORDS: records.filter("sound").select(*audit_cols, "transactionId"),
        QUARANTINE: records.filter(~F.col("sound")).select(*audit_cols, "body"),
    }
    return {name: df.hint("rebalance", "day") for name, df in tables.items()}
