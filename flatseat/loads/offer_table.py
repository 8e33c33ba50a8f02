"""The persisted wide offer table and its three write modes: append, upsert and backfill.

The store's tables are partitioned by the date of `enqueued_at` and always committed together.
`offers` holds the flattened rows, and its schema evolves whenever a load introduces a new attribute
key or seat type. `transactions` is the ledger: it records the envelope selected for each
transaction, including transactions whose message produced no rows.
"""

from collections.abc import Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flatseat.flatten.deliveries import (
    keep_first_delivery,
    require_delivery_time,
    keep_last_delivery,
)
from flatseat.flatten.digest import digest_envelopes
from flatseat.flatten.domains import discover_layout
from flatseat.flatten.layout import Layout
from flatseat.flatten.options import DEFAULT_OPTIONS, FlattenOptions
from flatseat.flatten.wide import OFFER_CORE_COLUMNS, build_offer_rows
from flatseat.functions.times import start_of_day
from flatseat.loads.merge import (
    COMMIT_NO,
    compare_versions,
    read_current,
    replace_partitions,
    superseded,
    with_commit_no,
)
from flatseat.operators.joins import (
    broadcast_if_small,
    hash_semi_join,
    semi_join,
    anti_join,
)
from flatseat.operators.slices import range_partition_messages
from flatseat.sources.replay import (
    SECOND_LOAD_START,
    Replay,
    load_number,
    split_at_cutoff,
)
from flatseat.sources.store import TableStore
from flatseat.sources.streams import (
    commit_envelopes,
    run_available_now,
    read_capture_stream,
)
from flatseat.sources.tables import capture_order, read_envelopes
from flatseat.sources.workspace import Scratch, new_work_dir

OFFERS = "offers"
LEDGER = "transactions"

_KEY = "transactionId"
# A record's position in its file is null when the feed supplies its own envelope IDs.
_POSITION_COLUMN_TYPES = {"capture_file": "string", "record_no": "bigint"}
_VERSION_COLUMNS = ("enqueued_at", *_POSITION_COLUMN_TYPES, "envelope_id")
_DIGEST_NO = "digest_no"


class _StagedDigests:
    """One load's digests, staged to files so deduplication runs on the narrow `versions` projection.

    Deduplicating full digests would sort all of a task's parsed data, which is many times larger
    than its compressed input. Each digest has a unique ID, so even exact duplicates yield one row.
    """

    def __init__(self, scratch: Scratch, digests: DataFrame) -> None:
        self._scratch = scratch
        # Stage rather than cache: recomputed rows could be assigned different IDs.
        self._rows = scratch.stage(
            digests.withColumn(_DIGEST_NO, F.monotonically_increasing_id())
        )
        self.versions = self._rows.select(_KEY, *_VERSION_COLUMNS, _DIGEST_NO)

    def fetch(self, versions: DataFrame) -> DataFrame:
        """Return the full digests for a subset of `versions`, which is read more than once."""
        selected = hash_semi_join(
            self._rows, versions.select(_DIGEST_NO), versions.count()
        )
        return self._scratch.cache(selected.drop(_DIGEST_NO))


class OfferTable:
    """Manages the offer table in a store. Each row records the `load_no` that wrote it."""

    def __init__(
        self, store: TableStore, options: FlattenOptions = DEFAULT_OPTIONS
    ) -> None:
        self.store = store
        self.options = options

    @property
    def layout(self) -> Layout:
        """The attribute keys and seat types seen across all loads so far."""
        return Layout.of_table(self.store.schema(OFFERS))

    def rows(self, days: Sequence[date] | None = None) -> DataFrame:
        """Return the current flattened rows. Columns added later are empty or 0 in older rows."""
        return self.layout.conformed(
            read_current(self.store, OFFERS, days).drop(COMMIT_NO)
        )

    def transactions(self, days: Sequence[date] | None = None) -> DataFrame:
        """Return the current ledger, with one row per transaction."""
        return read_current(self.store, LEDGER, days).drop(COMMIT_NO)

    def declare(self, envelopes: DataFrame) -> None:
        """Register the schemas so a new table reads as empty, without scanning the envelopes."""
        if not self.store.has_table(OFFERS):
            tables = self._tables(
                self._digests(envelopes), layout=self.layout, at_most=0
            )
            self.store.declare({name: df.schema for name, df in tables.items()})

    def append_new(
        self,
        envelopes: DataFrame,
        load_no: int | None = None,
        batch_id: int | None = None,
    ) -> None:
        """Append the earliest delivery of each transaction that is not yet in the ledger."""
        with Scratch(self.store.spark, "digests") as scratch:
            staged = _StagedDigests(scratch, self._digests(envelopes))
            incoming = scratch.cache(
                keep_first_delivery(staged.versions, *_VERSION_COLUMNS)
            )
            if self.store.partitions(LEDGER):
                key_count = incoming.count()
                incoming_keys = incoming.select(_KEY)
                existing_keys = semi_join(
                    self.store.read(LEDGER).select(_KEY), incoming_keys, key_count
                )
                incoming = scratch.cache(anti_join(incoming, existing_keys, key_count))
            self.store.commit(
                self._tables(staged.fetch(incoming), load_no), batch_id=batch_id
            )

    def upsert(self, envelopes: DataFrame) -> None:
        """Replace each transaction's rows with those of its latest delivery, which may have none.

        Existing files are never rewritten. A delivery without a timestamp fails the load.
        """
        self.upsert_digests(digest_envelopes(envelopes, self.options))

    def upsert_digests(
        self,
        digests: DataFrame,
        batch_id: int | None = None,
        extra_tables: Mapping[str, DataFrame] | None = None,
    ) -> None:
        """Upsert already parsed envelopes, writing any `extra_tables` in the same commit."""
        store = self.store
        extras = dict(extra_tables or {})
        with Scratch(store.spark, "digests") as scratch:
            staged = _StagedDigests(scratch, _prepare_digests(digests))
            latest = scratch.cache(
                keep_last_delivery(staged.versions, *_VERSION_COLUMNS)
            )
            if not store.partitions(LEDGER):
                return store.commit(
                    self._tables(staged.fetch(latest)) | extras, batch_id=batch_id
                )
            version = F.struct(*_VERSION_COLUMNS)
            compared = scratch.cache(
                compare_versions(store, LEDGER, latest, _KEY, version)
            )
            tables = self._tables(
                staged.fetch(compared.filter(F.col("action") != "stale"))
            )
            store.commit(
                tables | superseded(store, compared, _KEY) | extras, batch_id=batch_id
            )

    def build(self, envelopes: DataFrame) -> None:
        """Overwrite the whole table using the first captured envelope of each transaction."""
        with Scratch(self.store.spark, "digests") as scratch:
            staged = _StagedDigests(scratch, self._digests(envelopes))
            earliest = scratch.cache(
                keep_first_delivery(staged.versions, *capture_order(envelopes))
            )
            tables = self._tables(staged.fetch(earliest))
            replace_partitions(self.store, tables, self.store.partitions(LEDGER))

    def rebuild_days(
        self, envelopes: DataFrame, first_day: date, last_day: date
    ) -> None:
        """Rebuild the partitions in an inclusive date range, leaving all other files untouched.

        Existing transactions are rebuilt from the envelope recorded in the ledger, so no earlier
        load is reverted; `LookupError` is raised if that envelope is missing from the input. New
        transactions are added from their first envelope. Only envelopes in the range are parsed.
        """
        if last_day < first_day:
            raise ValueError(
                f"the last day, {last_day}, is before the first, {first_day}"
            )
        days = [
            first_day + timedelta(n) for n in range((last_day - first_day).days + 1)
        ]
        start = start_of_day(first_day)
        end = start_of_day(last_day + timedelta(1))
        in_range = (F.col("enqueued_at") >= start) & (F.col("enqueued_at") < end)

        recorded = self.transactions(days).selectExpr(
            _KEY, "envelope_id", "true AS recorded"
        )
        expected_count = recorded.count()
        is_unrecorded = F.isnull("recorded")
        with Scratch(self.store.spark, "digests") as scratch:
            staged = _StagedDigests(scratch, self._digests(envelopes.filter(in_range)))
            flagged = staged.versions.join(
                broadcast_if_small(recorded, expected_count),
                [_KEY, "envelope_id"],
                "left",
            )
            selected = scratch.cache(
                keep_first_delivery(flagged, is_unrecorded, *capture_order(envelopes))
            )
            found_count, unrecorded_count = selected.agg(
                F.count("recorded"), F.count_if(is_unrecorded)
            ).first()
            if found_count < expected_count:
                raise LookupError(
                    f"{expected_count - found_count} recorded envelopes were not given"
                )
            ledger_keys = self.store.read(LEDGER).select(_KEY)
            unrecorded_keys = selected.filter(is_unrecorded).select(_KEY)
            out_of_range_keys = semi_join(
                ledger_keys, unrecorded_keys, unrecorded_count
            )
            to_rebuild = scratch.cache(
                anti_join(selected, out_of_range_keys, unrecorded_count)
            )
            replace_partitions(self.store, self._tables(staged.fetch(to_rebuild)), days)

    def _digests(self, envelopes: DataFrame) -> DataFrame:
        return _prepare_digests(digest_envelopes(envelopes, self.options))

    def _tables(
        self,
        digests: DataFrame,
        load_no: int | None = None,
        layout: Layout | None = None,
        at_most: int | None = None,
    ) -> dict[str, DataFrame]:
        layout = layout or discover_layout(digests, self.options, self.layout)
        load_no_col = F.col(COMMIT_NO) if load_no is None else F.lit(load_no)
        digests = with_commit_no(self.store, digests).withColumn("load_no", load_no_col)
        # Repartition before the fan-out to shuffle digests rather than wide rows.
        by_day = range_partition_messages(
            digests.drop(*_POSITION_COLUMN_TYPES), ["day", _KEY], at_most
        )
        ledger = digests.select(_KEY, *_VERSION_COLUMNS, "load_no", COMMIT_NO, "day")
        return {
            OFFERS: build_offer_rows(by_day, layout, self.options),
            LEDGER: ledger.hint("rebalance", "day"),
        }


def load_new_captures(
    spark: SparkSession,
    landing_dir: str,
    table_path: str,
    load_no: int | None = None,
    options: FlattenOptions = DEFAULT_OPTIONS,
) -> None:
    """Append new transactions from the unprocessed Avro files under `landing_dir`.

    Processed files are tracked by a file stream checkpoint inside the table directory. An
    interrupted run is completed by the next one, and reruns are idempotent.
    """

    def append_batch(store: TableStore, envelopes: DataFrame, batch_id: int) -> None:
        OfferTable(store, options).append_new(envelopes, load_no, batch_id)

    captures = read_capture_stream(spark, landing_dir)
    run_available_now(commit_envelopes(captures, table_path, append_batch))
    OfferTable(TableStore(spark, table_path), options).declare(captures)


def backfill_days(
    envelopes: DataFrame,
    table_path: str,
    first_day: date,
    last_day: date,
    annotation_names: Sequence[str],
) -> None:
    """Backfill a date range, keeping row annotations and those listed in `annotation_names`."""
    options = FlattenOptions(annotation_names=annotation_names)
    store = TableStore(envelopes.sparkSession, table_path)
    OfferTable(store, options).rebuild_days(envelopes, first_day, last_day)


def incremental_offer_load(
    spark: SparkSession, data_dir: str, cutoff: date = SECOND_LOAD_START
) -> DataFrame:
    """Append the envelopes to a new offer table in two loads and return the resulting rows.

    Each run relies only on persisted state, and the second load is run twice.
    """
    load_no_col = load_number(F.col("enqueued_at"), cutoff)
    replay = Replay.of_captures(read_envelopes(spark, data_dir), load_no_col)
    table_path = new_work_dir(spark, "offer-table")
    for load_no in (1, 2, 2):
        replay.land(load_no)
        load_new_captures(spark, replay.landing, table_path, load_no)
    return read_current(TableStore(spark, table_path), OFFERS).select(
        *OFFER_CORE_COLUMNS, "load_no"
    )


def offer_rows_upsert(
    spark: SparkSession, data_dir: str, cutoff: date = SECOND_LOAD_START
) -> DataFrame:
    """Upsert the envelopes into a new offer table in two loads and return the current rows."""
    envelopes = read_envelopes(spark, data_dir)
    table = OfferTable(TableStore(spark, new_work_dir(spark, "offer-table")))
    for batch in split_at_cutoff(envelopes, cutoff):
        table.upsert(batch)
    return table.rows().select(*OFFER_CORE_COLUMNS)


def offer_day_backfill(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 3, 27),
    last_day: date = date(2025, 3, 28),
    annotation_names: Sequence[str] = (),
) -> DataFrame:
    """Build the offer table, backfill a date range with fewer annotations, and aggregate by day."""
    envelopes = read_envelopes(spark, data_dir)
    table_path = new_work_dir(spark, "offer-table")
    OfferTable(TableStore(spark, table_path)).build(envelopes)
    backfill_days(envelopes, table_path, first_day, last_day, annotation_names)
    return (
        read_current(TableStore(spark, table_path), OFFERS)
        .groupBy("day")
        .agg(
            F.count("*").alias("flat_rows"),
            F.count_distinct(_KEY).alias("transactions"),
            F.sum(F.array_size("annotation_names")).alias("labels"),
            (F.max("load_no") > 1).alias("rebuilt"),
        )
    )


def _prepare_digests(digests: DataFrame) -> DataFrame:
    """Drop digests with a null transaction ID, then add `day` and any missing version columns."""
    missing_cols = {
        name: F.lit(None).cast(dtype)
        for name, dtype in _POSITION_COLUMN_TYPES.items()
        if name not in digests.columns
    }
    day = F.to_date(require_delivery_time("enqueued_at"))
    return digests.filter(F.isnotnull(_KEY)).withColumns({**missing_cols, "day": day})
