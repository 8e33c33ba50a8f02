"""Deduplicate deliveries to one per transaction.

Project messages down to the fields a job needs before calling these functions: deduplication is
usually the job's only shuffle of per-message data.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatseat.functions.arrays import ColumnOrName
from flatseat.operators.aggregates import dedupe_by_key
from flatseat.operators.filters import filter_null
from flatseat.schema import STORED_COLUMNS


def get_delivery_columns(messages: DataFrame) -> list[str]:
    """Return the names of the delivery metadata (non-payload) columns."""
    return [name for name in messages.columns if name not in STORED_COLUMNS.values()]


def keep_first_delivery(
    df: DataFrame, *order_by: ColumnOrName, key: str = "transactionId"
) -> DataFrame:
    """Return the first row for each non-null transaction ID."""
    return dedupe_by_key(filter_null(df, key), [key], order_by)


def keep_last_delivery(
    df: DataFrame, *order_by: ColumnOrName, key: str = "transactionId"
) -> DataFrame:
    """Return the last row for each non-null transaction ID."""
    return dedupe_by_key(filter_null(df, key), [key], order_by, last=True)


def require_delivery_time(time_col: str) -> Column:
    """Return the delivery time, failing on null rather than guessing which version is newer."""
    return F.coalesce(
        time_col,
        F.raise_error(f"a delivery has no {time_col}, so its order is unknown"),
    )
