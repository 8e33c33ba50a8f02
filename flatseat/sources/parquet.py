"""Write output tables as Parquet."""

from collections.abc import Sequence
from typing import Literal, get_args

from pyspark.sql import DataFrame

from flatseat.operators.columns import select_drop

WriteMode = Literal["errorifexists", "append", "ignore"]


def parquet_sink(
    df: DataFrame,
    path: str,
    mode: WriteMode = "errorifexists",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Write a table and return it as read back from `path`.

    Overwrite mode is unsupported because it is not atomic: a failure mid-write would leave neither
    the old table nor the new one. Use a `TableStore` for tables whose rows need to be replaced.
    """
    if mode not in get_args(WriteMode):
        raise ValueError(f"mode must be one of {get_args(WriteMode)}, not {mode!r}")
    df.write.parquet(path, mode, list(partition_by))
    return select_drop(
        df.sparkSession.read.schema(df.schema).parquet(path), keep=df.columns
    )
