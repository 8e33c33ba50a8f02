"""Row-level diff between two versions of a table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flatseat.functions.arrays import string_array
from flatseat.functions.scalars import first_matching_label
from flatseat.operators.columns import compute_once, quoted


def diff_tables(
    old_df: DataFrame,
    new_df: DataFrame,
    keys: Sequence[str],
    compare_cols: Sequence[str] | Mapping[str, str],
    output_cols: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the keys of 'added', 'removed' and 'changed' rows, with their sorted `changed_columns`.

    `keys` must uniquely identify rows in each table. Key and value comparisons are null-safe.
    `compare_cols` may map each column to the name it is reported under. Each {NAME: column} entry
    in `output_cols` adds `old_NAME` and `new_NAME`.
    """
    labels = (
        compare_cols
        if isinstance(compare_cols, Mapping)
        else {name: name for name in compare_cols}
    )
    columns, output_cols = sorted(labels, key=labels.get), output_cols or {}
    values = F.struct(*map(quoted, dict.fromkeys([*columns, *output_cols.values()])))
    before, after = (
        df.select(F.struct(*map(quoted, keys)).alias("_key"), values.alias(side))
        for side, df in (("_old", old_df), ("_new", new_df))
    )
    equality_checks = [
        F.equal_null(f"_old.{quoted(name)}", f"_new.{quoted(name)}") for name in columns
    ]
    joined = compute_once(
        before.join(after.hint("merge"), "_key", "full"),
        "*",
        _equal=F.array(*equality_checks).cast("array<boolean>"),
    )
    change_type = first_matching_label(
        added=F.isnull("_old"),
        removed=F.isnull("_new"),
        changed=F.array_contains("_equal", False),
    )
    changed_columns = F.filter(
        string_array([labels[name] for name in columns]),
        lambda _, index: (F.col("change") == "changed") & ~F.get("_equal", index),
    )
    output_exprs = (
        F.col(f"_{side}.{quoted(column)}").alias(f"{side}_{name}")
        for name, column in output_cols.items()
        for side in ("old", "new")
    )
    return (
        joined.withColumn("change", change_type)
        .filter(F.isnotnull("change"))
        .select(
            "_key.*", "change", changed_columns.alias("changed_columns"), *output_exprs
        )
    )
