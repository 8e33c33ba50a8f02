"""Projections and renames. Column names are treated literally and may contain dots or spaces."""

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatseat.functions.arrays import ColumnOrName, first_element, make_struct

# Field names, or a mapping from output column name to source field.
Fields = Sequence[str] | Mapping[str, str]


class NameClashError(ValueError):
    """Raised when two column names would be ambiguous to Spark."""


def quoted(name: str) -> str:
    """Quote a name with backticks so that Spark parses it as a single identifier."""
    return "`" + name.replace("`", "``") + "`"


def check_names(names: Iterable[str]) -> None:
    """Raises `NameClashError` if two names are equal or differ only in case."""
    case_variants = defaultdict(list)
    for name in names:
        case_variants[name.lower()].append(name)
    if collisions := [group for group in case_variants.values() if len(group) > 1]:
        raise NameClashError(
            f"column names are equal or differ only in case: {collisions}"
        )


def numbered_names(names: Sequence[str], taken: Iterable[str] = ()) -> list[str]:
    """Add a numeric suffix to names that collide with an earlier or `taken` one: `tier`, `Tier_2`."""
    used = {name.lower() for name in taken}
    reserved = used | {name.lower() for name in names}
    result = []
    for name in names:
        if name.lower() in used:
            name = next(
                f"{name}_{n}" for n in count(2) if f"{name}_{n}".lower() not in reserved
            )
        used.add(name.lower())
        reserved.add(name.lower())
        result.append(name)
    return result


def sanitize_names(df: DataFrame, old: str = ".", new: str = "-") -> DataFrame:
    """Replace `old` with `new` in top-level column names, leaving nested fields unchanged."""
    return _rename_columns(df, [name.replace(old, new) for name in df.columns])


def prefix_columns(
    df: DataFrame, prefix: str, exclude: Sequence[str] = ()
) -> DataFrame:
    """Prefix every column not in `exclude`, for example to namespace pivoted columns."""
    return _rename_columns(
        df, [name if name in exclude else prefix + name for name in df.columns]
    )


def strip_prefix(df: DataFrame, prefix: str) -> DataFrame:
    """Remove one leading occurrence of `prefix` from each column name that has it."""
    return _rename_columns(df, [name.removeprefix(prefix) for name in df.columns])


def alias_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Copy columns, given as {new name: existing name}, keeping the originals."""
    return _append_columns(df, {new: quoted(old) for new, old in mapping.items()})


def select_drop(
    df: DataFrame, keep: Sequence[str] | None = None, drop: Sequence[str] = ()
) -> DataFrame:
    """Select the `keep` columns (all by default) except those in `drop`, which need not exist."""
    names = df.columns if keep is None else keep
    return df.select(*(quoted(name) for name in names if name not in drop))


def extract_field(
    df: DataFrame, struct: str, field: str, alias: str | None = None
) -> DataFrame:
    """Add one struct field as a top-level column."""
    return promote_fields(df, struct, {alias or field: field})


def promote_fields(
    df: DataFrame, struct: str, fields: Fields, prefix: str = ""
) -> DataFrame:
    """Add struct fields as top-level columns, with an optional prefix."""
    sources = _sources(fields, prefix)
    return _append_columns(
        df, {name: f"{quoted(struct)}.{quoted(f)}" for name, f in sources.items()}
    )


def promote_first_element(
    df: DataFrame, array_col: str, fields: Fields, prefix: str = ""
) -> DataFrame:
    """Add fields of an array's first struct as columns, or nulls if the array has no elements."""
    first = first_element(quoted(array_col))
    return _append_columns(
        df, {name: first[field] for name, field in _sources(fields, prefix).items()}
    )


def pluck_field(df: DataFrame, array_col: str, field: str) -> DataFrame:
    """Replace an array of structs with an array of the values of one field."""
    return df.withColumn(array_col, F.col(quoted(array_col))[field])


def spread_array(df: DataFrame, array_col: str, names: Sequence[str]) -> DataFrame:
    """Add array elements as columns, matched to `names` by position."""
    elements = (f"get({quoted(array_col)}, {index})" for index in range(len(names)))
    return _rename_columns(df.selectExpr("*", *elements), [*df.columns, *names])


def compute_once(df: DataFrame, /, *keep: ColumnOrName, **costly: Column) -> DataFrame:
    """Select columns, preventing downstream filters and generators from re-evaluating `costly`.

    Catalyst pushes a filter below a projection by inlining the projected expression, and it infers
    such a filter before every `explode`. A JSON parse or seat map traversal would then run two or
    three times per row. A single-row generator acts as a barrier to this predicate pushdown.
    """
    return df.select(*keep, F.inline(F.array(make_struct(**costly))))


def _rename_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    check_names(names)
    return df.toDF(*names)


def _append_columns(
    df: DataFrame, new_columns: Mapping[str, ColumnOrName]
) -> DataFrame:
    # Names come from data, so keep them out of SQL text, where Spark would substitute `${...}`.
    return _rename_columns(
        df.select("*", *new_columns.values()), [*df.columns, *new_columns]
    )


def _sources(fields: Fields, prefix: str) -> dict[str, str]:
    sources = (
        fields if isinstance(fields, Mapping) else {field: field for field in fields}
    )
    return {prefix + name: field for name, field in sources.items()}
