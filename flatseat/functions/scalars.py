"""Scalar expressions. Unparseable strings yield null, even in ANSI mode."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from flatseat.functions.arrays import ColumnOrName, as_column

MONEY_TYPE = "decimal(12,2)"

# `\z` anchors at the end of the input; `$` would also accept a trailing newline.
_INTEGER_PATTERN = r"^ *[+-]?[0-9]+ *\z"
_AMOUNT_PATTERN = r"^-?[0-9]{1,9}(\.[0-9]{1,2})?\z"
_DATE_PREFIX_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"

_TABLE_CODE_LENGTH = 3


def slice_code(text: ColumnOrName, start: int, length: int) -> Column:
    """Extract a fixed-width code at a 1-based position, truncated if the string is too short."""
    return F.substring(text, start, length)


def lenient_int(text: ColumnOrName) -> Column:
    """Parse an int with an optional sign and surrounding spaces; overflow yields null."""
    text = as_column(text)
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("int"))


def amount(text: ColumnOrName) -> Column:
    """Parse an amount with up to nine digits and two decimals; `N/A` or `1,200` yields null."""
    text = as_column(text)
    return F.when(text.rlike(_AMOUNT_PATTERN), text.try_cast(MONEY_TYPE))


def leading_date(text: ColumnOrName) -> Column:
    """Parse a yyyy-MM-dd prefix as a date; an invalid calendar date yields null."""
    text = as_column(text)
    return F.when(
        text.rlike(_DATE_PREFIX_PATTERN), F.substring(text, 1, 10).try_cast("date")
    )


def merge_typed_value(number: ColumnOrName, text: ColumnOrName) -> Column:
    """Return `number` formatted as a double string, falling back to `text`."""
    number_str = as_column(number).try_cast("double").cast("string")
    return F.coalesce(number_str, as_column(text).cast("string"))


def status_flag(status: ColumnOrName, value: str) -> Column:
    """Return 1 if the status equals the value, otherwise 0 (including for null)."""
    return as_column(status).eqNullSafe(value).cast("int")


def has_prefix_or_name(name: ColumnOrName, prefix: str, names: Sequence[str]) -> Column:
    """Check whether a name starts with the literal prefix or is in `names`."""
    name = as_column(name)
    return (
        name.startswith(prefix) | name.isin(*names)
        if names
        else name.startswith(prefix)
    )


def annotation_label(name: ColumnOrName, prefix: str) -> Column:
    """Extract the table code after the prefix and one separator; return other names unchanged."""
    name = as_column(name)
    code = slice_code(name, len(prefix) + 2, _TABLE_CODE_LENGTH)
    return F.when(name.startswith(prefix), code).otherwise(name)


def first_matching_label(**conditions: Column) -> Column:
    """Return the name of the first true condition, or null if none is true."""
    return F.coalesce(*(F.when(cond, name) for name, cond in conditions.items()))


def all_matching_labels(**conditions: Column) -> Column:
    """Return the names of all true conditions as an array."""
    return F.array_compact(
        F.array(*(F.when(cond, name) for name, cond in conditions.items()))
    )


def total(col: ColumnOrName) -> Column:
    """Return the aggregate sum, or 0 if there are no non-null values."""
    return F.coalesce(F.sum(col), F.lit(0))
