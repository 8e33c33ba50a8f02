"""Predicate that determines whether a scoped reference applies to a row."""

import operator
from collections.abc import Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

Match = Literal["any", "all"]


def in_scope(
    global_flag: Column, pairs: Sequence[tuple[Column, Column]], match: Match
) -> Column:
    """Check whether a reference applies, given its flag and (reference value, row value) pairs.

    With "any", the reference applies if the flag is non-null (even false) or any pair is equal.
    With "all", either the flag must be true, or at least one reference value must be non-null and
    all non-null ones must match. A null reference value is unspecified; a null result means false.
    """
    any_match = reduce(
        operator.or_, (expected == actual for expected, actual in pairs), F.lit(False)
    )
    if match == "any":
        return global_flag.isNotNull() | any_match
    if match == "all":
        null_or_equal = (
            expected.isNull() | (expected == actual) for expected, actual in pairs
        )
        return global_flag | reduce(operator.and_, null_or_equal, any_match)
    raise ValueError(f"match must be 'any' or 'all', not {match!r}")
