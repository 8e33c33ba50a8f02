"""Discover the attribute keys and seat types to pivot into columns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flatseat.flatten.layout import EMPTY_LAYOUT, Layout
from flatseat.flatten.options import DEFAULT_OPTIONS, FlattenOptions
from flatseat.functions.arrays import (
    array_length,
    concat_lists,
    distinct_non_null,
    or_empty,
    make_struct,
)
from flatseat.functions.request import reference_applies, passenger_legs
from flatseat.operators.aggregates import collect_domain
from flatseat.operators.columns import compute_once


def distinct_names_by_kind(**names_by_kind: Column) -> Column:
    """Return an array of (kind, name) structs, one per distinct non-null name in each input."""

    def tag_with_kind(kind: str, names: Column) -> Column:
        distinct_names = distinct_non_null(or_empty(names))
        return F.transform(
            distinct_names, lambda name: make_struct(kind=F.lit(kind), name=name)
        )

    return F.concat(
        *(tag_with_kind(kind, names) for kind, names in names_by_kind.items())
    )


def find_column_sources(
    digests: DataFrame, options: FlattenOptions = DEFAULT_OPTIONS
) -> DataFrame:
    """Count `messages` by `kind` ('attribute' or 'seat_type') and `name`.

    A key is counted if it applies to a passenger and leg, and a seat type if it has a seat status.
    Messages with no passenger-leg pairs are excluded.
    """

    def applies_to_any_slot(reference: Column) -> Column:
        return F.exists(
            "slots",
            lambda s: reference_applies(
                reference, s["passengerId"], s["seg_idx"], options.match
            ),
        )

    names_by_kind = {"attribute": F.filter("references", applies_to_any_slot)["key"]}
    if "tally" in digests.columns:
        is_leg_scope = options.seat_scope == "leg"
        seat_counts = (
            concat_lists(concat_lists("tally")) if is_leg_scope else F.col("tally")
        )
        names_by_kind["seat_type"] = seat_counts["seat_type"]
    travellers_with_codes = F.filter(
        "travellers", lambda traveller: array_length(traveller["codes"]) > 0
    )
    return (
        compute_once(
            digests, "*", slots=passenger_legs(travellers_with_codes["passengerId"])
        )
        .filter(array_length("slots") > 0)
        .select(F.inline(distinct_names_by_kind(**names_by_kind)))
        .groupBy("kind", "name")
        .agg(F.count("*").alias("messages"))
    )


def discover_layout(
    digests: DataFrame,
    options: FlattenOptions = DEFAULT_OPTIONS,
    base_layout: Layout = EMPTY_LAYOUT,
) -> Layout:
    """Extend `base_layout` with the new keys and seat types found in one pass over the digests.

    New columns are sorted alphabetically. Among names that differ only in case, the most frequent
    comes first, so it keeps the unsuffixed name when `number_clashes` is enabled.
    """
    column_sources = collect_domain(find_column_sources(digests, options))
    column_sources.sort(key=lambda row: (row.name.lower(), -row.messages, row.name))
    return base_layout.widened(
        (row.name for row in column_sources if row.kind == "attribute"),
        (row.name for row in column_sources if row.kind == "seat_type"),
        options.number_clashes,
    )


def profile_dynamic_columns(offers: DataFrame) -> DataFrame:
    """Profile each attribute key and seat type in a wide offer table's pivoted and map columns.

    `entries` counts a key's values or a type's seat statuses, `available` counts the statuses
    of available seats, and `flat_rows` counts the rows with at least one entry.
    """

    def build_entry(
        kind: str, name: Column, entries: Column, available: Column
    ) -> Column:
        return make_struct(
            kind=F.lit(kind),
            name=name,
            entries=entries,
            available=available.cast("int"),
        )

    layout = Layout.of_table(offers.schema)
    attributes = F.transform(
        F.map_entries(layout.attributes()),
        lambda e: build_entry("attribute", e.key, array_length(e.value), F.lit(None)),
    )
    seats = F.transform(
        F.map_entries(layout.seats()),
        lambda e: build_entry(
            "seat_type", e.key, e.value.seat_count, e.value.seats_available
        ),
    )
    return (
        offers.select(F.inline(F.concat(attributes, seats)))
        .filter(F.col("entries") > 0)
        .groupBy("kind", "name")
        .agg(
            F.count("*").alias("flat_rows"),
            F.sum("entries").alias("entries"),
            F.sum("available").alias("available"),
        )
    )
