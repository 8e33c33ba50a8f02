"""Map attribute keys and seat types to the pivoted columns of a wide table."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructType

from flatseat.functions.arrays import make_struct, string_array
from flatseat.operators.columns import check_names, numbered_names, quoted

# An attribute key K becomes the column osm_K; a seat type T becomes T_count and T_available.
ATTRIBUTE_PREFIX = "osm_"
SEAT_SUFFIXES = ("_count", "_available")

# Overflow map columns for the keys and seat types that a layout does not pivot.
OTHER_ATTRIBUTES = "other_attributes"
OTHER_SEATS = "other_seats"

# Metadata key for the original name of a column with a numeric suffix. It is persisted in Parquet.
_PLAIN_NAME = "plain_name"


@dataclass(frozen=True)
class Layout:
    """The attribute keys and seat types to pivot into columns, in column order.

    The rest go to the `other_attributes` and `other_seats` maps, unless `keep_others` is false.
    `names` overrides the default column names. Column names must be unique, ignoring case.
    """

    attribute_keys: Sequence[str] = ()
    seat_types: Sequence[str] = ()
    keep_others: bool = True
    names: Sequence[str] | None = None

    def __post_init__(self) -> None:
        check_names(self.columns)

    @classmethod
    def of_table(cls, schema: StructType) -> "Layout":
        """Infer the layout of an existing wide table from its schema."""
        fields = [
            (field.metadata.get(_PLAIN_NAME, field.name), field) for field in schema
        ]
        array_columns = {
            plain_name: f.name
            for plain_name, f in fields
            if isinstance(f.dataType, ArrayType)
        }
        int_columns = {
            plain_name: f.name
            for plain_name, f in fields
            if isinstance(f.dataType, IntegerType)
        }
        count_suffix, available_suffix = SEAT_SUFFIXES
        keys = [
            n.removeprefix(ATTRIBUTE_PREFIX)
            for n in array_columns
            if n.startswith(ATTRIBUTE_PREFIX)
        ]
        candidate_types = (
            name.removesuffix(count_suffix)
            for name in int_columns
            if name.endswith(count_suffix)
        )
        seat_types = [
            name for name in candidate_types if name + available_suffix in int_columns
        ]
        names = [
            array_columns[plain_name] for plain_name in _build_column_names(keys, ())
        ]
        names += [
            int_columns[plain_name]
            for plain_name in _build_column_names((), seat_types)
        ]
        return cls(keys, seat_types, OTHER_ATTRIBUTES in schema.names, names)

    @property
    def columns(self) -> list[str]:
        """The attribute columns followed by the seat columns."""
        return list(
            self.names or _build_column_names(self.attribute_keys, self.seat_types)
        )

    @property
    def attribute_columns(self) -> list[str]:
        """The attribute column names, one per attribute key."""
        return self.columns[: len(self.attribute_keys)]

    @property
    def seat_columns(self) -> list[str]:
        """The seat column names, two per seat type."""
        return self.columns[len(self.attribute_keys) :]

    @property
    def plain_names(self) -> dict[str, str]:
        """A mapping from each column name to its default name, without any collision suffix."""
        return dict(
            zip(self.columns, _build_column_names(self.attribute_keys, self.seat_types))
        )

    def widened(
        self,
        attribute_keys: Iterable[str],
        seat_types: Iterable[str],
        number_clashes: bool = True,
    ) -> "Layout":
        """Return a layout extended with new keys and seat types. Existing columns keep their names.

        A name that differs from an earlier one only in case gets a numeric suffix (`osm_tier`,
        `osm_Tier_2`), or raises `NameClashError` if `number_clashes` is false.
        """
        new_keys = [key for key in attribute_keys if key not in self.attribute_keys]
        new_types = [name for name in seat_types if name not in self.seat_types]
        new_columns = _build_column_names(new_keys, new_types)
        if number_clashes:
            new_columns = numbered_names(new_columns, taken=self.columns)
        return Layout(
            (*self.attribute_keys, *new_keys),
            (*self.seat_types, *new_types),
            self.keep_others,
            (
                *self.attribute_columns,
                *new_columns[: len(new_keys)],
                *self.seat_columns,
                *new_columns[len(new_keys) :],
            ),
        )

    def labelled(self, df: DataFrame) -> DataFrame:
        """Record the original name in the metadata of each column with a collision suffix."""
        input_columns = df.columns
        for column, plain_name in self.plain_names.items():
            if column != plain_name and column in input_columns:
                with_metadata = F.col(quoted(column)).alias(
                    column, metadata={_PLAIN_NAME: plain_name}
                )
                df = df.select(
                    *(
                        with_metadata if name == column else quoted(name)
                        for name in input_columns
                    )
                )
        return df

    def conformed(self, df: DataFrame) -> DataFrame:
        """Conform a wide table to this layout, which must be a superset of the table's layout.

        Missing columns, and nulls in rows written before a column was added, default to an empty
        array for attributes and 0 for seat counts.
        """
        input_layout = Layout.of_table(df.schema)
        column_by_source = dict(zip(input_layout._sources(), input_layout.columns))
        filled_columns = {}
        for column, source in zip(self.columns, self._sources()):
            default = string_array([]) if source[0] == ATTRIBUTE_PREFIX else F.lit(0)
            value = (
                F.coalesce(quoted(column_by_source[source]), default)
                if source in column_by_source
                else default
            )
            filled_columns[column] = value.alias(column)
        input_columns = df.columns
        pivoted_columns = set(input_layout.columns)
        static_columns = [
            quoted(name) for name in input_columns if name not in pivoted_columns
        ]
        insert_idx = min(
            map(input_columns.index, pivoted_columns), default=len(static_columns)
        )
        return self.labelled(
            df.select(
                *static_columns[:insert_idx],
                *filled_columns.values(),
                *static_columns[insert_idx:]
            )
        )

    def attributes(self) -> Column:
        """Return a map from each of a row's attribute keys, pivoted or not, to its values."""
        value_arrays = F.array(*map(quoted, self.attribute_columns)).cast(
            "array<array<string>>"
        )
        return self._with_others(self.attribute_keys, value_arrays, OTHER_ATTRIBUTES)

    def seats(self) -> Column:
        """Return a map from each of a row's seat types to `seat_count` and `seats_available`."""
        names = [quoted(name) for name in self.seat_columns]
        pairs = (
            make_struct(count=count, free=available)
            for count, available in zip(names[::2], names[1::2])
        )
        counts = F.array(*pairs).cast(
            "array<struct<seat_count: int, seats_available: int>>"
        )
        return self._with_others(self.seat_types, counts, OTHER_SEATS)

    def _with_others(
        self, keys: Sequence[str], values: Column, overflow_col: str
    ) -> Column:
        pivoted_map = F.map_from_arrays(string_array(keys), values)
        return (
            F.map_concat(pivoted_map, overflow_col) if self.keep_others else pivoted_map
        )

    def _sources(self) -> list[tuple[str, str]]:
        return [
            *((ATTRIBUTE_PREFIX, key) for key in self.attribute_keys),
            *((suffix, name) for name in self.seat_types for suffix in SEAT_SUFFIXES),
        ]


def _build_column_names(
    attribute_keys: Iterable[str], seat_types: Iterable[str]
) -> list[str]:
    return [
        *(ATTRIBUTE_PREFIX + key for key in attribute_keys),
        *(name + suffix for name in seat_types for suffix in SEAT_SUFFIXES),
    ]


EMPTY_LAYOUT = Layout(keep_others=False)

# Layout for summaries that require a fixed schema: the attribute keys that the feed always sends,
# and the paid seat types (a cabin zone followed by aisle, middle or window).
STANDARD_LAYOUT = Layout(
    attribute_keys=(
        "bag_count",
        "bundle",
        "demand_index",
        "fare_brand",
        "lead_days",
        "miles",
        "party_size",
        "promo",
        "tier",
        "trip_kind",
    ),
    seat_types=tuple(
        zone + position for zone in ("BH", "FZ", "LR", "QZ", "XT") for position in "AMW"
    ),
    keep_others=False,
)
