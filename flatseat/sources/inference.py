"""Schema inference for JSON payloads.

Each payload is traversed within its own row, producing one row per distinct *node* and value type.
Types are then resolved by aggregating those rows, so no sampling is needed and objects with any
number of distinct keys are distributed across the cluster.

A node is identified by its path: `/` precedes each URL-encoded key, and `[` denotes array elements.
An *entry* is a node path, a space, and either the value's outline (see `json_outline`) or its type.
"""

from collections import defaultdict
from collections.abc import Callable
from urllib.parse import quote_plus, unquote_plus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from flatseat.functions.arrays import (
    bind,
    flat_map,
    or_empty,
    make_struct,
    string_array,
)
from flatseat.functions.scalars import first_matching_label, total
from flatseat.operators.aggregates import collect_domain
from flatseat.operators.columns import numbered_names
from flatseat.operators.joins import semi_join, anti_join
from flatseat.sources.payloads import (
    json_parse_declared,
    json_outline,
    parse_object,
    top_level_values,
)
from flatseat.sources.workspace import stage

# Numeric types, ordered from widest to narrowest. "huge" is an integer that overflows 64 bits.
NUMBER_KINDS = ("double", "huge", "bigint")
_LEAF_TYPES = {
    "string": StringType(),
    "boolean": BooleanType(),
    "bigint": LongType(),
    "huge": StringType(),
    "double": DoubleType(),
}


def infer_schema(
    df: DataFrame, json_col: str, requested_schema: StructType | None = None
) -> StructType:
    """Infer one schema for all readable payloads. Its size is limited like that of a pivot.

    Numeric fields are bigint if all values are 64-bit integers, and double if any has a decimal point
    or exponent. Larger integers, mixed-type fields and all-null fields are inferred as string.

    If `requested_schema` is given, only its fields are inspected and the result has exactly those
    fields. Each gets its inferred type, or the requested type if none can be inferred.
    """
    if requested_schema is None:
        entries_df = df.select(
            _member_entries(F.lit(""), top_level_values(json_col)).alias("entries")
        )
    else:
        # Most values are identical once their strings are emptied, so deduplicate before traversing.
        values_df = df.select(
            F.explode_outer(_select_entries(json_col, requested_schema)).alias("entry")
        )
        entries_df = (
            values_df.dropna().distinct().select(F.array("entry").alias("entries"))
        )
    nodes_df = _explode_nodes(
        entries_df.select(_traverse_entries(F.col("entries")).alias("nodes"))
    )
    node_types = dict(
        collect_domain(nodes_df.groupBy("node").agg(_common_type("kind").alias("kind")))
    )
    child_keys = defaultdict(list)
    for parent, _, key in (
        node.rpartition("/") for node in node_types if not node.endswith("[")
    ):
        child_keys[parent].append(unquote_plus(key))

    def resolve_type(node: str, declared_type: DataType | None) -> DataType:
        type_name = node_types.get(node)
        if isinstance(declared_type, ArrayType):
            return ArrayType(resolve_type(f"{node}[", declared_type.elementType))
        if isinstance(declared_type, StructType):
            return build_struct(
                node, {field.name: field.dataType for field in declared_type}
            )
        if type_name == "array":
            return ArrayType(resolve_type(f"{node}[", None))
        if not node or (type_name == "struct" and child_keys[node]):
            return build_struct(node, dict.fromkeys(sorted(child_keys[node])))
        return _LEAF_TYPES.get(type_name, declared_type or StringType())

    def build_struct(
        node: str, declared_types: dict[str, DataType | None]
    ) -> StructType:
        fields = (
            (key, resolve_type(_member_path(node, key), dtype))
            for key, dtype in declared_types.items()
        )
        return StructType([StructField(key, dtype) for key, dtype in fields])

    return resolve_type("", requested_schema)


def json_parse_inferred(
    df: DataFrame, json_col: str, corrupt_col: str = "corrupt_record", dot: str = "."
) -> DataFrame:
    """Replace a JSON string column with its inferred fields. Requires one extra pass over the data.

    Dots in top-level keys are replaced with `dot`. Names that collide with a sibling field or an
    existing column get a numeric suffix: `Timing`, `timing_2`.
    """
    schema = infer_schema(df, json_col)
    sanitized_schema = StructType(
        [StructField(f.name.replace(".", dot), f.dataType) for f in schema]
    )
    output_schema = _deduplicate_field_names(
        sanitized_schema, *df.drop(json_col).columns, corrupt_col
    )
    return json_parse_declared(df, json_col, schema, corrupt_col, output_schema)


def field_profile(
    df: DataFrame, json_col: str, id_col: str, dot: str = "."
) -> DataFrame:
    """Return the `field_path`, `field_type` and non-null `row_count` of every field at any depth.

    Paths join keys with '/', after replacing dots in the top-level key with `dot`; fields with the
    same path are merged. Integers of any size are reported as bigint, and mixed-type fields as string
    with no nested fields. Rows are deduplicated by `id_col`. Nothing is collected to the driver.
    """

    def to_field_path(node: Column) -> Column:
        return F.replace(
            F.replace(node, F.lit("[")), F.lit(quote_plus("/")), F.lit("/")
        )

    def add_non_null_markers(nodes: Column) -> Column:
        non_null = F.filter(nodes, lambda node: ~node.endswith(" null"))
        markers = F.transform(
            non_null,
            lambda node: _make_entry(to_field_path(_entry_path(node)), F.lit("filled")),
        )
        return F.array_union(nodes, markers)

    nodes = _traverse_entries(
        _member_entries(F.lit(""), top_level_values(json_col), dot)
    )
    deduplicated_df = df.select(
        id_col, bind(nodes, add_non_null_markers).alias("nodes")
    ).dropDuplicates([id_col])
    counts_df = stage(
        _explode_nodes(deduplicated_df).groupBy("node", "kind").count(), "fields"
    )

    node, node_type = F.col("node"), F.col("kind")
    array_depth = F.length(F.regexp_extract(node, r"\[*$", 0))
    type_override = first_matching_label(
        bigint=node_type == "huge", string=node_type.isin("null", "mixed")
    )
    leaf_type = F.coalesce(type_override, node_type)
    type_string = F.concat(
        F.repeat(F.lit("array<"), array_depth),
        leaf_type,
        F.repeat(F.lit(">"), array_depth),
    )
    types_df = _resolve_node_types(counts_df.filter(node_type != "filled")).filter(
        node_type != "array"
    )
    return (
        types_df.select(to_field_path(node).alias("node"), type_string.alias("type"))
        .unionByName(counts_df.filter(node_type == "filled"), allowMissingColumns=True)
        .groupBy("node")
        .agg(_common_type("type").alias("kind"), total("count").alias("row_count"))
        .filter(node_type != "null")
        .select(
            F.url_decode(F.substr(node, F.lit(2))).alias("field_path"),
            leaf_type.alias("field_type"),
            "row_count",
        )
    )


def kind_of(outline: Column) -> Column:
    """Return the type name of a value from `top_level_values`."""
    return first_matching_label(
        null=outline.isNull() | (outline == "null"),
        string=outline == "",
        struct=outline.startswith("{"),
        array=outline.startswith("["),
        boolean=outline.isin("true", "false"),
        double=~outline.rlike("^-?[0-9]+$"),
        huge=outline.try_cast("bigint").isNull(),
        bigint=F.lit(True),
    )


def _select_entries(json_col: str, schema: StructType) -> Column:
    """Build entries for top-level values or their array elements, limited to the fields in `schema`."""

    def stringify_leaves(dtype: DataType) -> DataType:
        if isinstance(dtype, StructType):
            return StructType(
                [StructField(f.name, stringify_leaves(f.dataType)) for f in dtype]
            )
        if isinstance(dtype, ArrayType):
            return ArrayType(stringify_leaves(dtype.elementType))
        return StringType()

    def to_entries(node: str, value: Column, dtype: DataType) -> Column:
        if isinstance(dtype, ArrayType):
            return or_empty(
                flat_map(value, lambda e: to_entries(f"{node}[", e, dtype.elementType))
            )
        outline = F.to_json(value) if isinstance(dtype, StructType) else value
        return F.array(_make_entry(F.lit(node), outline))

    def concat_entries(parsed: Column) -> Column:
        return F.concat(
            *(
                to_entries(_member_path("", f.name), parsed[f.name], f.dataType)
                for f in schema
            )
        )

    return bind(
        parse_object(
            json_outline(json_col), stringify_leaves(schema), stringify_leaves(schema)
        ),
        concat_entries,
    )


def _traverse_entries(entries: Column) -> Column:
    """Traverse entries and their descendants breadth-first, returning the distinct typed entries.

    Identical outlines of a node are expanded only once, which keeps long homogeneous arrays cheap.
    """

    def expand_level(state: Column) -> Column:
        return make_struct(
            level=F.array_distinct(flat_map(state["level"], _child_entries)),
            found=F.concat(
                state["found"], F.transform(state["level"], _to_typed_entry)
            ),
        )

    def repeat_ten_times(
        step: Callable[[Column], Column],
    ) -> Callable[[Column], Column]:
        def step_if_pending(state: Column, _: Column) -> Column:
            return F.when(F.size(state["level"]) > 0, step(state)).otherwise(state)

        return lambda state: F.aggregate(
            F.array_repeat(F.lit(0), 10), state, step_if_pending
        )

    # The JSON parser allows a nesting depth of 1,000. Nested loops skip unused levels in a few steps.
    traverse = repeat_ten_times(repeat_ten_times(repeat_ten_times(expand_level)))
    return F.array_distinct(
        traverse(make_struct(level=or_empty(entries), found=string_array([]))).found
    )


def _member_entries(node: Column, values: Column, dot: str = ".") -> Column:
    def to_entry(pair: Column) -> Column:
        key = (
            pair["key"]
            if dot == "."
            else F.replace(pair["key"], F.lit("."), F.lit(dot))
        )
        return _make_entry(F.concat(node, F.lit("/"), F.url_encode(key)), pair["value"])

    return F.transform(F.map_entries(values), to_entry)


def _child_entries(entry: Column) -> Column:
    def expand_container(node: Column) -> Column:
        outline = F.substr(entry.cast("binary"), F.length(node) + 2).cast("string")
        # Append a null so that an array that is always empty still gets an element node.
        elements = F.array_append(F.from_json(outline, "array<string>"), None)
        array_entries = F.transform(
            elements, lambda element: _make_entry(F.concat(node, F.lit("[")), element)
        )
        object_entries = _member_entries(
            node, F.from_json(outline, "map<string, string>")
        )
        return F.when(entry.endswith("]"), array_entries).otherwise(object_entries)

    return F.when(
        entry.endswith("]") | entry.endswith("}"),
        bind(_entry_path(entry), expand_container),
    )


def _to_typed_entry(entry: Column) -> Column:
    container_type = first_matching_label(
        array=entry.endswith("]"), struct=entry.endswith("}")
    )
    scalar_type = bind(F.substring_index(entry, " ", -1), kind_of)
    return _make_entry(_entry_path(entry), F.coalesce(container_type, scalar_type))


def _make_entry(path: Column, value: Column) -> Column:
    return F.concat(path, F.lit(" "), F.coalesce(value, F.lit("null")))


def _entry_path(entry: Column) -> Column:
    return F.substring_index(entry, " ", 1)


def _member_path(node: str, key: str) -> str:
    """Append a key to a node path, encoding it to match Spark's `url_encode`."""
    return f"{node}/{quote_plus(key, safe='*').replace('~', '%7E')}"


def _explode_nodes(df: DataFrame) -> DataFrame:
    entries_df = df.select(F.explode_outer("nodes").alias("entry")).dropna()
    node_type = F.substring_index("entry", " ", -1)
    return entries_df.select(
        _entry_path(F.col("entry")).alias("node"), node_type.alias("kind")
    )


def _common_type(type_col: str) -> Column:
    """Aggregate type names to the only non-null type, the widest numeric type, or 'mixed'."""
    types = F.array_remove(F.collect_set(type_col), "null")
    numeric_types = string_array(NUMBER_KINDS)
    return (
        F.when(F.size(types) <= 1, F.coalesce(F.get(types, 0), F.lit("null")))
        .when(
            F.size(F.array_except(types, numeric_types)) == 0,
            F.array_intersect(numeric_types, types)[0],
        )
        .otherwise("mixed")
    )


def _resolve_node_types(df: DataFrame) -> DataFrame:
    """Return each node with its common type, excluding descendants of mixed-type nodes."""
    nodes_df = df.groupBy("node").agg(_common_type("kind").alias("kind"))
    path_parts = F.split("node", r"(?=[/\[])")
    ancestors = F.transform(
        path_parts, lambda _, depth: F.array_join(F.slice(path_parts, 1, depth), "")
    )
    mixed_df = nodes_df.filter(F.col("kind") == "mixed").select(
        F.col("node").alias("above")
    )
    excluded_df = semi_join(
        nodes_df.select("node", F.explode(ancestors).alias("above")), mixed_df
    )
    return anti_join(nodes_df, excluded_df.select("node"))


def _deduplicate_field_names(dtype: DataType, *reserved_names: str) -> DataType:
    if isinstance(dtype, ArrayType):
        return ArrayType(_deduplicate_field_names(dtype.elementType))
    if not isinstance(dtype, StructType):
        return dtype
    names = numbered_names(dtype.names, [*reserved_names, ""])
    return StructType(
        [
            StructField(n, _deduplicate_field_names(f.dataType))
            for n, f in zip(names, dtype)
        ]
    )
