"""Tests for capture files, payload parsing, schema inference and the Parquet sink."""

import json
import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flatseat.operators.aggregates import DomainTooLargeError
from flatseat.plans.audits.feed import payload_schema_drift, payload_schema_inference
from flatseat.plans.steps.reading import declared_messages, inferred_messages
from flatseat.plans.tables.offers import (
    flatten_capture_files,
    flatten_offers,
    flatten_offers_inferred,
)
from flatseat.schema import STORED_COLUMNS, wire_schema
from flatseat.sources.avro import (
    AVRO_FORMAT,
    avro_scan,
    read_captures,
    write_bodies,
    write_captures,
)
from flatseat.sources.inference import field_profile, infer_schema
from flatseat.sources.parquet import parquet_sink
from flatseat.sources.payloads import json_parse_declared, parse_envelopes
from flatseat.sources.tables import read_envelopes
from tests.awkward import MALFORMED_BODIES
from tests.example import make_example_message
from tests.support import (
    assert_same_table,
    envelope,
    make_df,
    parse_json_object,
    collect_sorted_rows,
    setting,
    table_rows,
    write_tables,
)

# Synthetic invalid payloads that a lenient JSON parser would accept.
JSON_EDGE_CASES = [
    b"{'request.transactionId': 'T1'}",
    b'{"a": NaN}',
    b'{"a": 1,}',
    b'{"a": 1}}',
    b'{"a": 1},{"b": 2}',
    b'{"a": 1}]}',
    b'{"a": 1}],"b":[{"c": 2}',
    b'{"request.transactionId":"T3"},{"__end_of_frame":""}]} junk',
    b'{"response.pricings": [{"pricingId": tru}], "request.transactionId": "T1"}',
    b'{"undeclared": {"deep": [1, }}',
]


def make_text_df(spark, *values):
    rows = enumerate(
        value if isinstance(value, str) else json.dumps(value) for value in values
    )
    return spark.createDataFrame(rows, "id int, text string")


@pytest.mark.parametrize("paths", [(), ("transaction_id",)])
def test_parsing_requires_one_complete_json_object_for_any_projection(spark, paths):
    valid_bodies = [
        b"{}",
        b'\n {"request\\u002etransactionId":\r\n"T\\u00e9"} \t',
        b'{"response.pricings": "of the wrong type", "request.transactionId": "T2"}',
    ]
    bodies = valid_bodies + MALFORMED_BODIES + JSON_EDGE_CASES
    envelopes = make_df(
        spark, "offer_envelopes", [envelope(*entry) for entry in enumerate(bodies)]
    )
    messages = parse_envelopes(envelopes, wire_schema(*paths))
    parsed = collect_sorted_rows(messages, "envelope_id", "readable", "transaction_id")
    assert parsed[:3] == [(0, True, None), (1, True, "Té"), (2, True, "T2")]
    assert parsed[3:] == [
        (envelope_id, False, None) for envelope_id in range(3, len(bodies))
    ]


def test_json_parse_declared_preserves_corrupt_records(spark):
    schema = StructType().add("a.b", "long").add("absent", "string")
    parsed = json_parse_declared(
        make_text_df(spark, {"a.b": 1, "extra": 2}, '{"a.b": 1'), "text", schema
    )
    assert parsed.columns == ["id", "a.b", "absent", "corrupt_record"]
    assert collect_sorted_rows(parsed) == [
        (0, 1, None, None),
        (1, None, None, '{"a.b": 1'),
    ]


def test_field_profile_handles_irregular_json(plain_spark):
    df = make_text_df(
        plain_spark,
        {
            "n": 1,
            "x": 1,
            "mixed": {"inner": 1},
            "grid": [[{"v": None}], None],
            "none": None,
        },
        {
            "n": 2,
            "x": 2.0,
            "mixed": [1],
            "grid": [[{"v": True}, {"v": False}]],
            "bare": [],
        },
        {
            "N": {},
            "OBJECT<` [é]": [1, "a"],
            "quoted": '{"not": ["an object"]}',
            "digits": "12",
        },
        '{"unreadable": 1} 2',
        '{"unreadable": "bad \\q escape"}',
        '{"unreadable": "raw \n break"}',
    )
    assert collect_sorted_rows(field_profile(df.union(df), "text", "id")) == [
        ("N", "struct", 1),
        ("OBJECT<` [é]", "array<string>", 1),
        ("bare", "array<string>", 1),
        ("digits", "string", 1),
        ("grid", "array<array<struct>>", 2),
        ("grid/v", "boolean", 1),
        ("mixed", "string", 2),
        ("n", "bigint", 2),
        ("none", "string", 0),
        ("quoted", "string", 1),
        ("x", "double", 2),
    ]


def test_field_profile_finds_deeply_nested_fields(plain_spark):
    profile = field_profile(
        make_text_df(plain_spark, '{"a":' * 120 + "1" + "}" * 120), "text", "id"
    )
    assert collect_sorted_rows(profile)[-1] == ("/".join("a" * 120), "bigint", 1)


@pytest.fixture(scope="module")
def unusual_dir(tmp_path_factory):
    bodies = [
        b'{"trace": {"hop": 1, "hop": 2}, "a.b": 1, "a-b": 2, "timing": {"ms": 1, "MS": 2}}',
        b'{"a-b": 1e2, "huge": 123456789012345678901234, "Timing": true, "envelope_id": "own"}',
    ]
    envelopes = [envelope(*entry) for entry in enumerate(bodies)]
    return write_tables(tmp_path_factory.mktemp("unusual"), offer_envelopes=envelopes)


def test_profiles_duplicate_keys_colliding_paths_and_oversized_integers(
    plain_spark, unusual_dir
):
    assert collect_sorted_rows(payload_schema_inference(plain_spark, unusual_dir)) == [
        ("Timing", "boolean", 1),
        ("a-b", "double", 2),
        ("envelope_id", "string", 1),
        ("huge", "bigint", 1),
        ("timing", "struct", 1),
        ("timing/MS", "bigint", 1),
        ("timing/ms", "bigint", 1),
        ("trace", "struct", 1),
        ("trace/hop", "bigint", 1),
    ]
    drift = collect_sorted_rows(
        payload_schema_drift(plain_spark, unusual_dir), "field_name", "json_kind"
    )
    assert {("trace", "object"), ("huge", "number"), ("a.b", "number")} < set(drift)


def test_colliding_inferred_names_get_numeric_suffixes(plain_spark, unusual_dir):
    first, second = (
        inferred_messages(plain_spark, unusual_dir).orderBy("envelope_id").collect()
    )
    assert (first.timing_2.asDict(), first.a_b, first["a-b"]) == (
        {"MS": 2, "ms_2": 1},
        1,
        2,
    )
    assert (second.Timing, second.envelope_id_2) == (True, "own")
    assert second.huge == "123456789012345678901234"


def test_high_cardinality_keys_fail_only_when_inferred_as_columns(plain_spark):
    df = make_text_df(
        plain_spark,
        *({"by_id": {f"{n}-{i}": i for i in range(4000)}} for n in range(3)),
    )
    assert field_profile(df, "text", "id").count() == 12_001
    requested_schema = StructType.fromDDL("other string")
    assert infer_schema(df, "text", requested_schema) == requested_schema
    with pytest.raises(DomainTooLargeError):
        infer_schema(df, "text")


def test_infer_schema_adds_requested_fields_missing_from_data(spark):
    requested_schema = StructType.fromDDL(
        "seen string, blank boolean, list array<struct<a: int, b: long>>"
    )
    df = make_text_df(
        spark, {"seen": 1.5, "blank": None, "list": [{"a": True}], "extra": 1}
    )
    expected = "seen double, blank boolean, list array<struct<a: boolean, b: long>>"
    assert infer_schema(df, "text", requested_schema) == StructType.fromDDL(expected)


def iter_json_leaves(value, path=()):
    """Yield the path (keys and indices) and string value of each non-null leaf in parsed JSON."""
    if isinstance(value, dict | list):
        for key, child in (
            value.items() if isinstance(value, dict) else enumerate(value)
        ):
            yield from iter_json_leaves(child, (*path, key))
    elif value is not None:
        yield path, (
            value if isinstance(value, str) else json.dumps(value).removesuffix(".0")
        )


@pytest.mark.parametrize(
    ("job", "tables", "column_of"),
    [
        (inferred_messages, "sample_dir", lambda key: key.replace(".", "_")),
        (inferred_messages, "awkward_dir", lambda key: key.replace(".", "_")),
        (declared_messages, "awkward_dir", STORED_COLUMNS.get),
    ],
)
def test_parsed_payloads_match_python_json_parser(
    spark, request, job, tables, column_of
):
    data_dir = request.getfixturevalue(tables)
    records = table_rows(data_dir, "offer_envelopes")
    bodies = {record["envelope_id"]: record["body"] for record in records}
    rows = job(spark, data_dir).toArrow().to_pylist()
    assert len(rows) == len(records)
    for row in rows:
        body = bodies[row.pop("envelope_id")]
        corrupt_record = row.pop("corrupt_record")
        message = parse_json_object(body)
        assert corrupt_record is None or (
            message is None and corrupt_record.encode() == body
        )
        expected = {
            column_of(key): message[key] for key in message or {} if column_of(key)
        }
        assert dict(iter_json_leaves(row)) == dict(iter_json_leaves(expected))


def test_captures_round_trip_through_date_partitions(spark, awkward_dir, tmp_path):
    envelopes = read_envelopes(spark, awkward_dir)
    root = tmp_path / "tree"
    write_captures(envelopes, str(root))
    files = list(root.rglob("part-*"))
    assert {file.suffix for file in files} == {"", ".avro"}
    assert list(root.glob("year=2025/month=03/day=26/*/part-*"))
    assert_same_table(read_captures(spark, str(root)).toArrow(), envelopes.toArrow())
    assert avro_scan(spark, str(root)).schema == envelopes.schema


def test_flattens_body_only_capture_files(spark, tmp_path):
    message = make_example_message()
    for segment in message["request.criteria.segments"]:
        segment["flight"] = {"carrier": "Q0", "number": 10}
    bodies = spark.createDataFrame([(json.dumps(message).encode(),)] * 2, "Body binary")
    bodies.write.save(str(tmp_path / "in"), AVRO_FORMAT)
    table = flatten_capture_files(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert (
        collect_sorted_rows(table, "seg_flight.number", "MAW_count") == [(10, 3)] * 12
    )
    with pytest.raises(FileExistsError):
        flatten_capture_files(
            spark, str(tmp_path / "never read"), str(tmp_path / "out")
        )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_inferred_and_declared_schemas_produce_same_table(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    inferred = (
        flatten_offers_inferred(spark, data_dir)
        .drop("envelope_id", "pricing_idx")
        .toArrow()
    )
    assert_same_table(inferred, flatten_offers(spark, data_dir).toArrow())
    assert {"osm_région", "osm_meal.kind v2"} <= set(inferred.column_names)


def test_record_numbers_are_sequential_across_file_splits(spark, tmp_path):
    body = F.concat(
        F.format_string("%05d", "id"), F.sha2(F.col("id").cast("string"), 512)
    )
    bodies = (
        spark.range(5000).select("id", body.cast("binary")).toDF("envelope_id", "body")
    )
    write_bodies(bodies, str(tmp_path), F.lit("7/2025/03/30/023000"))
    with setting(spark, "spark.sql.files.maxPartitionBytes", "100k"):
        records = read_captures(spark, str(tmp_path))
    assert [
        int(body[:5]) for _, body in collect_sorted_rows(records, "record_no", "body")
    ] == [*range(5000)]
    assert collect_sorted_rows(
        records.groupBy("capture_file", "enqueued_at").agg(F.max("record_no"))
    ) == [("7/2025/03/30/023000", datetime(2025, 3, 30, 2, 30), 4999)]


def test_undated_file_falls_back_to_modification_time(spark, tmp_path):
    write_bodies(
        make_df(spark, "offer_envelopes", [envelope(1, b"")]),
        str(tmp_path),
        F.lit("loose"),
    )
    os.utime(tmp_path / "loose", (0, 86_400))
    assert collect_sorted_rows(read_captures(spark, str(tmp_path)), "enqueued_at") == [
        (datetime(1970, 1, 2),)
    ]


def test_parquet_sink_never_overwrites_existing_table(spark, tmp_path):
    df, path = spark.range(3), str(tmp_path / "table")
    assert parquet_sink(df, path).count() == 3
    assert parquet_sink(df, path, "append").count() == 6
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        parquet_sink(df, path)
    with pytest.raises(ValueError, match="overwrite"):
        parquet_sink(df, path, "overwrite")
