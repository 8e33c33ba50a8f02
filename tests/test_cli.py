import pytest

from flatseat.cli import main
from flatseat.loads.offer_table import OFFERS
from flatseat.sources.avro import write_captures
from flatseat.sources.store import TableStore
from flatseat.streaming.state import read_summary
from tests.example import make_example_message
from tests.support import envelope, make_df, collect_sorted_rows


@pytest.fixture(scope="module")
def captures(spark, tmp_path_factory):
    captures_dir = str(tmp_path_factory.mktemp("cli") / "captures")
    write_captures(
        make_df(spark, "offer_envelopes", [envelope(1, make_example_message())]),
        captures_dir,
    )
    return captures_dir


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


def test_list_prints_available_jobs(capsys):
    main(["list"])
    assert "row_funnel" in capsys.readouterr().out


def test_run_writes_job_output(spark, sample_dir, target):
    main(["run", "missing_children", "--data", sample_dir, "--output", target])
    assert spark.read.parquet(target).count() == 14


@pytest.mark.parametrize(
    ("command", "rows"),
    [
        ("flatten --annotation-names rfisc --leg-fields --output", 6),
        ("flatten --declared-schema --standard-columns --keep-empty --output", 24),
        ("ingest --output", 1),
        ("compact --output", 1),
    ],
)
def test_batch_commands_write_parquet(spark, captures, target, command, rows):
    main([*command.split(), target, "--captures", captures])
    assert spark.read.parquet(target).count() == rows


@pytest.mark.parametrize(
    ("command", "table", "rows"),
    [
        ("stream --files-per-batch 1 --standard-columns", OFFERS, 12),
        ("dedupe", "messages", 1),
    ],
)
def test_streaming_commands_populate_tables(
    spark, captures, target, command, table, rows
):
    main([*command.split(), "--table", target, "--captures", captures])
    main(["tidy", "--table", target])
    assert TableStore(spark, target).read(table).count() == rows


def test_checks_run_on_ingested_captures(spark, captures, target):
    main(["ingest", "--captures", captures, "--output", target])
    expected = {
        "files": ("0/2025/03/26/000000.avro", 1, 0, 6, 2, 6, 6, 6, 6, 6, 6),
        "missing_children": ("request_legs", 3, 1, 0, 3),
        "key_audit": ("row_key", 6, 6, 0, 0, 1),
        "unpriced_seat_keys": ("T1", "P0", 0, 0, 1, 1),
        "join_audit": (6, 6, 6, 0, 0, 1),
    }
    for check, row in expected.items():
        main(["check", check, "--ingested", target, "--output", f"{target}-{check}"])
        assert row in collect_sorted_rows(spark.read.parquet(f"{target}-{check}"))


def test_diff_reports_columns_changed_by_match_option(spark, captures, target):
    for name, options in {"old": [], "new": ["--match", "all"]}.items():
        main(
            [
                "flatten",
                "--captures",
                captures,
                "--output",
                f"{target}/{name}",
                *options,
            ]
        )
    main(
        [
            "diff",
            "--old",
            f"{target}/old",
            "--new",
            f"{target}/new",
            "--output",
            f"{target}/diff",
        ]
    )
    changes = collect_sorted_rows(
        spark.read.parquet(f"{target}/diff"), "change", "changed_columns"
    )
    assert changes == [("changed", ["osm_promo"])] * 6


def test_watch_updates_health_table(spark, captures, target):
    main(["watch", "--captures", captures, "--table", target])
    assert collect_sorted_rows(read_summary(spark, target), "records", "pricings") == [
        (1, 3)
    ]


@pytest.mark.parametrize("command", ["load", "upsert", "build"])
def test_any_offer_table_can_be_backfilled(spark, captures, target, command):
    path_args = ["--captures", captures, "--table", target]
    main([command, *path_args])
    assert TableStore(spark, target).read(OFFERS).count() == 12
    date_range_args = ["--first-day", "2025-03-26", "--last-day", "2025-03-26"]
    main(["backfill", *path_args, *date_range_args, "--annotation-names"])
    assert TableStore(spark, target).read(OFFERS).count() == 6
