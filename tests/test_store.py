"""Tests for atomic table commits and staging intermediate results in the checkpoint directory."""

from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from flatseat.operators.columns import NameClashError
from flatseat.sources.store import TableStore
from flatseat.sources.workspace import stage, new_work_dir
from tests.support import collect_sorted_rows

MONDAY = date(2025, 3, 24)
TUESDAY = date(2025, 3, 25)


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "store")


def rows(spark, *values):
    return spark.createDataFrame(values, "value int, day date")


def test_commit_appends_and_replaces_by_partition(spark, path):
    store = TableStore(spark, path)
    store.commit({"t": rows(spark, (1, MONDAY), (2, TUESDAY), (3, None))})
    store.commit({"t": rows(spark, (4, MONDAY))}, replacing=[TUESDAY])
    reopened = TableStore(spark, path)
    assert collect_sorted_rows(reopened.read("t")) == [
        (1, MONDAY),
        (3, None),
        (4, MONDAY),
    ]
    assert collect_sorted_rows(reopened.read("t", [None, TUESDAY])) == [(3, None)]
    assert reopened.read("t", []).isEmpty()
    assert [folder.split("/")[-1] for folder in reopened.unused_folders("t")] == [
        f"day={TUESDAY}"
    ]


def test_failed_commit_leaves_all_tables_unchanged(spark, path):
    TableStore(spark, path).commit({name: rows(spark, (1, MONDAY)) for name in "ab"})
    failing_df = rows(spark, (2, MONDAY)).filter(
        F.assert_true(F.col("value") < 0, "stopped").isNull()
    )
    with pytest.raises(Exception, match="stopped"):
        TableStore(spark, path).commit(
            {"a": rows(spark, (2, MONDAY)), "b": failing_df}, [MONDAY]
        )
    store = TableStore(spark, path)
    assert (
        collect_sorted_rows(store.read("a"))
        == collect_sorted_rows(store.read("b"))
        == [(1, MONDAY)]
    )


def test_readers_keep_their_snapshot_and_stale_writers_fail(spark, path):
    TableStore(spark, path).commit({"t": rows(spark, (1, MONDAY))})
    stale_store = TableStore(spark, path)
    TableStore(spark, path).commit({"t": rows(spark, (2, MONDAY))}, [MONDAY])
    assert collect_sorted_rows(stale_store.read("t")) == [(1, MONDAY)]
    with pytest.raises(FileExistsError):
        stale_store.commit({"t": rows(spark, (3, MONDAY))})
    assert collect_sorted_rows(TableStore(spark, path).read("t")) == [(2, MONDAY)]


def test_schema_evolution_allows_new_columns_but_rejects_case_or_type_changes(
    spark, path
):
    store = TableStore(spark, path)
    df = rows(spark, (1, MONDAY))
    store.commit({"t": df})
    store.commit({"t": df.withColumn("a.b é", F.lit("new"))})
    assert collect_sorted_rows(store.read("t")) == [
        (1, MONDAY, "new"),
        (1, MONDAY, None),
    ]
    with pytest.raises(NameClashError):
        store.commit({"t": df.toDF("Value", "day")})
    with pytest.raises(TypeError, match="value"):
        store.commit({"t": df.withColumn("value", F.lit("text"))})
    with pytest.raises(LookupError):
        store.read("other")


def test_stage_writes_to_configured_checkpoint_dir(spark):
    staged_df = stage(spark.range(3), "numbers")
    assert collect_sorted_rows(staged_df) == [(0,), (1,), (2,)]
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in staged_df.inputFiles()
    )


def test_new_work_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_work_dir(SimpleNamespace(conf={}, sparkContext=context), "anything")


def test_store_opens_at_latest_version(spark, path):
    store = TableStore(spark, path)
    schema = rows(spark).schema
    for version in range(20):
        assert TableStore(spark, path).version == version
        store.declare({f"t{version}": schema})
