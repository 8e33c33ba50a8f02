import zlib
from collections import defaultdict

from pyspark.sql import functions as F

from flatseat.llm import jobs
from flatseat.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_TEXTS, make_docs_df, with_conflicting_columns
from tests.support import collect_sorted_rows, table_rows


def assert_balanced(rows, shards: int) -> None:
    """Assert that (shard, slot, size) rows form nearly equal-sized shards with contiguous slots."""
    sizes_by_shard = defaultdict(list)
    for shard, slot, size in sorted(rows):
        assert slot == len(sizes_by_shard[shard])
        sizes_by_shard[shard].append(size)
    mean_shard_size = sum(row[2] for row in rows) / shards
    max_record_size = max(row[2] for row in rows)
    assert sorted(sizes_by_shard) == list(range(shards))
    assert all(
        abs(sum(sizes) - mean_shard_size) <= max(mean_shard_size / 100, max_record_size)
        for sizes in sizes_by_shard.values()
    )


def test_splits_hot_key_and_colocates_small_groups(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.xxhash64(F.col("id") % 9_001))
    records_df = spark.range(30_000).withColumns(
        {"key": key, "size": F.col("id") % 7 + 1}
    )
    shard_kwargs = {"key": F.col("key"), "tie": F.col("id"), "size": F.col("size")}
    rows = collect_sorted_rows(
        assign_shards(records_df, 12, **shard_kwargs),
        "shard",
        "slot",
        "size",
        "key",
        "id",
    )
    assert_balanced([row[:3] for row in rows], 12)
    assert [row[3:] for row in rows] == sorted(row[3:] for row in rows)
    shards_by_key = defaultdict(set)
    for shard, _, _, key, _ in rows:
        shards_by_key[key].add(shard)
    assert [key for key, shards in shards_by_key.items() if len(shards) > 1] == [0]
    repartitioned_result_df = assign_shards(
        records_df.repartition(5), 12, **shard_kwargs
    )
    assert (
        collect_sorted_rows(
            repartitioned_result_df, "shard", "slot", "size", "key", "id"
        )
        == rows
    )


def test_writes_all_edge_case_records(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (3, "one"),
        (None, "one"),
        (20, "long " * 200_000),
    ]
    docs_df = with_conflicting_columns(make_docs_df(spark, rows), "slot", "size", "tie")
    shard_kwargs = {
        "key": F.crc32("text"),
        "tie": F.col("doc_id"),
        "size": F.length("text"),
    }
    write_shards(assign_shards(docs_df, 40, **shard_kwargs), str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert collect_sorted_rows(
        written_df, "doc_id", "text", "size"
    ) == collect_sorted_rows(docs_df, "doc_id", "text", "size")
    assert len(set(collect_sorted_rows(written_df, "shard", "slot"))) == len(rows)
    assert assign_shards(docs_df.limit(0), 4, **shard_kwargs).isEmpty()


def test_job_balances_shards_by_byte_size(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = collect_sorted_rows(jobs.document_shards(spark, data_dir))
    encoded_docs = sorted(
        (r["doc_id"], r["text"].encode()) for r in table_rows(data_dir, "documents")
    )
    assert [row[:4] for row in rows] == [
        (i, len(t) + 16, zlib.crc32(t), "bytes") for i, t in encoded_docs
    ]
    assert_balanced([(shard, slot, size) for _, size, _, _, shard, slot, _ in rows], 40)
