from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from framevec.llm.sharding import ID_BYTES, assign_shards, write_shards
from tests.llm.corpus import to_multiset, make_documents_df, make_edge_case_rows


def split_oversized_shards(rows: list, max_bytes: int, prefix: str = "") -> list[tuple]:
    if (
        sum(row.n_bytes for row in rows) <= max_bytes
        or len({row.bits for row in rows}) == 1
    ):
        return [(row.bits, f"s{prefix}") for row in rows]
    child_buckets = {
        prefix + bit: [row for row in rows if row.bits[len(prefix)] == bit]
        for bit in "01"
    }
    return [
        pair
        for child_prefix, bucket in child_buckets.items()
        for pair in split_oversized_shards(bucket, max_bytes, child_prefix)
    ]


def test_splits_only_oversized_buckets_and_respects_max_bytes(spark):
    rows = (
        make_edge_case_rows()
        + [(1, "again " * 50)] * 100
        + [(2, "big " * 2000)] * 2
        + [(None, None)] * 900
    )
    docs_df = make_documents_df(spark, rows).withColumn(
        "bits", F.lpad(F.bin(F.xxhash64("doc_id", "text")), 64, "0")
    )
    assigned = assign_shards(docs_df, max_bytes=5000).collect()
    assert to_multiset(row[:2] for row in assigned) == to_multiset(rows)
    assert all(
        row.n_bytes == len((row.text or "").encode()) + ID_BYTES for row in assigned
    )
    assert all(row.hash == row.bucket == "mine" for row in assigned)
    buckets = [(row.bits, row.shard.partition("-")[0]) for row in assigned]
    assert to_multiset(buckets) == to_multiset(split_oversized_shards(assigned, 5000))
    sizes_by_shard = defaultdict(list)
    for row in assigned:
        sizes_by_shard[row.shard].append(row.n_bytes)
    assert all(
        sum(sizes) <= 5000 or len(sizes) == 1 for sizes in sizes_by_shard.values()
    )


def test_appending_rows_reassigns_documents_only_to_child_shards(spark):
    rows = [(doc_id, "x" * (100 - ID_BYTES)) for doc_id in range(300)]
    at_capacity, before, after = (
        dict(
            assign_shards(make_documents_df(spark, rows[:n]), 2000)
            .select("doc_id", "shard")
            .collect()
        )
        for n in (20, 280, 300)
    )
    assert set(at_capacity.values()) == {"s"}
    assert all(after[doc_id].startswith(shard) for doc_id, shard in before.items())
    assert sum(after[doc_id] == shard for doc_id, shard in before.items()) > 140


def test_write_round_trips_with_one_file_per_shard(spark, tmp_path):
    rows = make_edge_case_rows()
    output_dir = tmp_path / "shards [1]"
    written_rows = write_shards(
        make_documents_df(spark, rows), str(output_dir), max_bytes=300_000
    ).collect()
    assert to_multiset((row.doc_id, row.text) for row in written_rows) == to_multiset(
        rows
    )
    file_partitions = sorted(file.parent.name for file in output_dir.rglob("*.parquet"))
    assert len(file_partitions) > 1 and file_partitions == sorted(
        {f"shard={row.shard}" for row in written_rows}
    )


def test_write_tasks_scale_with_shard_count_and_duplicate_ids_sort_deterministically(
    spark, tmp_path
):
    rows = [(i % 3, f"text {i // 2}", i) for i in range(600)]
    row_positions = []
    for name, input_rows in (("forward", rows), ("backward", rows[::-1])):
        written_df = write_shards(
            make_documents_df(spark, input_rows, ", tag int"), str(tmp_path / name), 400
        )
        row_positions.append(
            to_multiset(written_df.select("tag", "shard", "_metadata.row_index"))
        )
    files_per_task = to_multiset(
        (file.name.split("-")[1],) for file in (tmp_path / name).rglob("*.parquet")
    )
    assert (
        row_positions[0] == row_positions[1]
        and len(files_per_task) > 24
        and max(files_per_task.values()) <= 3
    )


def test_empty_input_produces_no_shards(spark, tmp_path):
    assert (
        write_shards(make_documents_df(spark, []), str(tmp_path / "shards")).collect()
        == []
    )
