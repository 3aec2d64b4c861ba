"""Tests for sharding by extendible hashing."""

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from campusworks.llm.queries import sharded_documents
from campusworks.llm.sharding import VALUE_BYTES, assign_shards, write_shards
from tests.llm.corpora import (
    PASSTHROUGH_COLUMNS,
    EDGE_CASE_ROWS,
    sort_rows,
    make_documents_df,
    random_text,
    records,
    read_table_rows,
)


def split_until_fit(
    rows: list[dict], max_bytes: int, shard_id: int = 1
) -> dict[int, list[dict]]:
    if (
        sum(row["n_bytes"] for row in rows) <= max_bytes
        or len({row["address"] for row in rows}) == 1
    ):
        return {shard_id: rows}
    buckets = [
        [row for row in rows if row["address"] >> 64 - shard_id.bit_length() & 1 == bit]
        for bit in (0, 1)
    ]
    return split_until_fit(buckets[0], max_bytes, 2 * shard_id) | split_until_fit(
        buckets[1], max_bytes, 2 * shard_id + 1
    )


def test_splits_only_oversized_buckets(spark):
    texts = [
        random_text(i, 20 + i % 140) if i % 3 else random_text(0, 120)
        for i in range(500)
    ]
    corpus = [*enumerate(texts), *EDGE_CASE_ROWS, *[(7000, "again and again")] * 90]
    sharded_df = assign_shards(
        make_documents_df(spark, corpus, "shard_id", "n_bytes"), 1000
    )
    results = records(sharded_df.withColumn("address", F.xxhash64("doc_id", "text")))

    assert sort_rows((row["doc_id"], row["text"]) for row in results) == sort_rows(
        corpus
    )
    other_column_bytes = VALUE_BYTES + len("mine") * len(PASSTHROUGH_COLUMNS)
    assert all(
        row["n_bytes"] == len((row["text"] or "").encode()) + other_column_bytes
        for row in results
    )
    for shard_id, shard_rows in split_until_fit(results, 1000).items():
        shard_bytes = sum(row["n_bytes"] for row in shard_rows)
        expected = (
            shard_id,
            shard_id.bit_length() - 1,
            shard_bytes,
            shard_bytes > 1000,
        )
        for row in shard_rows:
            assert (
                row["shard_id"],
                row["shard_depth"],
                row["shard_bytes"],
                row["oversized"],
            ) == expected
    assert {row["doc_id"] for row in results if row["oversized"]} == {7000, 9009}


def test_wide_extra_columns_count_towards_size_limit(spark):
    wide_columns = {
        "html": F.repeat(F.lit("é"), 500),
        "tokens": F.array_repeat(F.lit(1000), 200),
    }
    sharded_df = assign_shards(
        make_documents_df(spark, [(n, "short") for n in range(300)]).withColumns(
            wide_columns
        ),
        20_000,
    )
    assert sharded_df.groupBy("shard_id").count().agg(F.max("count")).first()[0] < 10


def test_empty_input_returns_no_shards(spark, output_dir):
    assert (
        records(
            write_shards(assign_shards(make_documents_df(spark, []), 1000), output_dir)
        )
        == []
    )


def test_writes_one_file_per_shard_within_size_limit(spark, sample_dir, output_dir):
    sharded_df = sharded_documents(
        spark, sample_dir, max_bytes=200_000, output_dir=output_dir
    )
    written_rows = []
    for shard_dir in Path(output_dir).glob("shard_id=*"):
        (file,) = shard_dir.glob("*.parquet")
        shard_rows = pq.ParquetFile(file).read().to_pylist()
        string_values = "".join(
            row["text"] + row["lang"] + row["source"] for row in shard_rows
        )
        assert (
            len(string_values.encode()) + 2 * VALUE_BYTES * len(shard_rows) <= 200_000
        )
        written_rows += [(row["doc_id"], row["text"]) for row in shard_rows]
    assert sorted(written_rows) == sorted(
        read_table_rows(sample_dir, "documents", "doc_id", "text")
    )
    assert sharded_df.count() == len(written_rows)
