"""Tests for the Bloom filter used to prefilter shuffle joins."""

from pyspark.sql import functions as F

from campusworks.llm.bloom import BloomFilter


def ids(table) -> list[int]:
    return sorted(row.id for row in table.collect())


def test_no_false_negatives_and_few_false_positives(spark):
    hash_col = F.xxhash64("id")
    passed_ids, rejected_ids = map(
        ids,
        BloomFilter.of(spark.range(10_000), hash_col).split(
            spark.range(60_000), hash_col
        ),
    )
    assert sorted(passed_ids + rejected_ids) == list(range(60_000))
    assert passed_ids[:10_000] == list(range(10_000)) and len(passed_ids) < 10_500


def test_over_capacity_filter_has_bounded_size_and_no_false_negatives(spark):
    members = spark.range(50_000)
    hash_col = F.xxhash64("id")
    bloom_filter = BloomFilter.of(members, hash_col, max_bitmaps=2)
    assert [len(row.bitmap) for row in bloom_filter.bitmaps.collect()] == [4096, 4096]
    assert [part.count() for part in bloom_filter.split(members, hash_col)] == [
        50_000,
        0,
    ]


def test_empty_filter_rejects_all_rows_and_nulls_never_match(spark):
    df = spark.createDataFrame(
        [(1, 7, "a"), (2, None, "b")], "id long, _work0 long, bitmap string"
    )
    for members, expected in (
        (spark.range(0), [[], [1, 2]]),
        (spark.range(7, 8), [[1], [2]]),
    ):
        parts = BloomFilter.of(members, F.col("id")).split(df, F.col("_work0"))
        assert list(map(ids, parts)) == expected and all(
            part.columns == df.columns for part in parts
        )


def test_split_does_not_shuffle(spark, capsys):
    for part in BloomFilter.of(spark.range(9), F.xxhash64("id")).split(
        spark.range(99), F.xxhash64("id")
    ):
        part.explain()
    plans = capsys.readouterr().out
    assert plans.count("BroadcastHashJoin") == 2 and "hashpartitioning" not in plans
