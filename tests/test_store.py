"""Tests that publishing tables is atomic, lossless and non-destructive."""

import random
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from campusworks.sources import store as store_module
from campusworks.sources.scratch import (
    checkpoint,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from campusworks.sources.store import Store, publish_tables
from campusworks.sources.tables import read_table
from tests.support.compare import assert_rows
from tests.support.data import append_table_files, make_df


def test_failed_release_leaves_tables_unchanged(spark, output_dir):
    publish_tables(spark, output_dir, {"a": spark.range(1), "b": spark.range(1)})
    failing_df = spark.range(1).select(
        F.raise_error("made-up failure").cast("long").alias("id")
    )
    with pytest.raises(Exception, match="made-up failure"):
        publish_tables(spark, output_dir, {"a": spark.range(5), "b": failing_df})
    assert [Store(spark, output_dir).read(name).count() for name in "ab"] == [1, 1]


def test_readers_keep_their_snapshot_and_unchanged_tables_carry_over(spark, output_dir):
    old_snapshot = publish_tables(
        spark, output_dir, {"a": spark.range(1), "b": spark.range(2)}
    )
    with Store(spark, output_dir).release() as release:
        release.replace("a", spark.range(3))
        assert release.read("a").count() == 3
        assert Store(spark, output_dir).read("a").count() == 1
    new_snapshot = Store(spark, output_dir)
    assert [
        old_snapshot.read("a").count(),
        new_snapshot.read("a").count(),
        new_snapshot.read("b").count(),
    ] == [1, 3, 2]


def test_commit_from_stale_writer_is_rejected(spark, output_dir):
    stale_store = Store(spark, output_dir)
    publish_tables(spark, output_dir, {"a": spark.range(1)})
    with pytest.raises(FileExistsError), stale_store.release() as release:
        release.replace("a", spark.range(2))
    assert Store(spark, output_dir).read("a").count() == 1


def test_create_keeps_existing_table_unless_replace_is_set(spark, output_dir):
    store = publish_tables(
        spark, output_dir, {"a": spark.range(2), "b": spark.range(2)}
    )
    with store.release() as release:
        release.create("a", spark.range(0).schema)
        release.create("b", spark.range(0).schema, replace=True)
    assert [store.read(name).count() for name in "ab"] == [2, 0]


def test_append_enforces_schema_and_supports_added_columns(spark, output_dir):
    store = publish_tables(spark, output_dir, {"a": spark.range(1)})
    extra_column_df = make_df(spark, "name string, id long", [("x", 1)])
    with store.release() as release:
        with pytest.raises(ValueError, match="has the columns"):
            release.append("a", extra_column_df)
        release.add_column("a", "name", StringType())
        release.append("a", extra_column_df)
    assert_rows(store.read("a"), [(0, None), (1, "x")])


def test_merge_matches_reference_dict_and_rewrites_table_only_periodically(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr(store_module, "MERGES_PER_REWRITE", 2)
    rng, expected, layouts = random.Random(1), dict.fromkeys(range(6), 0), set()
    store = publish_tables(
        spark,
        output_dir,
        {"a": make_df(spark, "id long, value long", expected.items())},
    )
    for step in range(1, 6):
        changes = [(key, step, rng.random() < 0.4) for key in rng.sample(range(9), 4)]
        with store.release() as release:
            release.merge(
                "a",
                make_df(spark, "id long, value long, deleted boolean", changes),
                ["id"],
            )
        expected |= {key: None if deleted else value for key, value, deleted in changes}
        assert_rows(
            Store(spark, output_dir).read("a"),
            [row for row in expected.items() if row[1] is not None],
        )
        layouts.add(tuple(store.folders("a")))
    assert len(layouts) == 2

    with store.release() as release:
        release.append("a", make_df(spark, "id long, value long", [(99, 9)]))
    assert_rows(
        store.read("a"),
        [(99, 9), *[row for row in expected.items() if row[1] is not None]],
    )


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_file_format_round_trip_is_lossless(spark, output_dir, file_format):
    rng = random.Random(2)
    tokens = [*'",\\\n\r\t #a\x00﻿😀é', "\r\n", '""', "null", "\\N"]
    texts = ["".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(4000)] + [
        None,
        "x" * 100_000,
    ]
    typed_values = (
        date(1, 1, 1),
        datetime(2024, 11, 3, 5, 30, 0, 123456, timezone.utc),
        Decimal("-0.50"),
    )
    input_rows = [
        (row_id, text_a, *typed_values, text_b)
        for row_id, (text_a, text_b) in enumerate(zip(texts, reversed(texts)))
    ]
    df = make_df(
        spark,
        "id long, a string, day date, ts timestamp, amount decimal(10,2), b string",
        input_rows,
    )
    stored_df = publish_tables(spark, output_dir, {"a": df}, file_format).read("a")
    assert_rows(stored_df, input_rows)
    assert_rows(stored_df.select("id", "b"), [(row[0], row[-1]) for row in input_rows])


def test_table_published_to_data_dir_takes_precedence_over_source_files(
    spark, data_dir
):
    append_table_files(data_dir, teachers=[{}, {}, {}])
    publish_tables(
        spark,
        data_dir,
        {"teachers": read_table(spark, data_dir, "teachers").filter("teacher_id > 1")},
    )
    assert_rows(
        read_table(spark, data_dir, "teachers").select("teacher_id"), [(2,), (3,)]
    )
    assert Path(data_dir, "teachers.parquet").exists()


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        [file_uri, *_] = materialize(spark.range(3)).inputFiles()
        assert Path(urlparse(file_uri).path).exists()
    assert not Path(urlparse(file_uri).path).exists()
    assert outer_df.count() == 3


def test_scratch_path_on_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=context, conf={}), "test")


@pytest.mark.parametrize(
    "current", [None, "file:/elsewhere/1", "hdfs://names/shared/1"]
)
def test_checkpoint_uses_directory_from_session_config(current):
    checkpoint_dirs = [current]
    context = SimpleNamespace(
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
        master="yarn",
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    checkpoint(SimpleNamespace(sparkSession=session, checkpoint=lambda: None))
    assert [
        path for path in checkpoint_dirs if path and "/shared/" in path
    ] == checkpoint_dirs[-1:]


def test_compaction_limits_folder_count_across_appends(spark, output_dir, monkeypatch):
    monkeypatch.setattr("campusworks.sources.store.FOLDERS_PER_COMPACTION", 3)
    folder_counts = []
    for row_id in range(10):
        with Store(spark, output_dir).release() as release:
            release.append("log", spark.range(row_id, row_id + 1, numPartitions=1))
        folder_counts.append(len(Store(spark, output_dir).folders("log")))
    assert folder_counts == [1, 2, 1, 2, 3, 2, 3, 4, 1, 2]
    assert_rows(Store(spark, output_dir).read("log"), zip(range(10)))
