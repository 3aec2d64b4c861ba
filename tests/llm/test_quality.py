"""Tests for the document quality classifier."""

import os
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from campusworks.llm.quality import (
    STATISTIC_NAMES,
    add_statistics,
    fit_quality_model,
    score_quality,
)
from campusworks.llm.queries import quality_scores
from campusworks.sources.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_text,
    records,
    read_table_rows,
)
from tests.support.compare import assert_rows, rows
from tests.support.data import make_df

LABELS_SCHEMA = "doc_id long, quality int"


def test_text_statistics_match_hand_computed_values(spark):
    corpus = [(1, "AB 12.\n\nAB 12.\nlong $"), (2, None), (3, "")]
    results = records(add_statistics(make_documents_df(spark, corpus, "statistics")))
    stats_by_id = {row["doc_id"]: row["statistics"] for row in results}
    log_sizes = np.log1p([6, 15 / 6, 2])
    char_class_ratios = np.array([4, 4, 2, 1, 0]) / 21
    assert stats_by_id[1] == pytest.approx(
        [*log_sizes, 5 / 6, 3 / 6, 4 / 6, 1, 2 / 3, 2 / 3, *char_class_ratios]
    )
    assert stats_by_id[2] == stats_by_id[3] == [0] * len(STATISTIC_NAMES)


def test_learns_nonlinear_decision_boundary(spark):
    lengths = {doc_id: (4, 60, 900)[doc_id % 3] + doc_id % 5 for doc_id in range(240)}
    corpus = [
        *(
            (doc_id, random_text(doc_id, length, 10**6))
            for doc_id, length in lengths.items()
        ),
        *EDGE_CASE_ROWS,
    ]
    stats_df = materialize(add_statistics(make_documents_df(spark, corpus, "score")))
    train_labels = [(doc_id, int(doc_id % 3 == 1)) for doc_id in range(120)]
    model = fit_quality_model(
        stats_df,
        make_df(
            spark,
            LABELS_SCHEMA,
            [*train_labels, *train_labels[:9], (None, 1), (200, None), (10**6, 0)],
        ),
    )

    results = records(score_quality(stats_df, model))
    assert len(results) == len(corpus) and all(
        0 <= row["score"] <= 1 for row in results
    )
    assert all(
        (row["score"] >= 0.5) == (row["doc_id"] % 3 == 1)
        for row in results
        if row["doc_id"] in range(120, 240)
    )
    assert (np.diff(model.probabilities) >= 0).all() and (
        np.diff(model.raw_scores) > 0
    ).all()

    train_rows = sorted(
        (row["doc_id"], row["statistics"])
        for row in results
        if row["doc_id"] in range(120)
    )
    design_matrix = model.features(
        pa.array([statistics for _, statistics in train_rows])
    )
    gradient = (
        design_matrix.T
        @ (design_matrix @ model.weights - [label for _, label in train_labels])
        + 0.1 * model.weights
    )
    assert gradient == pytest.approx(0, abs=1e-8)


@pytest.mark.parametrize(
    "corpus", [[], EDGE_CASE_ROWS], ids=["no documents", "no labels"]
)
def test_scores_default_to_one_half_without_training_data(spark, corpus):
    stats_df = materialize(add_statistics(make_documents_df(spark, corpus)))
    results = records(
        score_quality(
            stats_df, fit_quality_model(stats_df, make_df(spark, LABELS_SCHEMA, []))
        )
    )
    assert [row["score"] for row in results] == [0.5] * len(corpus)


def test_held_out_predictions_are_accurate_and_calibrated(spark):
    data_dir = str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))
    labels_by_id = dict(read_table_rows(data_dir, "labels", "doc_id", "quality"))
    scored_rows = rows(quality_scores(spark, data_dir))
    held_out_rows = [
        (labels_by_id[doc_id], *rest)
        for doc_id, held_out, *rest in scored_rows
        if held_out and doc_id in labels_by_id
    ]
    labels, scores, predictions = np.transpose(held_out_rows)
    assert (
        len(scored_rows) == len(read_table_rows(data_dir, "documents", "doc_id"))
        and len(labels) > len(labels_by_id) / 4
    )
    assert (
        min((predictions == labels)[labels == label].mean() for label in (0, 1)) > 0.95
    )
    assert abs(scores.mean() - labels.mean()) < 0.01


def test_calibration_curve_matches_isotonic_fit_of_leave_one_out_scores(spark):
    rng = random.Random(1)
    corpus = [(doc_id, random_text(doc_id, 3 + 4 * doc_id)) for doc_id in range(30)]
    targets = np.array([int(rng.random() < doc_id / 30) for doc_id in range(30)])
    stats_df = materialize(add_statistics(make_documents_df(spark, corpus)))
    model = fit_quality_model(
        stats_df,
        make_df(spark, LABELS_SCHEMA, enumerate(targets.tolist())),
        frequencies=8,
    )

    design_matrix = model.features(
        stats_df.orderBy("doc_id").toArrow()["statistics"].combine_chunks()
    )
    scores = []
    for left_out in range(30):
        train_features, labels = np.delete(design_matrix, left_out, axis=0), np.delete(
            targets, left_out
        )
        scores.append(
            design_matrix[left_out]
            @ np.linalg.pinv(train_features.T @ train_features + 0.1 * np.eye(17))
            @ train_features.T
            @ labels
        )
    scores, labels = np.sort(scores), targets[np.argsort(scores)]
    isotonic_fit = [
        max(min(labels[a : b + 1].mean() for b in range(n, 30)) for a in range(n + 1))
        for n in range(30)
    ]
    assert np.interp(model.raw_scores, scores, isotonic_fit) == pytest.approx(
        model.probabilities, abs=1e-6
    )
    assert np.unique(model.probabilities) == pytest.approx(np.unique(isotonic_fit))


def test_held_out_labels_do_not_leak_and_score_at_threshold_is_positive(
    spark, tmp_path
):
    docs_df = make_documents_df(
        spark,
        [(doc_id, random_text(doc_id, 5 + 40 * (doc_id % 2))) for doc_id in range(40)],
    )
    held_out_ids = [
        doc_id for doc_id in range(40) if zlib.crc32(str(doc_id).encode()) % 3 == 1
    ]
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    make_df(
        spark, LABELS_SCHEMA, [(doc_id, doc_id % 2) for doc_id in held_out_ids]
    ).write.parquet(f"{tmp_path}/labels.parquet")
    assert_rows(
        quality_scores(spark, str(tmp_path)),
        [(doc_id, doc_id in held_out_ids, 0.5, 1) for doc_id in range(40)],
    )
