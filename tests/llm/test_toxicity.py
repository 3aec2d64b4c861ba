"""Tests for the toxicity classifier chains. The abusive texts are synthetic test data."""

import os
import random
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from campusworks.llm.queries import read_corpus_table, toxicity_scores
from campusworks.llm.toxicity import (
    fit_classifier_chain,
    fit_category_model,
    fit_toxicity_model,
    collect_examples,
    sample_examples,
    score_toxicity,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    random_text,
    records,
    read_table_rows,
)
from tests.support.compare import rows
from tests.support.data import make_df
from tests.support.spies import bytes_fetched

LABELS_SCHEMA = "doc_id long, toxic int"


def fit_test_model(spark, toxic_texts, clean_texts):
    corpus = list(enumerate([*toxic_texts, *clean_texts]))
    return fit_toxicity_model(
        make_documents_df(spark, corpus),
        make_df(
            spark, LABELS_SCHEMA, [(n, int(n < len(toxic_texts))) for n, _ in corpus]
        ),
    )


def verdicts(model, *texts):
    return model.probabilities(pa.array(texts)).round().tolist()


@pytest.fixture(scope="module")
def two_kinds(spark):
    cases = [(seed, int(seed % 5 == 0), int(seed % 7 == 0)) for seed in range(400)]
    labelled_rows = [
        (
            random_text(seed, 20) + " oaf" * rude + " smite" * grim,
            rude,
            0,
            grim,
            rude | grim,
        )
        for seed, rude, grim in cases
    ]
    return make_df(
        spark, "text string, rude int, unseen int, grim int, bad int", labelled_rows
    )


def test_chain_uses_earlier_predictions_and_skips_categories_without_positives(
    two_kinds,
):
    model = fit_classifier_chain(two_kinds, ["rude", "unseen", "grim", "bad"])
    texts = [
        "you OAF!",
        "I smite",
        random_text(1000, 20),
        random_text(1001, 50_000) + " oaf" * 5,
    ]
    assert verdicts(model, *texts) == [[1, 0, 1], [0, 1, 1], [0, 0, 0], [1, 0, 1]]
    assert {name: classifier.positives for name, classifier in model.links.items()} == {
        "rude": 80,
        "grim": 58,
        "bad": 126,
    }
    assert [len(classifier.text_weights) for classifier in model.links.values()] == [
        1,
        2,
        3,
    ]
    assert (model.links["bad"].text_weights[1:] > 0).all()


def test_downstream_classifier_is_trained_on_out_of_fold_predictions(two_kinds):
    examples = collect_examples(two_kinds, ["rude", "bad"])
    (rude, bad), term_features, empty_predictions = (
        examples.labels,
        examples.seen,
        np.empty((len(examples.folds), 0)),
    )
    fold_models = [
        fit_category_model(
            term_features,
            empty_predictions,
            rude,
            examples.weights * (examples.folds != fold),
        )
        for fold in range(3)
    ]
    out_of_fold = [
        [fold_models[fold].predict(term_features, empty_predictions)[i]]
        for i, fold in enumerate(examples.folds)
    ]
    in_fold = fit_category_model(
        term_features, empty_predictions, rude, examples.weights
    ).predict(term_features, empty_predictions)[:, None]

    weights = fit_classifier_chain(two_kinds, ["rude", "bad"]).links["bad"].text_weights
    assert (
        weights
        == fit_category_model(
            term_features, np.array(out_of_fold), bad, examples.weights
        ).text_weights
    ).all()
    assert (
        weights
        != fit_category_model(
            term_features, in_fold, bad, examples.weights
        ).text_weights
    ).any()
    flipped_label_model = fit_category_model(
        term_features,
        empty_predictions,
        np.where(examples.folds, rude, 1 - rude),
        examples.weights * (examples.folds > 0),
    )
    assert np.allclose(
        flipped_label_model.predict(term_features, empty_predictions),
        fold_models[0].predict(term_features, empty_predictions),
    )


def test_discovers_toxicity_categories_regardless_of_vocabulary(spark):
    toxic_texts = [
        f"{random_text(n, 20)} {'zoquete mastuerzo' if n % 3 else 'te aplasto'}"
        for n in range(60)
    ]
    model = fit_test_model(
        spark, toxic_texts, [random_text(n, 20) for n in range(100, 400)]
    )
    assert {name: classifier.positives for name, classifier in model.links.items()} == {
        "kind1": 40,
        "kind2": 20,
        "toxic": 60,
    }
    assert verdicts(model, "¡Zoquete, mastuerzo!", "te aplasto", "hola") == [
        [1, 0, 1],
        [0, 1, 1],
        [0, 0, 0],
    ]


def test_benign_uses_of_abusive_words_are_not_flagged_when_seen_in_training(spark):
    benign_phrases = [
        "garbage and trash are collected on monday",
        "the clown made the children laugh",
        "he wrote the idiot",
    ]
    abusive_phrases = ["garbage and trash", "the clown", "the idiot"]
    toxic_texts = [
        f"{random_text(n, 10)} {abusive_phrases[n % 3]} {random_text(-n - 1, 10)}"
        for n in range(150)
    ]
    clean_texts = [
        f"{random_text(n, 20)} {benign_phrases[n % 3] if n < 1045 else ''}"
        for n in range(1000, 1800)
    ]
    eval_texts = [
        "Garbage and trash are collected on Monday.",
        "The clown made the children laugh at the party.",
    ]
    eval_texts += [
        f"He wrote The Idiot. {random_text(1, 30_000)}",
        "You are garbage and trash.",
        "Look at the idiot, the clown!",
    ]
    assert [
        predictions[-1]
        for predictions in verdicts(
            fit_test_model(spark, toxic_texts, clean_texts), *eval_texts
        )
    ] == [0, 0, 0, 1, 1]


def test_retains_all_discriminative_terms(spark):
    toxic_texts = [
        " ".join(f"{n % 200 * 4 + k}slur" for k in range(4)) + f" {random_text(n, 5)}"
        for n in range(1600)
    ]
    model = fit_test_model(
        spark, toxic_texts, [random_text(n, 9) for n in range(2000, 7000)]
    )
    assert len(model.terms) > 2000
    assert all(
        predictions[-1]
        for predictions in verdicts(
            model, *(" ".join(text.split()[:4]) for text in toxic_texts[:200])
        )
    )


def test_collect_and_fit_use_bounded_memory_with_many_discriminative_terms(
    spark, tmp_path
):
    toxic_rows = [
        (" ".join(f"{k}slur" for k in random.Random(n).sample(range(300), 250)), 1)
        for n in range(500)
    ]
    labelled_df = make_df(
        spark,
        "text string, toxic int",
        [*toxic_rows, *((random_text(n, 9), 0) for n in range(500))],
    )
    with bytes_fetched(spark, tmp_path / "events") as bytes_by_stage:
        examples = collect_examples(labelled_df, ["toxic"])
    assert max(bytes_by_stage.values()) < 2 << 20

    empty_predictions = np.empty((len(examples.weights), 0))
    tracemalloc.start()
    try:
        classifier = fit_category_model(
            examples.seen, empty_predictions, examples.labels[0], examples.weights
        )
        assert tracemalloc.get_traced_memory()[1] < 8 << 20
    finally:
        tracemalloc.stop()
    assert sum(block.times.sum() for block in examples.seen.blocks) == 2 * 250 * 500
    assert examples.weights.sum() == 1000
    assert (
        classifier.predict(examples.seen, empty_predictions).round()
        == examples.labels[0]
    ).all()


def test_model_is_independent_of_block_size_and_partitioning(two_kinds, monkeypatch):
    partly_labelled_df = two_kinds.selectExpr(
        "text", "if(crc32(text) % 9 > 0, rude, null) AS rude", "grim", "bad"
    )
    baseline_model = fit_classifier_chain(partly_labelled_df, ["rude", "grim", "bad"])
    for module in ("telling_terms", "toxicity"):
        monkeypatch.setattr(f"campusworks.llm.{module}.BLOCK_BYTES", 128)
    repartitioned_model = fit_classifier_chain(
        partly_labelled_df.repartition(5), ["rude", "grim", "bad"]
    )
    np.testing.assert_equal(
        *(
            [vars(classifier) for classifier in model.links.values()]
            for model in (repartitioned_model, baseline_model)
        )
    )


def test_handles_edge_case_rows_and_labels(spark):
    corpus = [
        *(
            (doc_id, random_text(doc_id, 20) + " idiot" * (doc_id % 4 == 0))
            for doc_id in range(200)
        ),
        *EDGE_CASE_ROWS,
    ]
    train_labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id in range(100)]
    labels_df = make_df(
        spark,
        LABELS_SCHEMA,
        [
            *train_labels,
            *train_labels[:9],
            (0, 0),
            (None, 1),
            (104, None),
            (9001, 0),
            (9005, 0),
            (9006, 0),
        ],
    )
    docs_df = make_documents_df(spark, corpus, "toxic", "rejected", "p_toxic")
    results = records(score_toxicity(docs_df, fit_toxicity_model(docs_df, labels_df)))
    assert len(results) == len(corpus)
    assert sorted(row["doc_id"] for row in results if row["rejected"]) == list(
        range(0, 200, 4)
    )
    assert all(
        (row["p_kind1"] > 0.5) == row["rejected"] and "p_kind2" not in row
        for row in results
    )
    assert sample_examples(docs_df, labels_df, max_examples=30).count() == 30


@pytest.mark.parametrize(
    "corpus", [[], EDGE_CASE_ROWS], ids=["no documents", "no labels"]
)
def test_model_without_training_data_rejects_only_when_score_meets_threshold(
    spark, corpus
):
    docs_df = make_documents_df(spark, corpus)
    model = fit_toxicity_model(docs_df, make_df(spark, LABELS_SCHEMA, []))
    for threshold, rejected in (
        (0.5, False),
        (model.probabilities(pa.array([""])).item(), True),
    ):
        assert [
            row["rejected"]
            for row in records(score_toxicity(docs_df, model, threshold))
        ] == [rejected] * len(corpus)


def test_rejects_toxic_and_accepts_clean_held_out_documents(spark):
    data_dir = str(Path(os.environ["TEST_DATA_DIR"], "sf0.1"))
    docs_df, labels_df = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model = fit_toxicity_model(docs_df, labels_df.filter("doc_id % 4 > 0"))
    long_text = random_text(1, 30_000)
    assert [
        predictions[-1]
        for predictions in verdicts(
            model, long_text, f"{long_text} you stupid, worthless idiot {long_text}"
        )
    ] == [0, 1]
    benign_texts = [
        "Trash is collected on Monday.",
        "The clown made the children laugh.",
        f"He wrote The Idiot. {long_text}",
    ]
    assert not any(predictions[-1] for predictions in verdicts(model, *benign_texts))
    held_out_df = score_toxicity(docs_df, model).join(
        labels_df.filter("doc_id % 4 = 0"), "doc_id"
    )
    toxic, rejected = np.transpose(rows(held_out_df.select("toxic", "rejected")))
    assert rejected[toxic == 1].mean() > 0.95 and rejected[toxic == 0].mean() < 0.005


def test_every_sample_document_is_scored(spark, sample_dir):
    rejected_by_id = dict(
        rows(toxicity_scores(spark, sample_dir).select("doc_id", "rejected"))
    )
    assert len(rejected_by_id) == len(
        read_table_rows(sample_dir, "documents", "doc_id")
    )
    assert (
        np.mean(
            [
                rejected_by_id[doc_id] == toxic
                for doc_id, toxic in read_table_rows(
                    sample_dir, "labels", "doc_id", "toxic"
                )
            ]
        )
        > 0.98
    )
