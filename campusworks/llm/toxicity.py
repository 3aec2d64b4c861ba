"""Toxicity classification with classifier chains (Read, Pfahringer, Holmes and Frank, 2011).

Each category has a sparse logistic model over a text's highest-scoring passage and the probabilities of the
preceding categories. In training those probabilities are out-of-fold predictions, so a later model weights an
earlier one according to its performance on unseen texts.

A passage is scored by its words, stems and bigrams. Their weights can be negative, so context can offset a toxic
word. A rare insult mostly co-occurs with common ones and would learn no weight of its own. Two additional features
therefore pool the words by how reliably each indicates the category: the strongest word, and the density of the
other words as supporting evidence.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from campusworks.llm.arrays import map_texts, to_list_array
from campusworks.llm.columns import with_derived_columns
from campusworks.llm.telling_terms import (
    BLOCK_BYTES,
    TERM_OCCURRENCES_TYPE,
    Block,
    Sightings,
    find_term_occurrences,
    telling_terms,
)
from campusworks.sources.scratch import materialize, scratch_scope

_LASSO, _RIDGE, _STEPS = 1.0, 0.01, 300
# A term's reliability is its fraction of positive examples, smoothed with this pseudo-count of negative examples.
_RELIABILITY_SMOOTHING = 3
# Scaling up a pooled feature weakens its L2 penalty. Where either would fit, several words are thus preferred to one.
_POOLED_FEATURE_SCALE = np.array([1.0, 4.0])
# Without any training signal, the bias predicts non-toxic.
_PRIOR_BIAS = -4.0
_LEAST_EXAMPLES_PER_KIND = 5
_CLUSTERING_STEPS = 10


@dataclass(frozen=True)
class TrainingExamples:
    """Labelled examples held in local memory. Identical examples are deduplicated, with their counts as ``weights``.

    ``labels`` has one row per category, with NaN for missing labels.
    """

    terms: np.ndarray
    seen: Sightings
    labels: np.ndarray
    weights: np.ndarray
    folds: np.ndarray


@dataclass(frozen=True)
class CategoryModel:
    """The model for one category. ``positives`` is the number of positive training examples.

    ``text_weights`` apply to the bias and the preceding categories; the other weights apply to passage features.
    """

    positives: int
    reliability: np.ndarray
    text_weights: np.ndarray
    pool_weights: np.ndarray
    term_weights: np.ndarray

    def predict(self, occurrences: Sightings, previous_probs: np.ndarray) -> np.ndarray:
        """Predict each text's probability, given those of the preceding categories."""
        pooled_features = np.concatenate(
            [
                _compute_pooled_features(block, self.reliability[block.terms])
                for block in occurrences.blocks
            ]
        )
        scores = pooled_features @ self.pool_weights + occurrences.by_passage(
            self.term_weights
        )
        return _sigmoid(
            _add_bias_column(previous_probs) @ self.text_weights
            + occurrences.worst(scores)
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A classifier chain: the sorted vocabulary hashes and each category's model, in chain order."""

    terms: np.ndarray
    links: dict[str, CategoryModel]

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return one row of category probabilities per text."""
        occurrences = Sightings.of(
            find_term_occurrences(texts, self.terms).to_pylist(), len(self.terms)
        )
        probs = np.empty((len(texts), 0))
        for model in self.links.values():
            probs = np.column_stack([probs, model.predict(occurrences, probs)])
        return probs


def sample_examples(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str] = ("toxic",),
    max_examples: int = 25_000,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Materialize a table of ``text`` and one 0/1 label per category, for at most ``max_examples`` labelled ids.

    The ids with the lowest hashes are selected, so the sample is reproducible and texts join their labels
    without a shuffle. Null ids and rows without any label are ignored. Duplicate ids resolve to the
    maximum label and the last text in byte order.
    """
    labelled = labels.filter(F.col(id_col).isNotNull()).dropna(
        how="all", subset=list(categories)
    )
    labelled = labelled.groupBy(id_col).agg(
        *(F.max(F.col(name).cast("int")).alias(name) for name in categories)
    )
    sampled_labels = F.broadcast(
        labelled.orderBy(F.xxhash64(id_col), id_col).limit(max_examples)
    )
    examples = docs.select(id_col, F.col(text_col).alias("text")).join(
        sampled_labels, id_col
    )
    return materialize(
        examples.groupBy(id_col, *categories)
        .agg(F.max("text").alias("text"))
        .drop(id_col)
    )


def collect_examples(
    examples: DataFrame, categories: Sequence[str], n_folds: int = 3
) -> TrainingExamples:
    """Select discriminative terms from the output of ``sample_examples`` in Spark, and collect only their occurrences."""
    with scratch_scope(examples.sparkSession):
        labelled = examples.select(
            "text", F.array(*categories).cast("array<double>").alias("labels")
        )
        terms = telling_terms(labelled, len(categories))
        occurrences = map_texts(
            lambda texts: find_term_occurrences(texts, terms),
            TERM_OCCURRENCES_TYPE,
            F.col("text"),
        )
        # Assign duplicate texts to the same fold to prevent leakage between folds.
        features = labelled.select(
            F.pmod(F.xxhash64("text"), n_folds).alias("fold"),
            occurrences.alias("found"),
            "labels",
        )
        rows = _collect_sorted(materialize(features.groupBy(features.columns).count()))
    labels = (
        np.array([row["labels"] for row in rows], float).reshape(-1, len(categories)).T
    )
    weights, fold_ids = (
        np.array([row[name] for row in rows], np.int64) for name in ("count", "fold")
    )
    return TrainingExamples(
        terms,
        Sightings.of([row["found"] for row in rows], len(terms)),
        labels,
        weights,
        fold_ids,
    )


def fit_classifier_chain(
    examples: DataFrame, categories: Sequence[str], n_folds: int = 3
) -> ToxicityModel:
    """Fit one model per category, in the given order, to the output of ``sample_examples``.

    An example is excluded from any category for which its label is null. Categories without positive examples
    are skipped, except the last one, which then predicts negative for every text, as it does for an empty table.
    """
    training_data = collect_examples(examples, categories, n_folds)
    return _fit_category_models(
        training_data, dict(zip(categories, training_data.labels))
    )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 25_000,
    max_subtypes: int = 3,
) -> ToxicityModel:
    """Fit a chain from binary ``toxic`` labels alone: first the abuse subtypes, then overall toxicity.

    Toxic examples are clustered by their terms into at most ``max_subtypes`` subtypes, named ``kind1``, ``kind2``, ...
    in descending order of size. Clusters with too few examples are dropped.
    """
    training_data = collect_examples(
        sample_examples(docs, labels, max_examples=max_examples), ["toxic"]
    )
    subtype_labels = {
        f"kind{rank}": members
        for rank, members in enumerate(
            _cluster_toxic_examples(training_data, max_subtypes), 1
        )
    }
    return _fit_category_models(
        training_data, {**subtype_labels, "toxic": training_data.labels[0]}
    )


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add ``p_<category>`` for each category, and ``rejected``: whether the last probability is at least ``threshold``.

    Every passage is scored regardless of text length, and the highest score is used. Null and empty texts score
    like any text without a vocabulary term. Duplicate rows get the same scores, and empty input gives empty output.
    Existing columns with the output names are overwritten.
    """

    def predict_batch(texts: pa.Array) -> pa.Array:
        return to_list_array(
            model.probabilities(texts).ravel(),
            np.arange(len(texts) + 1) * len(model.links),
        )

    def build_output_columns(probs: Column) -> dict[str, Column]:
        columns = {f"p_{name}": probs[i] for i, name in enumerate(model.links)}
        return {**columns, "rejected": probs[len(columns) - 1] >= threshold}

    return with_derived_columns(
        docs,
        map_texts(predict_batch, "array<double>", F.col(text_col)),
        build_output_columns,
    )


def _collect_sorted(examples: DataFrame) -> list[Row]:
    """Collect materialized examples one block at a time, and sort them so the fit is independent of partitioning.

    Sort locally: Spark's range partitioning would collect the occurrences on its driver to sample range boundaries.
    """
    total_bytes = examples.agg(F.sum(F.length("found"))).first()[0] or 0

    def sort_key(row: Row) -> tuple:
        return (
            row["fold"],
            row["found"],
            [-np.inf if label is None else label for label in row["labels"]],
        )

    return sorted(
        examples.repartition(total_bytes // BLOCK_BYTES + 1).toLocalIterator(),
        key=sort_key,
    )


def _cluster_toxic_examples(
    examples: TrainingExamples, max_clusters: int
) -> list[np.ndarray]:
    """Label toxic examples by spherical k-means, seeding each cluster with the most frequent term not yet covered."""
    occurrences = examples.seen
    toxic_weights = examples.weights * (examples.labels[0] == 1)
    uncovered, clusters = toxic_weights > 0, []
    while len(clusters) < max_clusters and uncovered[occurrences.texts].any():
        seed_term = occurrences.by_term(
            (toxic_weights * uncovered)[occurrences.texts]
        ).argmax()
        members = uncovered & (
            occurrences.by_text(np.arange(occurrences.n_terms) == seed_term) > 0
        )
        inside, outside = (
            occurrences.by_term((toxic_weights * mask)[occurrences.texts])
            for mask in (members, ~members)
        )
        is_cluster_term = (inside > 1) & (
            4 * inside * toxic_weights[~members].sum()
            >= outside * toxic_weights[members].sum()
        )
        uncovered = (
            uncovered & ~members & (occurrences.by_text(2.0 * is_cluster_term - 1) <= 0)
        )
        clusters.append(members)

    for _ in range(_CLUSTERING_STEPS if clusters else 0):
        centroids = [
            occurrences.by_term((toxic_weights * members)[occurrences.texts])
            for members in clusters
            if members.any()
        ]
        similarity = np.array(
            [
                occurrences.by_text(centroid / np.linalg.norm(centroid))
                for centroid in centroids
            ]
        )
        is_assigned = (toxic_weights > 0) & similarity.any(axis=0)
        clusters = [
            is_assigned & (similarity.argmax(axis=0) == i)
            for i in range(len(centroids))
        ]
    large_clusters = [
        members
        for members in clusters
        if toxic_weights[members].sum() >= _LEAST_EXAMPLES_PER_KIND
    ]
    return [
        members.astype(float)
        for members in sorted(
            large_clusters, key=lambda members: -toxic_weights[members].sum()
        )
    ]


def _fit_category_models(
    examples: TrainingExamples, labels: dict[str, np.ndarray]
) -> ToxicityModel:
    *leading, last = labels
    models = {}
    occurrences = examples.seen
    previous_probs = np.empty((len(examples.weights), 0))
    for name in [*(name for name in leading if (labels[name] == 1).any()), last]:
        targets = np.nan_to_num(labels[name])
        sample_weights = examples.weights * ~np.isnan(labels[name])
        models[name], out_of_fold = fit_category_model(
            occurrences, previous_probs, targets, sample_weights
        ), np.zeros(len(targets))
        for fold in np.unique(examples.folds) if name != last else ():
            held_out = examples.folds == fold
            fold_model = fit_category_model(
                occurrences, previous_probs, targets, sample_weights * ~held_out
            )
            out_of_fold[held_out] = fold_model.predict(occurrences, previous_probs)[
                held_out
            ]
        previous_probs = np.column_stack([previous_probs, out_of_fold])
    return ToxicityModel(examples.terms, models)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _add_bias_column(features: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), features])


def _compute_pooled_features(block: Block, reliability: np.ndarray) -> np.ndarray:
    """Compute each passage's maximum-strength and density features from the reliability of each occurrence."""
    strength = reliability**2 * (block.times > 0)
    strength, counts = (
        np.maximum.reduceat(values, block.family_starts)
        for values in (strength, block.times)
    )
    passages = block.passages[block.family_starts]
    max_strength = np.zeros(len(block.texts))
    np.maximum.at(max_strength, passages, strength)
    remaining_strength = (
        np.bincount(passages, strength * counts, len(max_strength)) - max_strength
    )
    return _POOLED_FEATURE_SCALE * np.column_stack(
        [max_strength, np.tanh(100 * remaining_strength / block.n_words)]
    )


def _document_frequencies(
    occurrences: Sightings, *weight_vectors: np.ndarray
) -> np.ndarray:
    """Compute document frequencies for each vector of text weights, counting a term only once per text."""
    frequencies = np.zeros((len(weight_vectors), occurrences.n_terms))
    for block in occurrences.blocks:
        text_indices = block.texts[block.passages]
        _, inverse, passage_counts = np.unique(
            text_indices << 32 | block.terms, return_inverse=True, return_counts=True
        )
        for sums, weights in zip(frequencies, weight_vectors):
            np.add.at(
                sums, block.terms, weights[text_indices] / passage_counts[inverse]
            )
    return frequencies


def fit_category_model(
    occurrences: Sightings,
    previous_probs: np.ndarray,
    targets: np.ndarray,
    sample_weights: np.ndarray,
) -> CategoryModel:
    """Minimise the elastic-net logistic loss by accelerated proximal gradient descent with per-weight step sizes.

    ``sample_weights`` gives each example's count. Labels apply to whole texts rather than passages, so each step
    takes its gradient from the currently highest-scoring passage. The L1 penalty applies only to term weights.
    """
    positive_freq, total_freq = _document_frequencies(
        occurrences, sample_weights * targets, sample_weights
    )

    def leave_one_out_reliability(block: Block) -> np.ndarray:
        return (positive_freq[block.terms] - targets[block.texts[block.passages]]) / (
            total_freq[block.terms] - 1 + _RELIABILITY_SMOOTHING
        )

    # Exclude each example's own label from the reliability of its terms to avoid target leakage.
    pooled_features = np.concatenate(
        [
            _compute_pooled_features(block, leave_one_out_reliability(block))
            for block in occurrences.blocks
        ]
    )
    text_features = _add_bias_column(previous_probs)
    split_points = np.cumsum([text_features.shape[1], pooled_features.shape[1]])

    def forward(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        text_weights, pool_weights, term_weights = np.split(weights, split_points)
        scores = pooled_features @ pool_weights + occurrences.by_passage(term_weights)
        max_scores = occurrences.worst(scores)
        is_max = scores == max_scores[occurrences.texts]
        return (
            text_features @ text_weights + max_scores,
            is_max / np.bincount(occurrences.texts, is_max)[occurrences.texts],
        )

    def backward(text_values: np.ndarray, attribution: np.ndarray) -> np.ndarray:
        passage_values = (sample_weights * text_values)[occurrences.texts] * attribution
        return np.concatenate(
            [
                (sample_weights * text_values) @ text_features,
                passage_values @ pooled_features,
                occurrences.by_term(passage_values),
            ]
        )

    step_sizes = 1 / (
        backward(*forward(np.ones(split_points[1] + len(total_freq)))) / 4 + _RIDGE
    )
    l1_thresholds = (
        _LASSO * step_sizes * (np.arange(len(step_sizes)) >= split_points[1])
    )
    prior = np.zeros(len(step_sizes))
    prior[0], prior[split_points[0] : split_points[1]] = _PRIOR_BIAS, 1
    weights = lookahead = prior
    for step in range(_STEPS):
        logits, attribution = forward(lookahead)
        updated = lookahead - step_sizes * (
            backward(_sigmoid(logits) - targets, attribution)
            + _RIDGE * (lookahead - prior)
        )
        updated -= np.clip(updated, -l1_thresholds, l1_thresholds)
        weights, lookahead = updated, updated + step / (step + 3) * (updated - weights)
    return CategoryModel(
        int(sample_weights @ targets),
        positive_freq / (total_freq + _RELIABILITY_SMOOTHING),
        *np.split(weights, split_points),
    )
