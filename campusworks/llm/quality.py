"""A quality classifier: kernel ridge regression over document statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate the Gaussian kernel with a fixed-size linear
model. Each partition computes partial sums of the normal equations and Spark aggregates them, so training
uses every labelled row while only one small matrix is collected to the driver. Isotonic regression on
leave-one-out scores then maps scores to probabilities.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusworks.llm.arrays import (
    distinct_per_row,
    map_texts,
    counts_to_row_indices,
    row_sums,
    to_list_array,
)
from campusworks.llm.words import Words, byte_class, hash_bytes
from campusworks.sources.scratch import materialize, scratch_scope

_BYTE_CLASS_PATTERNS = {
    "capitals": r"[A-Z]",
    "digits": r"[0-9]",
    "punctuation": r"[.,;:?'\"()-]",
    "symbols": r"[!#$%&*+/<=>@\[\\\]^_`{|}~]",
    "beyond_ascii": r"[\x80-\xFF]",
}
STATISTIC_NAMES = (
    "log_words",
    "log_word_length",
    "log_words_per_line",
    "short_words",
    "words_ending_in_letter",
    "distinct_words",
    "distinct_trigrams",
    "distinct_lines",
    "lines_ending_in_stop",
    *_BYTE_CLASS_PATTERNS,
)

_BYTE_CLASS_LOOKUP = np.select(
    [*map(byte_class, _BYTE_CLASS_PATTERNS.values())],
    range(len(_BYTE_CLASS_PATTERNS)),
    len(_BYTE_CLASS_PATTERNS),
)
_LETTERS = byte_class(r"[A-Za-z\x80-\xFF]")
_STOPS = byte_class(r"[.?\"]")
# Clip z-scores to this magnitude so that outlier texts still have neighbours under the kernel.
_MAX_Z_SCORE = 4.0
_ROWS_PER_BATCH = 4096
_SCORE_BINS = 1000


def add_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add or replace ``statistics``, an array column of the values listed in ``STATISTIC_NAMES``.

    The statistics depend only on the text, which is never truncated. A null text is treated as empty, and
    all its statistics are zero.
    """
    return docs.withColumn(
        "statistics", map_texts(_compute_statistics, "array<double>", F.col(text_col))
    )


@dataclass(frozen=True)
class FourierFeatureMap:
    """Features whose inner products approximate a Gaussian kernel over standardised statistics."""

    means: np.ndarray
    deviations: np.ndarray
    frequencies: np.ndarray

    @property
    def size(self) -> int:
        """The number of features: a cosine and a sine for each frequency, plus an intercept."""
        return 2 * self.frequencies.shape[1] + 1

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        values = statistics.flatten().to_numpy().reshape(-1, len(self.means))
        angles = (
            np.clip(
                (values - self.means) / self.deviations, -_MAX_Z_SCORE, _MAX_Z_SCORE
            )
            @ self.frequencies
        )
        fourier_features = np.hstack([np.cos(angles), np.sin(angles)]) / np.sqrt(
            angles.shape[1]
        )
        return np.hstack([fourier_features, np.ones((len(values), 1))])


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights over Fourier features, and a monotonic calibration curve from raw scores to probabilities."""

    features: FourierFeatureMap
    weights: np.ndarray
    raw_scores: np.ndarray
    probabilities: np.ndarray


def fit_quality_model(
    stats_df: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    frequencies: int = 128,
    bandwidth: float = 1.0,
    ridge_penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on all rows of ``stats_df`` that have a 0/1 label.

    ``stats_df`` should be a materialized result of ``add_statistics``. Statistics are standardised over all
    its rows. ``bandwidth`` scales the kernel width; 1 corresponds to the typical distance between documents.

    Null labels, and labels whose id is null or unmatched, are ignored. Multiple labels for one id are averaged,
    and documents are not deduplicated. If there are no labels, every score is 0.5.
    """
    doc_stats = stats_df.select(F.col(id_col).alias("id"), "statistics")
    stat_cols = [F.col("statistics")[i] for i in range(len(STATISTIC_NAMES))]
    moments = doc_stats.agg(
        F.array(*map(F.avg, stat_cols)), F.array(*map(F.std, stat_cols))
    ).first()
    means, stddevs = np.nan_to_num(np.array(moments, float))
    directions = np.random.default_rng(seed).normal(
        size=(len(STATISTIC_NAMES), frequencies)
    )
    feature_map = FourierFeatureMap(
        means,
        np.maximum(stddevs, 1e-3),
        directions / (bandwidth * np.sqrt(len(STATISTIC_NAMES))),
    )

    targets = labels.groupBy(F.col(id_col).alias("id")).agg(
        F.avg(F.col(label_col).cast("double")).alias("target")
    )
    with scratch_scope(stats_df.sparkSession):
        train_df = materialize(
            doc_stats.join(targets.dropna(), "id").select("statistics", "target")
        )
        equations = _compute_normal_equations(train_df, feature_map)
        # Avoid LU decomposition: it can deadlock in OpenBLAS after the process forks, which starting Spark does.
        inverse = np.linalg.pinv(
            equations[:, :-1] + ridge_penalty * np.eye(feature_map.size), hermitian=True
        )
        weights = inverse @ equations[:, -1]
        return QualityModel(
            feature_map,
            weights,
            *_fit_isotonic_regression(
                _bin_leave_one_out_scores(train_df, feature_map, weights, inverse)
            )
        )


def score_quality(stats_df: DataFrame, model: QualityModel) -> DataFrame:
    """Add or replace ``score``, the probability of label 1, in the output of ``add_statistics``.

    Empty and null texts are also scored. Rows with identical statistics, including duplicates, get the same score.
    Empty input produces empty output.
    """

    def predict_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for statistics in _split_batches(batches):
            yield pa.array(
                np.interp(
                    model.features(statistics) @ model.weights,
                    model.raw_scores,
                    model.probabilities,
                )
            )

    return stats_df.withColumn(
        "score", F.arrow_udf(predict_batches, "double")("statistics")
    )


def _split_batches(
    batches: Iterator[pa.Array | pa.RecordBatch],
) -> Iterator[pa.Array | pa.RecordBatch]:
    return (
        batch.slice(start, _ROWS_PER_BATCH)
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_BATCH)
    )


def _compute_normal_equations(
    train_df: DataFrame, feature_map: FourierFeatureMap
) -> np.ndarray:
    """Return the Gram matrix ``X.T @ X`` with ``X.T @ y`` appended as the last column."""
    n_features = feature_map.size

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_features, n_features + 1))
        for batch in _split_batches(batches):
            design = feature_map(batch["statistics"])
            total += design.T @ np.column_stack([design, batch["target"].to_numpy()])
        if total.any():
            sums = to_list_array(
                total.ravel(), np.arange(n_features + 1) * (n_features + 1)
            )
            yield pa.record_batch({"row": np.arange(n_features), "sums": sums})

    partial_sums = train_df.mapInArrow(sum_partition, "row long, sums array<double>")
    equations = np.zeros((n_features, n_features + 1))
    for row, sums in (
        partial_sums.groupBy("row")
        .agg(Summarizer.sum(array_to_vector("sums")))
        .collect()
    ):
        equations[row] = sums.toArray()
    return equations


def _bin_leave_one_out_scores(
    train_df: DataFrame,
    feature_map: FourierFeatureMap,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> list[tuple]:
    """Bin the leave-one-out scores and return (count, score sum, target sum) per bin, in ascending score order."""

    def score_leave_one_out(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _split_batches(batches):
            design = feature_map(batch["statistics"])
            targets = batch["target"].to_numpy()
            leverage = ((design @ inverse) * design).sum(axis=1)
            scores = (design @ weights - leverage * targets) / (1 - leverage)
            yield pa.record_batch({"score": scores, "target": targets})

    scored = train_df.mapInArrow(score_leave_one_out, "score double, target double")
    bins = scored.groupBy(F.width_bucket("score", F.lit(-0.5), F.lit(1.5), _SCORE_BINS))
    return [
        row[1:]
        for row in sorted(
            bins.agg(F.count("*"), F.sum("score"), F.sum("target")).collect()
        )
    ]


def _fit_isotonic_regression(bins: list[tuple]) -> tuple[np.ndarray, np.ndarray]:
    """Run the pool adjacent violators algorithm on the bins and return each pool's mean score and mean target."""
    pools: list[np.ndarray] = []
    for totals in bins or [(1, 0.5, 0.5)]:
        pool = np.array(totals, float)
        while pools and pools[-1][2] * pool[0] > pool[2] * pools[-1][0]:
            pool += pools.pop()
        pools.append(pool)
    counts, score_sums, target_sums = np.transpose(pools)
    return score_sums / counts, np.clip(target_sums / counts, 0, 1)


def _compute_statistics(texts: pa.Array) -> pa.Array:
    words = Words(texts)
    word_lengths = words.ends - words.starts
    text_lengths = np.diff(words.text_offsets)

    def safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
        return numerator / np.maximum(denominator, 1)

    def distinct_ratio(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return safe_ratio(
            np.diff(distinct_per_row(hashes, offsets)[1]), np.diff(offsets)
        )

    # Lines are identified by the index of their first word, so blank lines are not counted.
    line_word_offsets = np.union1d(
        np.searchsorted(words.starts, np.flatnonzero(words.data == ord("\n"))),
        words.offsets,
    )
    line_starts = words.starts[line_word_offsets[:-1]]
    line_ends = words.ends[line_word_offsets[1:] - 1]
    line_offsets = np.searchsorted(line_word_offsets, words.offsets)
    trigram_starts, widths, _ = words.shingles(3)
    n_classes = len(_BYTE_CLASS_PATTERNS) + 1
    class_counts = np.bincount(
        counts_to_row_indices(text_lengths) * n_classes
        + _BYTE_CLASS_LOOKUP[words.data],
        minlength=len(texts) * n_classes,
    )

    values = np.column_stack(
        [
            np.log1p(words.counts),
            np.log1p(safe_ratio(row_sums(word_lengths, words.offsets), words.counts)),
            np.log1p(safe_ratio(words.counts, np.diff(line_offsets))),
            safe_ratio(row_sums(word_lengths <= 3, words.offsets), words.counts),
            safe_ratio(
                row_sums(_LETTERS[words.data[words.ends - 1]], words.offsets),
                words.counts,
            ),
            distinct_ratio(words.hashes, words.offsets),
            distinct_ratio(
                words.run_hashes(trigram_starts, widths),
                np.searchsorted(trigram_starts, words.offsets),
            ),
            distinct_ratio(
                hash_bytes(words.data, line_starts, line_ends), line_offsets
            ),
            safe_ratio(
                row_sums(_STOPS[words.data[line_ends - 1]], line_offsets),
                np.diff(line_offsets),
            ),
            safe_ratio(
                class_counts.reshape(-1, n_classes)[:, :-1], text_lengths[:, None] - 1
            ),
        ]
    )
    return to_list_array(
        values.ravel(), np.arange(len(texts) + 1) * len(STATISTIC_NAMES)
    )
