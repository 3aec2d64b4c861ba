"""Near-duplicate detection using exact Jaccard similarity of word n-grams rather than sketches.

A document's shingle set holds its distinct n-grams of ``shingle_words`` words, or its whole word sequence if shorter.
Words are split on ASCII whitespace, A to Z are lowercased, and each shingle is identified by a 64-bit hash.
Two documents are linked if the Jaccard similarity of their sets is at least ``threshold``, which must be above 0.5.

Identical sets are deduplicated, and one cheap count prunes the sets that provably have no match.
The remaining candidates go through the size-aware similarity join in ``set_join``.

For all functions here: a null or empty text has an empty set and matches nothing, and texts are never
truncated. Rows with the same id and text are one document; different texts with the same id are separate
documents. Null ids sort last. An empty input returns no rows.
"""

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusworks.llm.arrays import (
    distinct_per_row,
    map_texts,
    mix64,
    row_sums,
    to_list_array,
    to_struct_array,
)
from campusworks.llm.columns import with_lookup_columns, deduplicate_by_key, row_key
from campusworks.llm.set_join import find_similar_sets
from campusworks.llm.words import Words
from campusworks.operators.components import connected_components
from campusworks.sources.scratch import materialize, materialize_with_cleanup

# Pruning samples the lowest-hash shingles (witnesses) at this multiple of the unique fraction a matching set may have.
_WITNESS_FACTOR = 1.75
_PROFILE_TYPE = (
    "struct<size: long, digest: struct<a: long, b: long>, witnesses: array<long>>"
)


def label_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add ``n_shingles`` and ``component_id``, the smallest id in the row's connected component, including its own.

    Existing columns with these names are replaced.
    """
    corpus = _Corpus.of(docs, shingle_words, threshold, id_col, text_col)
    return with_lookup_columns(
        docs,
        row_key(id_col, text_col),
        materialize_with_cleanup(docs.sparkSession, corpus.leaders),
        lambda lookup: {"n_shingles": lookup["size"], "component_id": lookup.leader.id},
    )


def drop_near_copies(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each connected component, with all its columns."""
    representatives = materialize_with_cleanup(
        docs.sparkSession,
        _Corpus.of(docs, shingle_words, threshold, id_col, text_col).leaders,
    )
    return deduplicate_by_key(
        docs,
        row_key(id_col, text_col),
        representatives.filter(F.col("key") == F.col("leader")),
    )


def find_near_duplicate_links(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """Find all near-duplicate links, without expanding documents with identical shingle sets into pairs.

    Returns each row's id with its ``class_id``, the smallest id with the same set, and the links between
    classes as ``class_a`` and the larger ``class_b``. Other columns are ignored.
    """
    corpus = _Corpus.of(docs, shingle_words, threshold, id_col, text_col)
    members, classes, candidate_sets = corpus.distinct_sets()
    class_id = F.when(F.col("size") > 0, F.col("first.id")).otherwise(F.col("key.id"))
    membership = (
        members.join(classes.drop("size"), "digest")
        .select("key.id", class_id)
        .toDF(id_col, "class_id")
    )
    class_ids = candidate_sets.select("node", "first.id")
    links = (
        find_similar_sets(candidate_sets, corpus.threshold)
        .join(class_ids.toDF("a", "id_a"), "a")
        .join(class_ids.toDF("b", "id_b"), "b")
    )
    sorted_ids = F.array_sort(F.array("id_a", "id_b"))
    return membership, links.select(
        sorted_ids[0].alias("class_a"), sorted_ids[1].alias("class_b")
    )


@dataclass(frozen=True)
class _Corpus:
    texts: DataFrame
    shingle_words: int
    threshold: Fraction

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        shingle_words: int,
        threshold: float,
        id_col: str,
        text_col: str,
    ) -> "_Corpus":
        texts = docs.select(
            row_key(id_col, text_col).alias("key"), F.col(text_col).alias("text")
        )
        return cls(texts, shingle_words, Fraction(threshold).limit_denominator(10_000))

    def leaders(self) -> DataFrame:
        """Return each distinct ``key`` with its set ``size`` and ``leader``, the smallest key in its component."""
        members, classes, candidate_sets = self.distinct_sets()
        links = materialize_with_cleanup(
            candidate_sets.sparkSession,
            lambda: find_similar_sets(candidate_sets, self.threshold, spanning=True),
        )
        components = candidate_sets.select("node", "digest", "first").join(
            connected_components(links), "node"
        )
        min_keys = materialize(
            components.groupBy("component").agg(F.min("first").alias("lowest"))
        )
        representatives = classes.join(
            components.join(min_keys, "component").select("digest", "lowest"),
            "digest",
            "left",
        )
        representatives = materialize(
            representatives.select(
                "digest", F.coalesce("lowest", "first").alias("leader")
            )
        )
        representative_key = F.when(F.col("size") > 0, F.col("leader")).otherwise(
            F.col("key")
        )
        return (
            members.distinct()
            .join(representatives, "digest")
            .select("key", "size", representative_key.alias("leader"))
        )

    def distinct_sets(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return each row's set ``digest``, the ``first`` key per digest, and the candidate sets for the join."""
        share = _WITNESS_FACTOR * float(1 - self.threshold)
        profile = map_texts(
            partial(_compute_shingle_profile, width=self.shingle_words, share=share),
            _PROFILE_TYPE,
            F.col("text"),
        )
        profiles = materialize(
            self.texts.select("key", profile.alias("profile")).select(
                "key", "profile.*"
            )
        )
        classes = materialize(
            profiles.groupBy("digest", "size").agg(F.min("key").alias("first"))
        )

        candidates = self.texts.join(
            materialize(self._sociable(classes, profiles)),
            F.col("key") == F.col("first"),
        )
        tokens = map_texts(
            partial(_compute_shingle_lists, width=self.shingle_words),
            "array<long>",
            F.col("text"),
        )
        candidate_sets = candidates.dropDuplicates(["digest"]).select(
            F.monotonically_increasing_id().alias("node"),
            "digest",
            "first",
            "rank",
            tokens.alias("tokens"),
        )
        return profiles.drop("witnesses"), classes, materialize(candidate_sets)

    def _sociable(self, classes: DataFrame, profiles: DataFrame) -> DataFrame:
        """Prune classes with too many unique shingles to reach the threshold, and assign the rest a ``rank``.

        Classes with the fewest unique shingles rank lowest, as they are the likely originals of their near-duplicates.
        """
        sampled_shingles = profiles.select(
            F.col("digest.a").alias("owner"), F.explode("witnesses").alias("shingle")
        )
        shingle_owners = sampled_shingles.groupBy("shingle").agg(
            F.min("owner").alias("owner"), F.max("owner").alias("other")
        )
        unique_counts = (
            shingle_owners.filter(F.col("owner") == F.col("other"))
            .groupBy("owner")
            .count()
        )
        n_unique = F.coalesce("count", F.lit(0))
        size = F.col("size")
        can_reach_threshold = (
            size - n_unique
        ) * self.threshold.denominator >= size * self.threshold.numerator
        return (
            classes.join(unique_counts, F.col("digest.a") == F.col("owner"), "left")
            .filter((size > 0) & can_reach_threshold)
            .select(
                "digest", "first", _pack_rank(n_unique, F.col("digest.b")).alias("rank")
            )
        )


def _pack_rank(n_unique: Column, tiebreaker: Column) -> Column:
    return F.shiftleft(F.least(n_unique, F.lit(127)), 56).bitwiseOR(
        F.shiftrightunsigned(tiebreaker, 8)
    )


def _compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = Words(texts, lower=True)
    starts, widths, _ = words.shingles(width)
    return distinct_per_row(
        words.run_hashes(starts, widths), np.searchsorted(starts, words.offsets)
    )


def _compute_shingle_lists(texts: pa.Array, width: int) -> pa.Array:
    shingles, offsets = _compute_shingle_sets(texts, width)
    return to_list_array(shingles.view(np.int64), offsets)


def _compute_shingle_profile(texts: pa.Array, width: int, share: float) -> pa.Array:
    shingles, offsets = _compute_shingle_sets(texts, width)
    sample_indices = np.flatnonzero(shingles >> np.uint64(32) < share * 2**32)
    digest_a, digest_b = (
        row_sums(values, offsets).view(np.int64)
        for values in (shingles, mix64(shingles))
    )
    return to_struct_array(
        size=np.diff(offsets),
        digest=to_struct_array(a=digest_a, b=digest_b),
        witnesses=to_list_array(
            shingles[sample_indices].view(np.int64),
            np.searchsorted(sample_indices, offsets),
        ),
    )
