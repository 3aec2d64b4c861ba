"""Convert raw documents to token IDs: filter toxicity, deduplicate lines and documents, decontaminate, then tokenize.

Each stage takes the Spark session, the previous stage's output, and the data directory, from which it may read
``labels`` and ``benchmark``. Every stage except the last returns exactly ``DOCUMENT_COLUMNS``, so extra columns cannot
cause name collisions. Null and empty texts pass every filter, nulls in other columns are preserved, long texts are
never truncated, and empty input produces empty output. Duplicate rows are collapsed during near-duplicate removal.

Thresholds are inclusive: a text is dropped at a toxicity probability of exactly 0.5, or when exactly 5% of its words
are contaminated. Among identical chunks or texts, the one with the smallest ID is kept. Tokenization ties are broken
as in the sentencepiece library.

Line deduplication runs before near-duplicate detection. A near-duplicate that loses chunks in that stage can fall below
the similarity threshold and be retained in its shortened form.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusworks.llm.decontamination import find_contamination
from campusworks.llm.near_copies import drop_near_copies
from campusworks.llm.pieces import encode_pieces, load_piece_model
from campusworks.llm.queries import read_corpus_table
from campusworks.llm.repeated_lines import remove_repeated_chunks
from campusworks.llm.toxicity import fit_toxicity_model, score_toxicity
from campusworks.sources.scratch import materialize_with_cleanup

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents, and drop every document it rejects."""
    model = fit_toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    return (
        score_toxicity(docs, model).filter(~F.col("rejected")).select(DOCUMENT_COLUMNS)
    )


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen chunks of lines, and drop documents that become blank as a result."""
    deduped_df = remove_repeated_chunks(docs)
    is_modified = F.col("n_chunks_removed") > 0
    deduped_df = deduped_df.withColumn(
        "n_chars", F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
    )
    return deduped_df.filter(~is_modified | F.col("text").rlike(r"\S")).select(
        DOCUMENT_COLUMNS
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID in each connected component, linking documents with five-word shingle Jaccard similarity >= 0.8."""
    return drop_near_copies(
        docs.select(DOCUMENT_COLUMNS), shingle_words=5, threshold=0.8
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words are covered by 13-grams from benchmark items."""
    flagged_df = find_contamination(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    return flagged_df.filter(~F.col("contaminated")).select(DOCUMENT_COLUMNS)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its SentencePiece token IDs; ``round_trip`` flags whether they decode to the original."""
    round_trip = F.equal_null("text", "decoded_text").alias("round_trip")
    encoded_df = encode_pieces(docs, load_piece_model(), decode=True)
    return encoded_df.select(
        "doc_id", "lang", "source", "n_chars", "n_tokens", "token_ids", round_trip
    )


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_repeated_lines),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to shared scratch storage."""
    # Fail fast if the tokenizer is missing, rather than after four stages.
    load_piece_model()
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(spark, partial(stage, spark, docs, sf_dir))
    return docs
