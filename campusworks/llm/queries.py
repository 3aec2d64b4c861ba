"""Queries that run each operator on its full input table in a data directory, using production settings.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id, quality, toxic),
``benchmark`` (item_id, text), ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn, role, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusworks.llm.decontamination import find_contamination
from campusworks.llm.exact_copies import group_exact_duplicates
from campusworks.llm.manifest import build_manifest
from campusworks.llm.near_copies import label_near_duplicates
from campusworks.llm.pieces import encode_pieces, load_piece_model
from campusworks.llm.prefix_trie import build_prefix_trie, compute_ending_digests
from campusworks.llm.quality import add_statistics, fit_quality_model, score_quality
from campusworks.llm.repeated_lines import remove_repeated_chunks
from campusworks.llm.repeated_passages import remove_repeated_passages
from campusworks.llm.sharding import assign_shards, write_shards
from campusworks.llm.suffix_dedup import remove_duplicate_substrings
from campusworks.llm.toxicity import fit_toxicity_model, score_toxicity
from campusworks.llm.url_filters import ALLOW, BLOCK, apply_url_rules, create_rule_table
from campusworks.llm.words import NON_SPACE_PATTERN
from campusworks.sources.scratch import materialize, new_scratch_path
from campusworks.sources.tables import get_table_path

SHARD_BYTES = 16 << 20
URL_RULES = (
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
)


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table from the data directory."""
    return spark.read.parquet(get_table_path(data_dir, table_name))


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams, and flag contamination at a 5% threshold."""
    contamination = find_contamination(
        _read_document_texts(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
        "hit_spans",
    )


def encoded_documents(
    spark: SparkSession, data_dir: str, *, model_path: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece token ids and check that decoding reproduces the text."""
    encoded = encode_pieces(
        _read_document_texts(spark, data_dir), load_piece_model(model_path), decode=True
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        "token_ids",
        F.equal_null("text", "decoded_text").alias("round_trip"),
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using four-word shingles and a 0.85 similarity threshold."""
    return label_near_duplicates(
        _read_document_texts(spark, data_dir), shingle_words=4, threshold=0.85
    ).drop("text")


def without_repeated_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate line chunks, keeping first occurrences, and return each document's text and removal counts."""
    return remove_repeated_chunks(_read_document_texts(spark, data_dir))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in repeated passages of at least 35 words, and hash the remaining words."""
    deduplicated = remove_repeated_passages(
        _read_document_texts(spark, data_dir), min_words=35
    )
    normalized_text = F.concat_ws(
        " ", F.regexp_extract_all("text", F.lit(NON_SPACE_PATTERN + "+"), 0)
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalized_text, 256).alias("kept_sha256"),
        "removed_spans",
    )


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is of good quality; scores of 0.5 or more are classified as good.

    A third of the labels are held out for testing.
    """
    stats_df = materialize(
        add_statistics(_read_document_texts(spark, data_dir)).drop("text")
    )
    model = fit_quality_model(
        stats_df, read_corpus_table(spark, data_dir, "labels").filter(~_is_held_out())
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_quality(stats_df, model).select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


def sharded_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    max_bytes: int = SHARD_BYTES,
    output_dir: str | None = None
) -> DataFrame:
    """Write the documents as shards, by default to scratch space, and return each document's shard assignment."""
    assigned = assign_shards(read_corpus_table(spark, data_dir, "documents"), max_bytes)
    written = write_shards(assigned, output_dir or new_scratch_path(spark, "shards"))
    return written.select(
        "doc_id", "n_bytes", "shard_id", "shard_depth", "shard_bytes", "oversized"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's per-category and overall toxicity probabilities, and whether it is rejected."""
    docs = _read_document_texts(spark, data_dir)
    return score_toxicity(
        docs, fit_toxicity_model(docs, read_corpus_table(spark, data_dir, "labels"))
    ).drop("text")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's longest matching rule in ``URL_RULES`` and its verdict. Unmatched pages are allowed."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return apply_url_rules(pages, create_rule_table(spark, URL_RULES)).drop("url")


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to an exact-duplicate group, ignoring ASCII case. Each group keeps its largest id."""
    return group_exact_duplicates(_read_document_texts(spark, data_dir), keep="largest")


def earlier_string_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes in 50-byte substrings found in an earlier document, and hash the remaining bytes."""
    deduplicated = remove_duplicate_substrings(
        _read_document_texts(spark, data_dir), min_bytes=50
    )
    n_spans = F.size("removed_spans").cast("long").alias("n_spans")
    return deduplicated.select(
        "doc_id",
        "n_bytes",
        "n_removed",
        n_spans,
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def summarize_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return each prefix trie node's totals and a digest of the conversations that end at that node."""
    trie = build_prefix_trie(turns, conversations)
    report = trie.nodes.join(compute_ending_digests(trie.endings), "node", "left").drop(
        "node", "parent"
    )
    return report.withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256))
    )


def shared_openings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many conversations share each distinct prefix and the savings from caching it."""
    return summarize_prefix_trie(read_corpus_table(spark, data_dir, "conversations"))


def document_manifest(
    spark: SparkSession, data_dir: str, *, copy_dir: str | None = None
) -> DataFrame:
    """Return each document's Merkle leaf and inclusion proof, and whether it is unchanged in ``copy_dir``."""
    manifest = build_manifest(read_corpus_table(spark, data_dir, "documents"))
    return manifest.audit(read_corpus_table(spark, copy_dir or data_dir, "documents"))
