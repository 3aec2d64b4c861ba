"""Deduplicate blocks of lines across a corpus, such as menus, licences and quoted posts.

Texts are split by content-defined chunking: boundaries depend only on nearby lines, so a block is split the
same way wherever it appears. Chunks are first counted by hash; only those with duplicate hashes are compared
byte by byte. Everything uses Spark's built-in functions. The duplicate tables grow with the corpus, so they use
sort-merge joins and are never broadcast. Bounded-size Bloom filters prefilter both joins to avoid shuffling
unique chunks and unaffected documents. Very frequent chunks are salted across tasks to mitigate skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusworks.llm.bloom import BloomFilter
from campusworks.llm.columns import with_lookup_columns, bind_once, row_key
from campusworks.llm.hot_keys import salted_join
from campusworks.sources.scratch import materialize, materialize_with_cleanup

_TWO_NON_BLANK_LINES_PATTERN = r"\S[^\S\n]*+\n\s*+\S"


def remove_repeated_chunks(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Deduplicate chunks with at least two non-blank lines, keeping the first occurrence of each.

    Occurrences are ordered by document id, then by position in the document. Replaces the text column and
    adds ``n_chunks_removed`` and ``n_lines_removed``. See ``split_into_line_chunks`` for the chunking rules.

    Null, empty and single-line texts of any length are unchanged. Null ids sort last, and different texts
    with the same id are ordered by their hash. Rows with the same id and text are treated as one document
    and get the same result. No rows are dropped, and empty input produces empty output. Existing columns
    with the output names are overwritten.
    """
    key = row_key(id_col, text_col)
    text = F.col(text_col)
    texts = docs.select(key.alias("key"), text.alias("text"))
    removals = materialize_with_cleanup(
        docs.sparkSession, lambda: _find_chunks_to_remove(texts)
    )

    def build_output_columns(removal: Column) -> dict[str, Column]:
        def join_retained_chunks(chunks: Column) -> Column:
            retained_indices = F.array_except(
                F.sequence(F.lit(0), F.size(chunks) - 1), removal.numbers
            )
            return F.array_join(
                F.transform(retained_indices, lambda i: chunks[i]), "\n"
            )

        return {
            text_col: F.when(removal.isNull(), text).otherwise(
                bind_once(split_into_line_chunks(text), join_retained_chunks)
            ),
            "n_chunks_removed": F.coalesce(removal.n_chunks, F.lit(0)),
            "n_lines_removed": F.coalesce(removal.n_lines, F.lit(0)),
        }

    candidate_docs, unchanged_docs = BloomFilter.of(removals, F.xxhash64("key")).split(
        docs, F.xxhash64(key)
    )
    zero = F.lit(0).cast("long")
    unchanged_docs = unchanged_docs.withColumns(
        {"n_chunks_removed": zero, "n_lines_removed": zero}
    )
    return with_lookup_columns(
        candidate_docs, key, removals.hint("merge"), build_output_columns
    ).union(unchanged_docs)


def split_into_line_chunks(text: Column) -> Column:
    """Split the text into chunks of whole lines. Joining the chunks with newlines reproduces the text.

    A rolling hash combines the hashes of the last two lines. Chunks end at its strict local minima, so an
    edit only affects boundaries within two lines of it. Chunks have three lines on average, and at least
    two unless the text has only one.
    """

    def compute_rolling_hashes(line_hashes: Column) -> Column:
        def combine_with_previous(current_hash: Column, line_idx: Column) -> Column:
            previous_hash = F.coalesce(F.get(line_hashes, line_idx - 1), F.lit(0))
            return current_hash.bitwiseXOR(
                F.shiftleft(previous_hash, 1).bitwiseOR(
                    F.shiftrightunsigned(previous_hash, 63)
                )
            )

        return F.transform(line_hashes, combine_with_previous)

    def find_boundaries(rolling_hashes: Column) -> Column:
        n_lines = F.size(rolling_hashes)

        def is_boundary(line_number: Column) -> Column:
            is_local_min = F.get(rolling_hashes, line_number - 1) < F.least(
                F.get(rolling_hashes, line_number - 2),
                F.get(rolling_hashes, line_number),
            )
            return (line_number == n_lines) | (
                line_number.between(2, n_lines - 2) & is_local_min
            )

        return F.filter(F.sequence(F.lit(1), n_lines), is_boundary)

    def build_chunks(lines: Column) -> Column:
        def split_at(boundaries: Column) -> Column:
            def extract_chunk(end: Column, chunk_idx: Column) -> Column:
                start = F.coalesce(F.get(boundaries, chunk_idx - 1), F.lit(0))
                return F.array_join(F.slice(lines, start + 1, end - start), "\n")

            return F.transform(boundaries, extract_chunk)

        rolling_hashes = bind_once(
            F.transform(lines, lambda line: F.xxhash64(line)), compute_rolling_hashes
        )
        return bind_once(bind_once(rolling_hashes, find_boundaries), split_at)

    return F.when(text.isNotNull(), bind_once(F.split(text, "\n"), build_chunks))


def _find_chunks_to_remove(docs: DataFrame) -> DataFrame:
    """Return ``key``, ``numbers`` (chunk indices to remove), ``n_chunks`` and ``n_lines`` per affected document."""
    chunks = docs.select(
        "key",
        F.posexplode_outer(split_into_line_chunks(F.col("text"))).alias(
            "number", "chunk"
        ),
    )
    chunks = chunks.filter(F.col("chunk").rlike(_TWO_NON_BLANK_LINES_PATTERN))
    chunks = chunks.select(
        F.xxhash64("chunk").alias("hash"),
        "chunk",
        F.struct("key", "number").alias("place"),
    )

    count, location = F.col("count"), F.col("place")
    duplicate_hashes = materialize(chunks.groupBy("hash").count().filter(count > 1))
    prefiltered, _ = BloomFilter.of(duplicate_hashes, F.col("hash")).split(
        chunks, F.col("hash")
    )
    candidates = materialize(
        salted_join(
            prefiltered,
            duplicate_hashes,
            ["hash"],
            count,
            location,
            "left_semi",
            always_merge=True,
        )
    )
    first_occurrences = candidates.groupBy("hash", "chunk").agg(
        F.min(location).alias("first"), F.max("salt").alias("salt")
    )
    first_occurrences = materialize(
        first_occurrences.withColumn("salt", F.explode(F.sequence(F.lit(0), "salt")))
    )
    duplicates = candidates.join(first_occurrences, ["hash", "salt", "chunk"]).filter(
        location != F.col("first")
    )
    duplicates = duplicates.select(
        "place.*", F.size(F.split("chunk", "\n")).alias("lines")
    ).distinct()
    return duplicates.groupBy("key").agg(
        F.collect_list("number").alias("numbers"),
        F.count("*").alias("n_chunks"),
        F.sum("lines").alias("n_lines"),
    )
