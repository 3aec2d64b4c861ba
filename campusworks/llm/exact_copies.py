"""Sort-based exact deduplication that compares full texts instead of relying on hash equality.

Texts are range-partitioned by sampled splitters, each range is sorted on disk, and every text is compared in
full with its neighbour. A heavily duplicated text is spread over as many ranges as it needs, and the few
runs at range boundaries are merged afterwards. Only Spark's built-in functions are used.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from campusworks.llm.columns import deduplicate_by_key, lower_ascii, row_key
from campusworks.session import get_shuffle_partitions
from campusworks.sources.scratch import materialize

# Ranges are hash-partitioned across tasks, so the load is balanced only with several ranges per task.
_RANGES_PER_PARTITION = 8
_SAMPLES_PER_RANGE = 16
_MAX_RANGES = 1 << 16
# A sort position is a hex string made of the text prefix, the text hash and the row key hash.
_PREFIX_BYTES = 8
_CONTENT_DIGITS = 2 * _PREFIX_BYTES + 16


def group_exact_duplicates(
    docs: DataFrame,
    keep: str = "smallest",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Group texts that are identical after ASCII lowercasing, and select one row to keep per group.

    ``keep`` selects the ``"smallest"`` or the ``"largest"`` id. Returns one row per input row, with
    its id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the normalised text).

    Null texts are treated as empty, and texts are never truncated. A null id is kept only if its group has
    no non-null id. Fully duplicated rows all count towards ``group_size``, and exactly one row per group is kept.
    Empty input gives empty output, and other columns are ignored.
    """
    groups = _find_duplicate_groups(docs, keep, id_col, text_col)
    return groups.select(
        F.col("key.id").alias(id_col), "keep_id", "group_size", "kept", "text_sha256"
    )


def drop_exact_duplicates(
    docs: DataFrame,
    keep: str = "smallest",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows that ``group_exact_duplicates`` keeps, with all their columns."""
    return deduplicate_by_key(
        docs,
        row_key(id_col, text_col),
        _find_duplicate_groups(docs, keep, id_col, text_col).filter("kept"),
    )


def _find_duplicate_groups(
    docs: DataFrame, keep: str, id_col: str, text_col: str
) -> DataFrame:
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be 'smallest' or 'largest', not {keep!r}")
    id_order = (
        F.asc_nulls_last("key.id")
        if keep == "smallest"
        else F.desc_nulls_last("key.id")
    )
    texts = docs.select(
        row_key(id_col, text_col).alias("key"),
        F.coalesce(text_col, F.lit("")).alias("text"),
    )
    runs = materialize(
        _find_duplicate_runs(
            _assign_ranges(_with_sort_position(texts), _sample_splitters(texts)),
            id_order,
        )
    )

    # Each range has only a run or two at its boundaries, so this row count is bounded by the number of ranges.
    content_window = Window.partitionBy("border_content").orderBy(
        id_order, "key.hash", "range"
    )
    unbounded_window = content_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    boundary_runs = runs.filter(F.col("border_content").isNotNull()).select(
        "range",
        "run",
        F.first("key.id").over(unbounded_window).alias("best_id"),
        F.sum("run_size").over(unbounded_window).alias("total_size"),
        (F.row_number().over(content_window) == 1).alias("is_best"),
    )
    return runs.join(F.broadcast(boundary_runs), ["range", "run"], "left").select(
        "key",
        F.coalesce("best_id", "leader_id").alias("keep_id"),
        F.coalesce("total_size", "run_size").alias("group_size"),
        (F.col("leads") & F.coalesce("is_best", F.lit(True))).alias("kept"),
        "text_sha256",
    )


def _with_sort_position(texts: DataFrame) -> DataFrame:
    """Return each row's ``key``, normalised ``content`` and sort ``position``.

    The hashes let splitters fall between texts with a long common prefix, and between duplicates of one text.
    """
    normalised = texts.select(
        "key", lower_ascii(F.col("text")).cast("binary").alias("content")
    )
    prefix = F.rpad(
        F.hex(F.substring("content", 1, _PREFIX_BYTES)), 2 * _PREFIX_BYTES, "0"
    )
    hashes = [
        F.lpad(F.hex(F.xxhash64(column)), 16, "0") for column in ("content", "key")
    ]
    return normalised.withColumn("position", F.concat(prefix, *hashes))


def _sample_splitters(texts: DataFrame) -> list[str]:
    """Sample splitters that give ranges of roughly equal size. They affect only load balancing, not the result."""
    n_ranges = min(
        _RANGES_PER_PARTITION * get_shuffle_partitions(texts.sparkSession), _MAX_RANGES
    )
    fraction = min(1.0, n_ranges * _SAMPLES_PER_RANGE / max(texts.count(), 1))
    sample = (
        _with_sort_position(texts.sample(fraction, seed=0))
        .select("position")
        .toArrow()["position"]
        .to_pylist()
    )
    return sorted(set(sorted(sample)[:: max(len(sample) // n_ranges, 1)]))


def _assign_ranges(df: DataFrame, splitter_positions: list[str]) -> DataFrame:
    """Assign each row a ``range`` by binary search, and set ``at_border`` if other ranges may hold duplicates."""
    splitters = F.split(F.lit(",".join(splitter_positions)), ",")
    position = F.col("position")

    def advance_search(index: Column, step: Column) -> Column:
        return F.when(
            F.get(splitters, index + step - 1) <= position, index + step
        ).otherwise(index)

    steps = [
        1 << bit
        for bit in reversed(range(max(len(splitter_positions), 1).bit_length()))
    ]
    with_range = df.withColumn(
        "range", F.aggregate(F.lit(steps), F.lit(0), advance_search)
    )
    content_key = F.substring(position, 1, _CONTENT_DIGITS)
    at_lower_bound, at_upper_bound = (
        F.get(splitters, F.col("range") + offset).startswith(content_key)
        for offset in (-1, 0)
    )
    return with_range.select(
        "range",
        "key",
        "content",
        F.coalesce(at_lower_bound | at_upper_bound, F.lit(False)).alias("at_border"),
    )


def _find_duplicate_runs(df: DataFrame, id_order: Column) -> DataFrame:
    """Sort each range and find its runs of equal texts. Only the first row of a boundary run retains its text."""
    content_window = Window.partitionBy("range").orderBy(
        "content", id_order, "key.hash"
    )
    with_run_starts = df.withColumns(
        {
            "number": F.row_number().over(content_window),
            "leads": ~F.col("content").eqNullSafe(
                F.lag("content").over(content_window)
            ),
        }
    ).select(
        "range",
        "number",
        "leads",
        "key",
        F.sha2("content", 256).alias("text_sha256"),
        F.when(F.col("leads") & F.col("at_border"), F.col("content")).alias(
            "border_content"
        ),
    )
    cumulative_window = (
        Window.partitionBy("range")
        .orderBy("number")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    with_run_ids = with_run_starts.withColumn(
        "run", F.count_if("leads").over(cumulative_window)
    )
    run_window = Window.partitionBy("range", "run")
    run_size = F.count("*").over(run_window)
    leader_id = F.min_by("key.id", "number").over(run_window)
    return with_run_ids.withColumns({"run_size": run_size, "leader_id": leader_id})
