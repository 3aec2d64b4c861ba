"""Parsing of CSV files whose headers differ and are not known in advance.

Spark's CSV reader requires one schema for all files, drops empty rows, and reads a file with multiline
cells in a single task. This module reads files as text lines, which can be split across tasks. A line
starts a new row if the number of preceding quotes is even, which is computed with a running sum.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusworks.operators.ordering import SkewAwareGrouping, PrefixScan
from campusworks.session import setting
from campusworks.sources.scratch import materialize

_LINE_POSITION_COLUMNS = ["block", "line_no"]
_CSV_CELL_PATTERN = r',("(?:[^"]++|"")*+"|[^,"]*+)'
_LISTING_TASKS_PER_CORE = 2
# Opening a CSV file takes about as long as reading this many bytes of it.
_FILE_OPEN_COST_BYTES = 128 * 1024


@contextmanager
def many_small_files(spark: SparkSession) -> Iterator[None]:
    """Temporarily tune Spark for small files, so that each task lists many folders and reads many files.

    By default, Spark starts a task for each subfolder and for every 32 files. For CSV files of a few kilobytes, each
    in its own upload folder, the task startup overhead far exceeds the actual work.
    """
    listing_tasks = _LISTING_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    with (
        setting(
            spark,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism",
            str(listing_tasks),
        ),
        setting(spark, "spark.sql.files.openCostInBytes", str(_FILE_OPEN_COST_BYTES)),
    ):
        yield


def list_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the ``path``, ``modified`` time and ``size`` of each non-empty file in a folder."""
    files = spark.read.format("binaryFile").load(folder, recursiveFileLookup=True)
    return files.select("_metadata.file_path", "modificationTime", "length").toDF(
        "path", "modified", "size"
    )


def read_csv_lines(folder: str, files: DataFrame) -> DataFrame:
    """Read the lines of the listed UTF-8 files, without any BOM. Files older than the oldest listed are not opened."""
    min_modified = F.timestamp_micros(
        F.lit(files.agg(F.min(F.unix_micros("modified"))).first()[0]).cast("long")
    )
    lines = files.sparkSession.read.text(folder, lineSep="\n", recursiveFileLookup=True)
    line_columns = [
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
        "value",
    ]
    lines = lines.filter(
        F.col("_metadata.file_modification_time") >= min_modified
    ).select(line_columns)
    return materialize(
        lines.toDF("path", *_LINE_POSITION_COLUMNS, "line").join(
            files, "path", "left_semi"
        )
    )


def parse_csv_rows(lines: DataFrame) -> DataFrame:
    """Parse the output of :func:`read_csv_lines` into rows of ``path``, ``row_no`` (0 for the header) and ``cells``.

    Lines may end in LF or CRLF, and quoted content is preserved verbatim. ``cells`` is null for a row
    with a stray or unclosed quote.
    """

    def assign_row_numbers(df: DataFrame, scan: PrefixScan) -> DataFrame:
        df = scan(
            df,
            _LINE_POSITION_COLUMNS,
            sums={"quotes": F.regexp_count("line", F.lit('"'))},
        )
        is_row_start = (F.col("quotes") % 2 == 0).cast("long")
        df = scan(df, _LINE_POSITION_COLUMNS, sums={"begun": is_row_start})
        return df.withColumn("row_no", F.col("begun") + is_row_start - 1)

    sorted_lines = F.sort_array(
        F.collect_list(F.struct(*_LINE_POSITION_COLUMNS, "line"))
    )["line"]
    lines_by_row = (
        SkewAwareGrouping(lines, ["path"])
        .apply(lines, assign_row_numbers)
        .groupBy("path", "row_no")
    )
    text = F.concat(
        F.lit(","), F.regexp_replace(F.array_join(sorted_lines, "\n"), r"\r\z", "")
    )
    return lines_by_row.agg(text.alias("text")).select(
        "path", "row_no", _parse_cells(F.col("text")).alias("cells")
    )


def _parse_cells(text: Column) -> Column:
    def unquote(cell: Column) -> Column:
        unescaped = F.replace(
            cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(cell.startswith('"'), unescaped).otherwise(cell)

    is_well_formed = text.rlike(rf"\A(?:{_CSV_CELL_PATTERN})*+\z")
    return F.when(
        is_well_formed,
        F.transform(F.regexp_extract_all(text, F.lit(_CSV_CELL_PATTERN)), unquote),
    )
