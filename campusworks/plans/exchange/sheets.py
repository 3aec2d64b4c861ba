"""Ingest directories of CSV sheets as upload rows for the student and course imports."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusworks.functions.text import trim_to_null
from campusworks.operators.mutations import conform_to_schema, with_sequential_ids
from campusworks.plans.exchange.imports import (
    COURSE_SHEET_COLUMNS,
    STUDENT_SHEET_COLUMNS,
)
from campusworks.sources.schemas import ID, TIMESTAMP, SCHEMAS, TEXT, build_struct
from campusworks.sources.scratch import materialize
from campusworks.sources.sheets import (
    list_csv_files,
    many_small_files,
    read_csv_lines,
    parse_csv_rows,
)
from campusworks.sources.store import PendingVersion, Store
from campusworks.sources.tables import list_available_tables, read_tables_for_update

SHEET_COLUMNS = ("student_id", *STUDENT_SHEET_COLUMNS, *COURSE_SHEET_COLUMNS)
SHEET_ROW_SCHEMA = build_struct(
    upload_id=ID,
    row_no=ID,
    sheet_kind=TEXT,
    header_line=TEXT,
    **dict.fromkeys(SHEET_COLUMNS, TEXT)
)

_SHEET_FILE_SCHEMA = build_struct(
    path=TEXT,
    modified=TIMESTAMP,
    size=ID,
    sheet_kind=TEXT,
    fingerprint=ID,
    upload_id=ID,
)
_REQUIRED_COLUMNS_BY_KIND = {
    "students": STUDENT_SHEET_COLUMNS,
    "courses": COURSE_SHEET_COLUMNS,
}
_UPLOAD_ID_PATTERN = r"/(?:upload_id=(?=-?\d+/)|(?=-?\d+\.csv$))(-?\d+)"


def load_sheets(
    spark: SparkSession,
    data_dir: str,
    *,
    folders: Mapping[str, str],
    output_dir: str | None = None
) -> DataFrame:
    """Incrementally load CSV files from ``folders``, one folder per sheet kind, and return all rows loaded so far.

    Columns are matched by exact header name, in any order; duplicate names use the first occurrence, and extra
    columns are ignored. Values are kept as raw strings, and empty cells become null. A file's ``upload_id`` is
    parsed from a name like ``17.csv`` or a directory like ``upload_id=17``, falling back to a hash if there is no
    such id or another file already uses it. A file overwritten with different content counts as a new upload.

    Publishes ``sheet_rows``; ``sheet_files``, with each file's id; ``faulty_sheets``, the files with missing
    required columns or malformed quoting; and ``upload_rows``, which the imports read when given the output
    directory as ``uploads_dir``. Rows with malformed quoting or a non-integer student id are written to
    ``rejected_sheet_rows`` instead of ``upload_rows``.
    """
    store = Store(spark, output_dir)
    with store.release() as pending:
        if store.lies_in(data_dir) and "upload_rows" in list_available_tables(
            spark, data_dir
        ):
            read_tables_for_update(pending, data_dir, "upload_rows")
        pending.create("upload_rows", SCHEMAS["upload_rows"])
        pending.create("sheet_rows", SHEET_ROW_SCHEMA)
        pending.create("sheet_files", _SHEET_FILE_SCHEMA)
        for kind, folder in folders.items():
            with many_small_files(spark):
                all_files = list_csv_files(spark, folder).withColumn(
                    "sheet_kind", F.lit(kind)
                )
                new_files = materialize(
                    all_files.join(
                        pending.read("sheet_files"), all_files.columns, "left_anti"
                    )
                )
                lines = read_csv_lines(folder, new_files)
            rows = materialize(parse_csv_rows(lines))
            _append_sheet_rows(
                kind, pending, _register_new_uploads(pending, new_files, rows)
            )
    return store.read("sheet_rows")


def _get_cell(column_name: str) -> Column:
    return F.nullif(
        F.get("cells", (F.array_position("header", column_name) - 1).cast("int")),
        F.lit(""),
    )


def _register_new_uploads(
    pending: PendingVersion, files: DataFrame, rows: DataFrame
) -> DataFrame:
    """Record the files in ``sheet_files`` and return the rows of those with new content, tagged with ``upload_id``."""
    registered_files = pending.read("sheet_files")
    dedup_keys = ["path", "sheet_kind", "fingerprint"]
    fingerprints = rows.groupBy("path").agg(
        F.bit_xor(F.xxhash64("row_no", F.to_json("cells"))).alias("fingerprint")
    )
    prior_uploads = registered_files.selectExpr(
        *dedup_keys, "upload_id AS earlier_id"
    ).distinct()
    files = files.join(fingerprints, "path").join(prior_uploads, dedup_keys, "left")
    files = files.withColumn(
        "number", F.regexp_extract("path", _UPLOAD_ID_PATTERN, 1).try_cast(ID)
    )
    id_candidates = files.dropna(subset="number").join(
        registered_files.select(F.col("upload_id").alias("number")),
        "number",
        "left_anti",
    )
    assigned_ids = id_candidates.groupBy(F.col("number").alias("granted")).agg(
        F.min("path").alias("path")
    )
    upload_id = F.coalesce("earlier_id", "granted", F.xxhash64(*dedup_keys))
    files = materialize(
        files.join(assigned_ids, "path", "left").withColumn("upload_id", upload_id)
    )
    pending.append("sheet_files", files.select(_SHEET_FILE_SCHEMA.names))
    return rows.join(
        files.filter(F.col("earlier_id").isNull()).select(
            "path", "sheet_kind", "upload_id"
        ),
        "path",
    )


def _append_sheet_rows(
    kind: str, pending: PendingVersion, parsed_df: DataFrame
) -> None:
    is_malformed = F.col("cells").isNull()
    header = F.coalesce(
        F.max(F.when(F.col("row_no") == 0, F.col("cells"))), F.array()
    ).alias("header")
    files = parsed_df.groupBy("path", "upload_id", "sheet_kind").agg(
        header, F.count_if(is_malformed).alias("broken_rows")
    )
    required_columns = F.lit(list(_REQUIRED_COLUMNS_BY_KIND.get(kind, ()))).cast(
        "array<string>"
    )
    files = materialize(
        files.withColumn("missing_columns", F.array_except(required_columns, "header"))
    )
    pending.append(
        "faulty_sheets",
        files.filter((F.size("missing_columns") > 0) | (F.col("broken_rows") > 0)),
    )

    rows = parsed_df.filter(F.col("row_no") > 0).join(
        files.select("path", "header"), "path"
    )
    rows = rows.withColumns(
        {
            "header_line": F.array_join("header", ","),
            **{name: _get_cell(name) for name in SHEET_COLUMNS},
        }
    )
    pending.append("sheet_rows", rows.select(SHEET_ROW_SCHEMA.names))

    raw_id = trim_to_null(F.col("student_id"))
    is_invalid = is_malformed | (raw_id.isNotNull() & raw_id.try_cast(ID).isNull())
    pending.append(
        "rejected_sheet_rows",
        rows.filter(is_invalid).select("path", *SHEET_ROW_SCHEMA.names),
    )
    valid_df = (
        rows.filter(~is_invalid)
        .withColumn("student_id", raw_id.try_cast(ID))
        .drop("cells", "header")
    )
    upload_rows = with_sequential_ids(
        valid_df, "row_id", ["upload_id", "path", "row_no"], pending.read("upload_rows")
    )
    pending.append(
        "upload_rows", conform_to_schema(upload_rows, SCHEMAS["upload_rows"])
    )
