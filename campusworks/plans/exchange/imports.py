"""Import uploaded student and course spreadsheets.

Uploads are read from the raw ``upload_rows`` table, a directory of CSV, JSON or Parquet files with the
same columns, or the output of ``load_sheets``. Cells are raw strings, and a malformed cell never fails
a job. Imports are idempotent: each imported row is tracked by its ids and a hash of its values. A retry
adds nothing and counts its rows as skipped, while new or corrected rows load under any upload id.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusworks.functions.criteria import all_of
from campusworks.functions.dates import TimestampLike, timestamp_literal, parse_iso_date
from campusworks.functions.labels import first_matching_label
from campusworks.functions.numbers import parse_decimal, parse_integer
from campusworks.functions.text import trim_to_null
from campusworks.operators.changelog import INSERT, UPDATE
from campusworks.operators.constraints import get_column_violation
from campusworks.operators.joins import lookup_join, union_all
from campusworks.operators.mutations import (
    conform_to_schema,
    build_upsert_rows,
    with_sequential_ids,
)
from campusworks.operators.ordering import first_per_group
from campusworks.plans.audit.stored import REGISTRAR, append_maintenance_audit
from campusworks.plans.bookkeeping import get_used_ids
from campusworks.plans.term import TERM_CLOSE
from campusworks.sources.formats import read_files
from campusworks.sources.schemas import ID, MONEY, SCHEMAS, TEXT, build_struct
from campusworks.sources.scratch import materialize
from campusworks.sources.store import PendingVersion, Store, publish_tables
from campusworks.sources.tables import read_table, read_tables_for_update

# Required header columns for each sheet kind.
STUDENT_SHEET_COLUMNS = (
    "first_name",
    "last_name",
    "street_address",
    "birthday",
    "balance",
)
COURSE_SHEET_COLUMNS = ("course_name", "price", "seats")

_ROW_ID_COLUMNS = ["row_id", "upload_id", "fingerprint"]


def read_uploads(
    spark: SparkSession, data_dir: str, uploads_dir: str | None, uploads_format: str
) -> DataFrame:
    """Read the uploaded rows from ``uploads_dir`` if given, otherwise from ``data_dir``."""
    if uploads_dir is None:
        return read_table(spark, data_dir, "upload_rows")
    if "upload_rows" in (store := Store(spark, uploads_dir)):
        return store.read("upload_rows")
    return read_files(
        spark, [uploads_dir], SCHEMAS["upload_rows"], uploads_format, foreign=True
    )


def _has_missing_columns(required: Sequence[str]) -> Column:
    header = F.split(F.coalesce("header_line", F.lit("")), ",")
    return F.size(F.array_except(F.lit(list(required)), header)) > 0


def _is_valid_text(text: Column) -> Column:
    return get_column_violation(text, TEXT).isNull()


def _with_verdict(
    df: DataFrame, parsed_columns: dict[str, Column], rejection_rules: dict[str, Column]
) -> DataFrame:
    parsed_struct = F.struct(
        *[value.alias(name) for name, value in parsed_columns.items()]
    )
    validated_df = df.withColumn(
        "verdict", first_matching_label(rejection_rules, otherwise="ok")
    )
    return validated_df.withColumn(
        "typed", F.when(F.col("verdict") == "ok", parsed_struct)
    )


def validate_student_rows(uploads: DataFrame) -> DataFrame:
    """Return the student rows with a validation ``verdict`` and, for valid rows, parsed values in ``typed``."""
    cells = {name: trim_to_null(F.col(name)) for name in STUDENT_SHEET_COLUMNS}
    parsed_columns = cells | {
        "birthday": parse_iso_date(cells["birthday"]),
        "balance": parse_decimal(cells["balance"], MONEY),
    }
    rejection_rules = {
        "missing_columns": _has_missing_columns(STUDENT_SHEET_COLUMNS),
        "bad_text": ~all_of(
            *[
                _is_valid_text(cells[name])
                for name in ("first_name", "last_name", "street_address")
            ]
        ),
        "bad_birthday": cells["birthday"].isNotNull()
        & parsed_columns["birthday"].isNull(),
        "bad_balance": parsed_columns["balance"].isNull(),
    }
    rows = uploads.filter(F.col("sheet_kind") == "students")
    return _with_verdict(
        rows.select("row_id", "upload_id", "header_line", "student_id", *cells),
        parsed_columns,
        rejection_rules,
    )


def validate_course_rows(uploads: DataFrame) -> DataFrame:
    """Return the course rows with a validation ``verdict`` and, for valid rows, parsed values in ``typed``."""
    cells = {name: trim_to_null(F.col(name)) for name in COURSE_SHEET_COLUMNS}
    parsed_columns = cells | {
        "price": parse_decimal(cells["price"], MONEY),
        "seats": parse_integer(cells["seats"]),
    }
    rejection_rules = {
        "missing_columns": _has_missing_columns(COURSE_SHEET_COLUMNS),
        "bad_text": ~_is_valid_text(cells["course_name"]),
        "bad_price": cells["price"].isNotNull() & parsed_columns["price"].isNull(),
        "bad_seats": cells["seats"].isNotNull() & parsed_columns["seats"].isNull(),
    }
    rows = uploads.filter(F.col("sheet_kind") == "courses")
    return _with_verdict(
        rows.select("row_id", "upload_id", "header_line", *cells),
        parsed_columns,
        rejection_rules,
    )


def _get_rejected_rows(validated_df: DataFrame) -> DataFrame:
    return (
        validated_df.filter(F.col("verdict") != "ok")
        .drop("typed")
        .withColumnRenamed("verdict", "reason")
    )


def _flag_already_imported(
    pending: PendingVersion,
    validated_df: DataFrame,
    history_table: str,
    *extra_columns: str,
) -> DataFrame:
    """Add a ``fingerprint`` hash and a ``known`` flag marking rows already recorded in ``history_table``."""
    hashed_df = validated_df.withColumn(
        "fingerprint", F.xxhash64(F.to_json(F.struct("typed", *extra_columns)))
    )
    if history_table not in pending:
        return hashed_df.withColumn("known", F.lit(False))
    return lookup_join(
        hashed_df,
        pending.read(history_table).select(_ROW_ID_COLUMNS).distinct(),
        _ROW_ID_COLUMNS,
        "known",
    )


def _count_by_condition(df: DataFrame, **conditions: Column) -> DataFrame:
    return df.agg(
        *(F.count_if(condition).alias(name) for name, condition in conditions.items())
    )


def validate_student_uploads(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    uploads_dir: str | None = None,
    uploads_format: str = "parquet",
) -> DataFrame:
    """Dry-run the student import, returning each row's parsed values or rejection reason.

    Rejected rows are published with their raw values so the uploader can correct them.
    """
    validated_df = validate_student_rows(
        read_uploads(spark, data_dir, uploads_dir, uploads_format)
    )
    publish_tables(
        spark, output_dir, {"rejected_student_rows": _get_rejected_rows(validated_df)}
    )
    return validated_df.select(
        "row_id", "upload_id", "verdict", "typed.birthday", "typed.balance"
    )


def import_students(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    uploads_dir: str | None = None,
    uploads_format: str = "parquet",
    run_time: TimestampLike = TERM_CLOSE,
    actor: str = REGISTRAR,
    reuse_ids: bool = True,
) -> DataFrame:
    """Upsert student sheets into the stored students table and return it with each student's outcome.

    Invalid rows are quarantined with a reason. Valid rows are deduplicated by student id, keeping the last
    uploaded; those without an id are inserted with sequential ids. The table, its audit rows, the rejected
    rows and this run's counts are published atomically. The stored table is initialized from ``data_dir``.
    If ``reuse_ids`` is false, new ids continue from the highest id ever stored rather than the current maximum.
    """
    validated_df = validate_student_rows(
        read_uploads(spark, data_dir, uploads_dir, uploads_format)
    )
    is_valid = F.col("verdict") == "ok"
    has_id = F.col("student_id").isNotNull()
    is_imported = F.col("known")

    store = Store(spark, output_dir)
    with store.release() as pending:
        [students] = read_tables_for_update(pending, data_dir, "students")
        pending.replace("rejected_student_rows", _get_rejected_rows(validated_df))
        validated_df = _flag_already_imported(
            pending, validated_df, "imported_student_rows", "student_id"
        )
        counts = _count_by_condition(
            validated_df,
            loaded=is_valid & ~is_imported,
            rejected=~is_valid,
            skipped=is_imported,
        )
        pending.replace("student_import_counts", counts)
        loadable_df = materialize(
            validated_df.filter(is_valid & ~is_imported).select(
                *_ROW_ID_COLUMNS, "student_id", "typed.*"
            )
        )
        pending.append("imported_student_rows", loadable_df.select(_ROW_ID_COLUMNS))
        used_ids = get_used_ids(pending, "students", reuse_ids).union(
            loadable_df.select("student_id")
        )
        latest_per_id = first_per_group(
            loadable_df.filter(has_id), ["student_id"], [F.desc("row_id")]
        )
        new_students = with_sequential_ids(
            loadable_df.filter(~has_id), "student_id", ["row_id"], used_ids
        )
        incoming_df = latest_per_id.unionByName(new_students).drop(*_ROW_ID_COLUMNS)
        upserts = materialize(
            build_upsert_rows(
                students,
                incoming_df,
                "student_id",
                {"modified_at": timestamp_literal(run_time)},
            )
        )
        pending.merge("students", upserts.drop("outcome"), ["student_id"])
        op = F.when(F.col("outcome") == "inserted", INSERT).otherwise(UPDATE)
        append_maintenance_audit(
            pending,
            "import_students",
            {"student": upserts.withColumn("op", op)},
            run_time,
            actor,
        )

    result = store.read("students").join(
        upserts.select("student_id", "outcome"), "student_id", "left"
    )
    return result.select(
        "student_id", *STUDENT_SHEET_COLUMNS, "modified_at", "outcome"
    ).fillna({"outcome": "kept"})


def import_courses(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    uploads_dir: str | None = None,
    uploads_format: str = "parquet",
    run_time: TimestampLike = TERM_CLOSE,
    actor: str = REGISTRAR,
    reuse_ids: bool = True,
) -> DataFrame:
    """Append course sheets to the stored courses table, loading each file atomically.

    Returns each uploaded row's outcome: ``loaded``, ``bad``, or ``rolled_back`` for a valid row in a file with an
    invalid one. New courses get sequential ids, as in ``import_students``, no teacher, and an audit row. The stored
    table is initialized from ``data_dir``.

    A failed file can be resubmitted under the same upload id, with its rows corrected in place or as new rows. An
    upload's rows first seen in the same run form one batch (``delivery``) and are loaded or rejected together.
    """
    validated_df = validate_course_rows(
        read_uploads(spark, data_dir, uploads_dir, uploads_format)
    )
    store = Store(spark, output_dir)
    is_imported = F.col("known")
    join_keys = ["row_id", "upload_id"]
    with store.release() as pending:
        [courses] = read_tables_for_update(pending, data_dir, "courses")
        pending.replace("rejected_course_rows", _get_rejected_rows(validated_df))
        pending.replace(
            "failed_uploads",
            _get_rejected_rows(validated_df)
            .groupBy("upload_id")
            .agg(F.count("*").alias("bad_rows")),
        )
        pending.create(
            "failed_course_deliveries",
            build_struct(row_id=ID, upload_id=ID, delivery=ID),
        )
        prior_failures = pending.read("failed_course_deliveries")
        rows = _flag_already_imported(pending, validated_df, "loaded_course_rows").join(
            prior_failures, join_keys, "left"
        )
        rows = materialize(rows.fillna({"delivery": pending.manifest.version}))
        failed_batches = (
            _get_rejected_rows(rows).select("upload_id", "delivery", "known").distinct()
        )
        rows = lookup_join(
            rows, materialize(failed_batches), failed_batches.columns, "failed"
        )
        is_loadable = ~is_imported & ~F.col("failed")
        failures = rows.filter("failed").select(prior_failures.columns).distinct()
        pending.append(
            "failed_course_deliveries",
            failures.join(prior_failures, join_keys, "left_anti"),
        )
        pending.replace(
            "course_import_counts",
            _count_by_condition(
                rows, loaded=is_loadable, rejected=F.col("failed"), skipped=is_imported
            ),
        )

        loadable_df = rows.filter(is_loadable).select(*_ROW_ID_COLUMNS, "typed.*")
        new_courses = with_sequential_ids(
            loadable_df,
            "course_id",
            ["row_id"],
            get_used_ids(pending, "courses", reuse_ids),
        )
        pending.append("courses", conform_to_schema(new_courses, courses.schema))
        pending.append("loaded_course_rows", new_courses)
        changes = {"course": new_courses.withColumn("op", F.lit(INSERT))}
        append_maintenance_audit(pending, "import_courses", changes, run_time, actor)

    outcome = F.when(F.col("verdict") == "ok", "rolled_back").otherwise("bad")
    failed_rows = rows.filter("failed").select(
        "row_id", "upload_id", outcome.alias("outcome")
    )
    outcomes = union_all(
        [
            store.read("loaded_course_rows").withColumn("outcome", F.lit("loaded")),
            failed_rows,
        ]
    )
    return outcomes.select(
        "row_id", "upload_id", "outcome", "course_id", *COURSE_SHEET_COLUMNS
    )
