"""Initial bulk load of the school tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusworks.functions.dates import TimestampLike, timestamp_literal
from campusworks.operators.constraints import get_first_violation
from campusworks.operators.joins import lookup_join, union_all
from campusworks.operators.mutations import conform_to_schema
from campusworks.plans.term import TERM_CLOSE
from campusworks.sources.formats import read_files
from campusworks.sources.schemas import SCHEMAS, SCHOOL_TABLES, get_id_column
from campusworks.sources.scratch import materialize
from campusworks.sources.store import Store
from campusworks.sources.tables import get_table_path

# Defaults for columns that are missing entirely from the source files.
COLUMN_DEFAULTS = {"balance": 0, "seats": 50}
REQUIRED_COLUMNS = {
    "teachers": ("teacher_id", "teacher_name"),
    "students": ("student_id", "first_name", "last_name", "street_address", "balance"),
    "courses": ("course_id", "course_name"),
    "enrollments": ("enrollment_id", "student_id", "course_id"),
    "evaluations": ("evaluation_id",),
}
PARENT_TABLES = {
    "courses": ("teachers",),
    "enrollments": ("students", "courses"),
    "evaluations": ("enrollments",),
}


def load_school_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_time: TimestampLike = TERM_CLOSE,
) -> DataFrame:
    """Load the five school tables in dependency order and return each table's row counts and next available id.

    A row is rejected if a required value is missing or too long, or if it references a parent that was
    not loaded, so rejections cascade. Rejected rows are written to ``rejected_<table>`` with a reason. All
    tables are published atomically, and a rerun overwrites them.
    """
    defaults = {name: F.lit(value) for name, value in COLUMN_DEFAULTS.items()} | {
        "modified_at": timestamp_literal(run_time)
    }
    store = Store(spark, output_dir)
    with store.release() as pending:
        loaded_tables: dict[str, DataFrame] = {}
        for table in SCHOOL_TABLES:
            validated_df = _with_rejection_reason(
                table,
                _read_source_table(spark, data_dir, table, defaults),
                loaded_tables,
            )
            loaded_tables[table] = validated_df.filter(F.col("reason").isNull()).drop(
                "reason"
            )
            pending.replace(table, loaded_tables[table])
            pending.replace(
                f"rejected_{table}", validated_df.filter(F.col("reason").isNotNull())
            )
    return union_all(_build_load_report(store, table) for table in SCHOOL_TABLES)


def _read_source_table(
    spark: SparkSession, data_dir: str, table: str, defaults: dict[str, Column]
) -> DataFrame:
    path = get_table_path(data_dir, table)
    schema = SCHEMAS[table]
    missing_columns = set(schema.names) - set(spark.read.parquet(path).columns)
    return conform_to_schema(
        read_files(spark, [path], schema).drop(*missing_columns), schema, defaults
    )


def _with_rejection_reason(
    table: str, df: DataFrame, loaded_tables: dict[str, DataFrame]
) -> DataFrame:
    """Add a ``reason`` column with each row's first required-column or foreign key violation, if any."""
    flagged_df = df
    reasons = [
        get_first_violation(
            {name: df.schema[name].dataType for name in REQUIRED_COLUMNS[table]}
        )
    ]
    for parent in PARENT_TABLES.get(table, ()):
        foreign_key = get_id_column(parent)
        # Anti-join only the distinct keys to the parent, so the full table joins just the few orphan keys.
        orphan_keys = materialize(
            df.select(foreign_key)
            .dropna()
            .distinct()
            .join(loaded_tables[parent], foreign_key, "left_anti")
        )
        flagged_df = lookup_join(
            flagged_df, orphan_keys, foreign_key, f"not_in_{parent}"
        )
        reasons.append(F.when(F.col(f"not_in_{parent}"), f"{foreign_key}: unknown"))
    return flagged_df.select(*df.columns, F.coalesce(*reasons).alias("reason"))


def _build_load_report(store: Store, table: str) -> DataFrame:
    ids = store.read(table).select(F.col(get_id_column(table)).alias("id"))
    reasons = store.read(f"rejected_{table}").select("reason")
    return union_all([ids, reasons]).agg(
        F.lit(table).alias("table_name"),
        F.count("id").alias("loaded"),
        F.count("reason").alias("rejected"),
        (F.coalesce(F.max("id"), F.lit(0)) + 1).alias("next_id"),
    )
