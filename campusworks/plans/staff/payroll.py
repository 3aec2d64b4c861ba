"""Validation of employee records for the payroll table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusworks.functions.dates import TimestampLike, timestamp_literal
from campusworks.functions.labels import first_matching_label
from campusworks.operators.joins import union_all
from campusworks.plans.term import TERM_CLOSE
from campusworks.sources.store import publish_tables
from campusworks.sources.tables import read_table


def validate_and_stamp_payroll(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_time: TimestampLike = TERM_CLOSE
) -> DataFrame:
    """Validate the name and salary of each employee put, and add audit columns (time and user) to valid rows.

    Publishes ``payroll`` and ``rejected_payroll``, and returns their union.
    """
    rejection_rules = {
        "null_name": F.col("full_name").isNull(),
        "null_salary": F.col("salary").isNull(),
        "negative_salary": F.col("salary") < 0,
    }
    puts = read_table(spark, data_dir, "employee_writes").filter(
        F.col("write_kind") == "put"
    )
    validated_df = puts.withColumn(
        "verdict", first_matching_label(rejection_rules, otherwise="ok")
    )
    output_columns = ["write_id", "employee_id", "full_name", "salary", "verdict"]
    is_valid = F.col("verdict") == "ok"
    audit_columns = [
        timestamp_literal(run_time).alias("last_date"),
        F.col("actor").alias("last_user"),
    ]
    tables = {
        "payroll": validated_df.filter(is_valid)
        .select(*output_columns, *audit_columns)
        .distinct(),
        "rejected_payroll": validated_df.filter(~is_valid)
        .select(output_columns)
        .distinct(),
    }
    return union_all(map(publish_tables(spark, output_dir, tables).read, tables))
