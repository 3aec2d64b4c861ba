"""Ad hoc SQL queries over the school tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from campusworks.sources.exports import export_files
from campusworks.sources.tables import list_available_tables, read_tables


def register_views(spark: SparkSession, data_dir: str) -> None:
    """Register each table in ``data_dir`` as a temporary view of the same name."""
    table_names = list_available_tables(spark, data_dir)
    for name, df in zip(table_names, read_tables(spark, data_dir, *table_names)):
        df.createOrReplaceTempView(name)


def adhoc_sql_to_json(
    spark: SparkSession,
    data_dir: str,
    *,
    statement: str,
    parameters: Mapping[str, object] | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Run a query, export the result as JSON records that include every field, and read the export back.

    ``parameters`` are bound to ``:name`` markers as values, so they cannot inject SQL. The
    statement itself runs with the session's privileges and must come from a trusted source.
    """
    register_views(spark, data_dir)
    result = spark.sql(statement, args=dict(parameters or {}))
    return export_files(spark, output_dir, {"query_result": result}, "json")[
        "query_result"
    ]
