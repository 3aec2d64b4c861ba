"""Row counts for the school tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusworks.operators.joins import union_all
from campusworks.sources.schemas import SCHOOL_TABLES
from campusworks.sources.tables import read_tables


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each school table as a sanity check after a load."""
    return union_all(
        table.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, table in zip(
            SCHOOL_TABLES, read_tables(spark, data_dir, *SCHOOL_TABLES)
        )
    )
