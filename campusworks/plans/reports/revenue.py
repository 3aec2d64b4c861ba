"""Revenue reports over the sales warehouse. Amounts are summed as integer cents, never in floating point."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from campusworks.functions.numbers import from_hundredths, round_to_hundredths
from campusworks.sources.scratch import materialize
from campusworks.sources.tables import read_table, read_tables

PRODUCT_CATEGORIES = ("ECONOMY", "LARGE", "MEDIUM", "PROMO", "SMALL", "STANDARD")
# Decimal precision of per-sale revenue and of aggregated revenue.
SALE_PRECISION = 12
TOTAL_PRECISION = 22


def compute_line_revenue(order_lines: DataFrame) -> DataFrame:
    """Add ``sale_date`` and revenue in ``cents`` to order lines. Revenue is null if the price is invalid."""
    cents = round_to_hundredths(F.col("l_extendedprice"), SALE_PRECISION)
    return order_lines.withColumns(
        {"sale_date": F.col("l_shipdate").cast("date"), "cents": cents}
    )


def daily_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue by day and product category, excluding sales of unknown products."""
    order_lines, products = read_tables(spark, data_dir, "lineitem", "part")
    sales = compute_line_revenue(order_lines).join(
        products, F.col("l_partkey") == F.col("p_partkey")
    )
    revenue = from_hundredths(F.sum("cents"), TOTAL_PRECISION).alias("revenue")
    return sales.groupBy("sale_date", F.col("p_type").alias("category")).agg(revenue)


def collect_product_categories(products: DataFrame) -> list[str]:
    """Collect the sorted distinct categories, raising if their count exceeds ``spark.sql.pivotMaxValues``."""
    max_categories = int(products.sparkSession.conf.get("spark.sql.pivotMaxValues"))
    category_rows = (
        products.select("p_type").dropna().distinct().take(max_categories + 1)
    )
    if len(category_rows) > max_categories:
        raise ValueError(
            f"There are more than {max_categories} product categories; name the ones to show."
        )
    return sorted(row[0] for row in category_rows)


def revenue_pivot(
    spark: SparkSession,
    data_dir: str,
    *,
    categories: Sequence[str] | None = PRODUCT_CATEGORIES,
) -> DataFrame:
    """Pivot daily revenue by category, with lowercase column names. Cells without sales are null.

    If ``categories`` is None or empty, all distinct product categories are used.
    """
    categories = list(
        categories or collect_product_categories(read_table(spark, data_dir, "part"))
    )
    grouped_by_date = daily_category_revenue(spark, data_dir).groupBy("sale_date")
    return (
        grouped_by_date.pivot("category", categories)
        .max("revenue")
        .toDF("sale_date", *map(str.lower, categories))
    )


def cumulative_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sale with cumulative revenue up to and including its date. Null dates are accumulated last.

    The window runs over daily totals, so its size is bounded by the number of days and sales are never sorted.
    """
    sales = compute_line_revenue(read_table(spark, data_dir, "lineitem"))
    daily_totals = sales.groupBy(F.col("sale_date").alias("day")).agg(
        F.sum("cents").cast("decimal(20,0)").alias("day_cents")
    )
    running_total = from_hundredths(
        F.sum("day_cents").over(Window.orderBy(F.asc_nulls_last("day"))),
        TOTAL_PRECISION,
    )
    cumulative_by_day = materialize(
        daily_totals.select("day", running_total.alias("cumulative_revenue"))
    )
    revenue = from_hundredths(F.col("cents"), SALE_PRECISION).alias("revenue")
    enriched_sales = sales.join(
        cumulative_by_day, F.col("sale_date").eqNullSafe(F.col("day")), "left"
    )
    return enriched_sales.select(
        "l_orderkey", "l_linenumber", "sale_date", revenue, "cumulative_revenue"
    )
