"""Pagination of ordered results. Page numbers start at 1, and a page past the end is empty.

Both operators add ``row_no``, ``page_no``, ``total_rows``, ``page_count`` and ``has_next``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusworks.functions.numbers import integer_divide
from campusworks.operators.ordering import (
    Order,
    number_rows,
    number_rows_per_group,
    top_k,
)
from campusworks.sources.scratch import materialize

PAGE_SIZE = 30
# Top-k takes k rows from every partition, so use it only for pages that end within this many rows.
_MAX_TOP_K_ROWS = 1000


def paginate(
    df: DataFrame, order: Order, page: int | None = None, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Return one page of ``df`` by ``order``, or all pages if ``page`` is None.

    Early pages use a top-k and a count to avoid a full sort. Fetching a deep page or all pages needs one distributed sort.
    """
    _validate_page_args(page, page_size)
    if page is not None and page * page_size <= _MAX_TOP_K_ROWS:
        numbered = top_k(df, order, page * page_size).withColumn(
            "total_rows", df.agg(F.count("*")).scalar()
        )
    else:
        numbered = number_rows(df, order, total="total_rows")
    return _assign_pages(numbered, page, page_size)


def paginate_per_group(
    df: DataFrame,
    group_col: str,
    order: Order,
    page: int | None = None,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Paginate each group independently, dropping rows where ``group_col`` is null."""
    _validate_page_args(page, page_size)
    group_counts = materialize(
        df.groupBy(group_col).agg(F.count("*").alias("total_rows"))
    )
    return _assign_pages(
        number_rows_per_group(df, [group_col], order).join(group_counts, group_col),
        page,
        page_size,
    )


def _validate_page_args(page: int | None, page_size: int) -> None:
    if page_size < 1 or (page is not None and page < 1):
        raise ValueError("The page and its size must be at least 1.")


def _assign_pages(numbered: DataFrame, page: int | None, page_size: int) -> DataFrame:
    page_no, page_count = (
        integer_divide(F.col(name) + page_size - 1, page_size)
        for name in ("row_no", "total_rows")
    )
    pages = numbered.withColumns(
        {"page_no": page_no, "page_count": page_count, "has_next": page_no < page_count}
    )
    return pages if page is None else pages.filter(F.col("page_no") == page)
