"""Tests for searches and reports with non-default parameters."""

from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest

from campusworks.plans.audit.trails import search_audit_trails
from campusworks.plans.enrollment.assignment import (
    assign_courses_round_robin,
    sample_course_rosters,
)
from campusworks.plans.enrollment.students import age_load_correlation
from campusworks.plans.logs.search import search_logs_page
from campusworks.plans.logs.traffic import activity_analysis
from campusworks.plans.records.catalog import course_catalog
from campusworks.plans.records.search import StudentSearch, search_students
from campusworks.plans.reports.grades import student_grade_bands
from campusworks.plans.reports.revenue import revenue_pivot
from campusworks.plans.reports.sales_summary import (
    apply_fact_changes,
    daily_sales_summary,
)
from campusworks.session import setting
from campusworks.sources.schemas import SALES_FACT, build_struct
from campusworks.sources.store import Store
from tests.support.compare import assert_rows, rows
from tests.support.data import at_minute, append_table_files, make_df

MINUTES_PER_DAY = 24 * 60


def test_catalog_filters_translates_and_paginates(spark, data_dir):
    course = {
        "teacher_id": 1,
        "price": 10,
        "seats": 0,
        "translations": '{"eng": "Drawing"}',
    }
    enrollments = [
        {"student_id": student_id, "course_id": 31, "grade": student_id}
        for student_id in (6, 7)
    ]
    append_table_files(
        data_dir,
        teachers=[{}],
        courses=[course] * 31 + [course | {"seats": 1}],
        enrollments=enrollments,
    )
    filters = {"course_name": "BUJ", "teacher_name": "t", "price": "10", "seats": 0}
    page_df = course_catalog(spark, data_dir, **filters, language="eng", page=2)
    assert_rows(page_df, [(31, "Dibujo", "Teo", 10, 0, "Drawing", 6.5, 2, 31)])


@pytest.mark.parametrize(
    "search, found",
    [
        (StudentSearch(), 2),
        (StudentSearch(modified_from="2020-01-01"), 2),
        (StudentSearch(modified_from="2020-01-01", open_ranges=True), 1),
    ],
)
def test_one_sided_range_applies_only_with_open_ranges(spark, data_dir, search, found):
    append_table_files(data_dir, students=[{}, {"modified_at": at_minute(0)}])
    assert search_students(spark, data_dir, search=search, page=1).count() == found


def test_single_audit_trail_can_be_searched_and_paginated(spark, data_dir):
    changes = [
        {"entity": entity, "op": "U", "teacher_id": 7}
        for entity in ["teacher"] * 31 + ["course"]
    ]
    append_table_files(data_dir, record_changes=changes)
    page_df = search_audit_trails(
        spark, data_dir, fragments={"teacher": {"teacher_id": "7"}}, page=2
    )
    assert_rows(
        page_df.select("change_id", "record_id", "page_no", "total_rows"),
        [(31, 7, 2, 31)],
    )


def test_unfiltered_log_search_paginates_all_rows(spark, data_dir):
    append_table_files(
        data_dir,
        web_requests=[{"event_time": at_minute(minute)} for minute in range(5)],
    )
    page_df = search_logs_page(spark, data_dir, page=2, size=3)
    assert_rows(
        page_df.select("row_no", "request_id", "total_rows", "page_count"),
        [(4, 2, 5, 2), (5, 1, 5, 2)],
    )


def test_activity_analysis_uses_thirty_day_lookback_and_zero_fills_gaps(
    spark, data_dir
):
    append_table_files(
        data_dir,
        web_requests=[
            {"event_time": at_minute(day * MINUTES_PER_DAY)} for day in (-1, 0, 2, 31)
        ],
    )
    daily_df = activity_analysis(spark, data_dir, last_day="2024-12-01").filter(
        "panel = 'days'"
    )
    assert_rows(
        daily_df.select("label", "requests"),
        [("2024-11-01", 1), ("2024-11-02", 0), ("2024-11-03", 1)],
    )


def test_grade_band_uses_unrounded_mean(spark, data_dir):
    evaluations = [
        {"enrollment_id": 1, "grade": grade} for grade in ("7", "7", "6.99")
    ] + [{"enrollment_id": 2, "grade": 7}]
    enrollments = [{"student_id": student_id, "course_id": 1} for student_id in (1, 2)]
    append_table_files(
        data_dir, students=[{}, {}], enrollments=enrollments, evaluations=evaluations
    )
    assert_rows(
        student_grade_bands(spark, data_dir, band="Aprobado"),
        [(1, "Ada Paz", 7, "Aprobado")],
    )
    with pytest.raises(ValueError, match="Unknown grade band"):
        student_grade_bands(spark, data_dir, band="Bien")


def test_revenue_pivot_infers_category_columns(spark, data_dir):
    products = [{"p_type": "TOY"}, {"p_type": "BOOK"}, {}]
    append_table_files(
        data_dir, part=products, lineitem=[{"l_partkey": 1, "l_extendedprice": 2.0}]
    )
    pivot_df = revenue_pivot(spark, data_dir, categories=None)
    assert pivot_df.columns == ["sale_date", "book", "toy"]
    assert_rows(pivot_df, [(None, None, 2)])


def test_sales_summary_applies_changes_and_ignores_retried_batch(spark, output_dir):
    def make_fact(time_key, amount_sold, units, cost):
        return time_key, Decimal(amount_sold), units, Decimal(cost)

    def apply_batch(batch_id, *changes):
        batch_df = make_df(
            spark, build_struct(before=SALES_FACT, after=SALES_FACT).toDDL(), changes
        )
        return apply_fact_changes(Store(spark, output_dir), batch_df, batch_id)

    small_sale = make_fact(1, "12.50", 2, 9)
    large_sale = make_fact(1, 30, 4, 21)
    other_day_sale = make_fact(2, 7, 1, 3)
    assert_rows(
        apply_batch(0, (None, small_sale), (None, large_sale), (None, other_day_sale)),
        [make_fact(1, "42.50", 6, 30), other_day_sale],
    )
    for _ in range(2):
        summary_df = apply_batch(
            1,
            (other_day_sale, None),
            (large_sale, make_fact(1, 30, 8, 21)),
            (small_sale, make_fact(2, "12.50", 2, 9)),
        )
        assert_rows(summary_df, [make_fact(1, "42.50", 10, 30), make_fact(2, 0, 0, 0)])
    assert Store(spark, output_dir).read("rejected_fact_changes").count() == 1


@pytest.mark.parametrize("draw", [assign_courses_round_robin, sample_course_rosters])
def test_sampling_depends_on_seed_not_input_order(spark, tmp_path, draw):
    def append_school_tables(dir_name, ids):
        tables = {
            f"{entity}s": [{f"{entity}_id": key} for key in ids]
            for entity in ("student", "teacher", "course")
        }
        return append_table_files(tmp_path / dir_name, **tables)

    ordered_dir = append_school_tables("in_order", range(60))
    append_school_tables("split", range(59, 29, -1))
    baseline = sorted(rows(draw(spark, ordered_dir)))
    assert (
        sorted(rows(draw(spark, append_school_tables("split", range(30))))) == baseline
    )
    assert sorted(rows(draw(spark, ordered_dir, seed=43))) != baseline


def test_roster_sampling_is_approximately_uniform(spark, data_dir):
    append_table_files(data_dir, students=[{}] * 200, courses=[{}] * 2000)
    sample_counts = Counter(
        student_id for _, _, student_id in rows(sample_course_rosters(spark, data_dir))
    )
    assert [sample_counts[student_id] for student_id in range(1, 201)] == pytest.approx(
        [500] * 200, rel=0.2
    )


@pytest.mark.parametrize(
    "user, requests", [("1", [1, 2]), ("01", [3]), ("anonimo", [4, 5])]
)
def test_log_search_by_user_returns_all_their_requests(spark, data_dir, user, requests):
    senders = [
        (1, "anonimo"),
        (None, "1"),
        (None, "01"),
        (None, None),
        (None, "anonimo"),
    ]
    append_table_files(
        data_dir,
        web_requests=[
            {"student_id": student_id, "header_user": header_user}
            for student_id, header_user in senders
        ],
    )
    assert_rows(
        search_logs_page(spark, data_dir, user=user).select("request_id"), zip(requests)
    )


def test_daily_sales_summary_handles_large_values(spark, data_dir):
    sale = {
        "l_shipdate": datetime(2024, 3, 9),
        "l_extendedprice": 2_500_000.005,
        "l_quantity": 3_000_000.9,
    }
    append_table_files(data_dir, lineitem=[sale])
    summary_df = daily_sales_summary(spark, data_dir, unit_cost=Decimal("0.50"))
    assert_rows(summary_df, [(20240309, Decimal("2500000.01"), 3_000_000, 1_500_000)])


@pytest.mark.usefixtures("many_partitions")
def test_correlation_is_null_for_constant_age_regardless_of_partitioning(
    spark, data_dir
):
    enrollments = [
        {"student_id": student_id, "course_id": course_id}
        for student_id in range(1, 3001)
        for course_id in range(student_id % 7)
    ]
    append_table_files(
        data_dir,
        students=[{"birthday": date(2009, 6, 1)}] * 3000,
        enrollments=enrollments,
    )
    for num_partitions in ("3", "5", "11"):
        with setting(spark, "spark.sql.shuffle.partitions", num_partitions):
            assert age_load_correlation(spark, data_dir).first()["correlation"] is None
