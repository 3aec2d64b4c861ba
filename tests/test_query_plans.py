"""Tests for the physical plan properties that keep jobs fast on large tables."""

import contextlib
import io
import re

import pytest

from campusworks.plans.maps.distances import register_places_near
from tests.support.options import run_job


def get_query_plan(df):
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def _stub_pagination(rows, *_):
    return rows.selectExpr("*", "1 AS page_no", "0 AS total_rows")


@pytest.mark.parametrize(
    "name, pushed",
    [
        (
            "search_students_open_ranges",
            ["GreaterThanOrEqual(birthday", "LessThanOrEqual(modified_at"],
        ),
        ("search_students_open_ranges", ["EqualTo(balance"]),
        (
            "search_activity",
            ["EqualTo(actor", "GreaterThanOrEqual(stamp", "LessThan(stamp"],
        ),
        ("search_logs_page", ["GreaterThanOrEqual(event_time", "LessThan(arrived_at"]),
        ("search_enrollments_page", ["EqualTo(grade"]),
        ("slow_users", ["GreaterThan(elapsed_us"]),
        ("search_audit_trails", ["In(entity"]),
        ("unlock_student_notes", ["EqualTo(service"]),
    ],
)
def test_predicates_are_pushed_down_to_file_scan(
    spark, sample_dir, monkeypatch, name, pushed
):
    monkeypatch.setattr(
        "campusworks.plans.audit.trails.paginate_per_group", _stub_pagination
    )
    monkeypatch.setattr("campusworks.plans.audit.trails.checkpoint", lambda rows: rows)
    filters = " ".join(
        re.findall(
            r"PushedFilters: .*", get_query_plan(run_job(name, spark, sample_dir))
        )
    )
    assert [predicate for predicate in pushed if predicate not in filters] == []


def test_log_report_prunes_unused_columns(spark, sample_dir):
    [read_schema] = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_query_plan(run_job("slow_users", spark, sample_dir)),
    )
    assert (
        read_schema
        == "student_id:bigint,header_user:string,url_path:string,elapsed_us:bigint"
    )


@pytest.mark.parametrize(
    "name", ["recent_user_logs", "recent_changes", "parse_request_parameters"]
)
def test_window_group_limit_is_applied_before_shuffle(spark, sample_dir, name):
    assert re.search(
        r"row_number\(\), \d+, Partial",
        get_query_plan(run_job(name, spark, sample_dir)),
    )


@pytest.mark.parametrize(
    "name",
    ["services_near_students", "teachers_sharing_students", "enrollment_indicators"],
)
def test_pair_and_aggregate_jobs_avoid_cross_joins_and_python_udfs(
    spark, sample_dir, name
):
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython",
        get_query_plan(run_job(name, spark, sample_dir)),
    )


def test_user_and_bounding_box_filters_are_pushed_down(spark, sample_dir):
    user_logs_df = run_job("recent_user_logs", spark, sample_dir, user="7")
    assert re.search(
        r"PushedFilters: .*EqualTo\(student_id,7\)", get_query_plan(user_logs_df)
    )
    register_places_near(spark, sample_dir)
    nearby_places_df = spark.sql("SELECT * FROM places_near(39.6, 0)")
    for axis in ("lat", "lon"):
        bounds_pattern = (
            rf"GreaterThanOrEqual\(geom.{axis}.*LessThanOrEqual\(geom.{axis}"
        )
        assert re.search(
            f"PushedFilters: .*{bounds_pattern}", get_query_plan(nearby_places_df)
        )
