"""Tests for the command-line interface."""

from decimal import Decimal

import pytest

from campusworks.cli import build_parser, main
from campusworks.plans.records.search import EnrollmentSearch, StudentSearch
from campusworks.sources.store import Store
from tests.support.compare import assert_rows
from tests.support.data import append_table_files


@pytest.mark.parametrize(
    "job, option, text, value",
    [
        ("course_catalog", "page", "2", 2),
        ("course_catalog", "course_name", "007", "007"),
        ("course_listing", "course_name", "null", None),
        ("enrollment_lifecycle", "grade", "7.10", Decimal("7.10")),
        ("revenue_pivot", "categories", '["A", "B"]', ["A", "B"]),
        (
            "adhoc_sql_to_json",
            "parameters",
            '{"min_price": 1.10}',
            {"min_price": Decimal("1.10")},
        ),
        (
            "search_students",
            "search",
            '{"last_name": "ez"}',
            StudentSearch(last_name="ez"),
        ),
        (
            "search_enrollments_page",
            "searches",
            '[{"name": "a", "page": 2}]',
            [EnrollmentSearch("a", page=2)],
        ),
    ],
)
def test_options_are_parsed_to_job_parameter_types(job, option, text, value):
    required_args = (
        ["--statement", "SELECT :min_price"] if job == "adhoc_sql_to_json" else []
    )
    args = build_parser().parse_args(
        [job, "data", *required_args, "--" + option.replace("_", "-"), text]
    )
    assert getattr(args, option) == value


def test_job_writes_to_result_dir(spark, data_dir, output_dir):
    append_table_files(
        data_dir, web_requests=[{"elapsed_us": 6000}, {"elapsed_us": 5000}]
    )
    main(["slow_users", data_dir, "--threshold-ms", "5", "--result-dir", output_dir])
    assert_rows(spark.read.parquet(output_dir), [("anonimo", 1)])


def test_streaming_job_applies_trigger_options_and_prints_result(
    spark, data_dir, output_dir, capsys
):
    for _ in range(2):
        append_table_files(data_dir, web_requests=[{}])
    main(
        [
            "stream_daily_requests",
            data_dir,
            "--output-dir",
            output_dir,
            "--files-per-batch",
            "1",
        ]
    )
    assert Store(spark, output_dir).manifest.batches == {"daily_requests": 1}
    assert "2024-11-01" in capsys.readouterr().out
