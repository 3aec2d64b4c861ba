"""Job registry for the CLI and schedulers, indexed by subject and by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from campusworks.plans.audit import remote, trails
from campusworks.plans.enrollment import assignment, courses, students, teachers
from campusworks.plans.exchange import adhoc, bulk_load, exports, imports, sheets
from campusworks.plans.logs import request_log, traffic
from campusworks.plans.logs import search as log_search
from campusworks.plans.maintenance import (
    activity,
    cascades,
    checks,
    routine,
    staffing,
    statements,
    student_changes,
)
from campusworks.plans.maps import distances, locations, roads, routes
from campusworks.plans.payments import settlement
from campusworks.plans.records import catalog, notes, overview, search
from campusworks.plans.reports import dashboard, grades, revenue, sales_summary
from campusworks.plans.staff import documents, payroll
from campusworks.streaming import (
    accounts,
    checkins,
    employees,
    enrollments,
    profiles,
    records,
    requests,
    sales,
    sessions,
    warehouse,
)
from campusworks.streaming import activity as live_activity
from campusworks.streaming import grades as live_grades

Job = Callable[..., DataFrame]

JOBS_BY_SUBJECT: dict[str, tuple[Job, ...]] = {
    "Records": (
        catalog.course_catalog,
        catalog.course_listing,
        search.search_students,
        search.search_students_open_ranges,
        search.search_teachers,
        search.search_enrollments_page,
        notes.unlock_student_notes,
        notes.mask_teacher_notes,
        overview.table_row_counts,
    ),
    "Import and export": (
        bulk_load.load_school_tables,
        sheets.load_sheets,
        imports.validate_student_uploads,
        imports.import_students,
        imports.import_courses,
        exports.export_students_csv,
        exports.export_teacher_and_course_reports,
        adhoc.adhoc_sql_to_json,
    ),
    "Enrollment": (
        students.busiest_students,
        students.unenrolled_students,
        students.enrollments_by_address,
        students.age_load_correlation,
        students.students_repeating_teacher,
        students.classmate_pairs,
        courses.enrollment_indicators,
        courses.mean_age_by_course,
        courses.widest_age_range_course,
        courses.course_mean_grades,
        courses.course_size_extremes,
        courses.students_per_teacher_by_course,
        courses.multi_teacher_courses,
        teachers.idle_teachers,
        teachers.leading_teachers,
        teachers.teachers_sharing_students,
        assignment.assign_courses_round_robin,
        assignment.sample_course_rosters,
    ),
    "Reports": (
        grades.refresh_grade_summary,
        grades.honour_roll,
        grades.student_grade_bands,
        grades.grade_pivot,
        grades.grade_report,
        dashboard.statistics_dashboard,
        dashboard.grade_cube,
        dashboard.course_ranking_charts,
        revenue.daily_category_revenue,
        revenue.revenue_pivot,
        revenue.cumulative_revenue,
        sales_summary.daily_sales_summary,
        sales_summary.shop_sales_drift,
    ),
    "Request log": (
        request_log.parse_request_parameters,
        log_search.search_logs_page,
        log_search.recent_user_logs,
        log_search.user_timelines,
        traffic.activity_analysis,
        traffic.log_trend_report,
        traffic.slow_users,
        traffic.user_activity_estimates,
        live_activity.activity_in_periods,
    ),
    "Audit": (
        trails.search_audit_trails,
        trails.search_activity,
        trails.activity_trends,
        trails.student_histories,
        trails.recent_changes,
        trails.students_last_updated,
        remote.remote_student_audit,
    ),
    "Staff": (
        documents.search_employees,
        documents.employee_department_counts,
        payroll.validate_and_stamp_payroll,
    ),
    "Maintenance": (
        checks.check_change_columns,
        checks.check_change_keys,
        student_changes.apply_student_changes,
        staffing.apply_teacher_and_course_changes,
        statements.bulk_statement_audit,
        statements.enrollment_lifecycle,
        cascades.cascade_deletes,
        cascades.restrict_teacher_deletes,
        cascades.cascade_student_renumbering,
        routine.audit_record_maintenance,
        activity.track_record_activity,
    ),
    "Payments": (
        settlement.screen_enrollment_calls,
        settlement.settle_transfers,
        settlement.settle_enrollments,
        settlement.post_payments,
        settlement.post_payments_to_records,
    ),
    "Maps": (
        locations.update_locations,
        locations.export_map_layers,
        distances.nearby_places,
        distances.places_near_point,
        distances.services_near_students,
        distances.commute_distances,
        roads.load_way_geometry,
        roads.build_road_topology,
        roads.snap_students_to_network,
        routes.build_route_overlay,
        routes.plan_routes,
        routes.route_steps,
        routes.way_traffic,
    ),
    "Streams": (
        requests.ingest_request_logs,
        requests.ingest_logs_through_outages,
        profiles.enrich_requests_as_of,
        requests.route_auth_events,
        requests.stream_daily_requests,
        live_activity.stream_activity_summary,
        sessions.stream_session_states,
        employees.build_employee_index,
        checkins.ingest_checkin_points,
        enrollments.stream_enrollment_audit,
        live_grades.stream_grade_summary,
        accounts.stream_account_settlement,
        records.stream_school_records,
        sales.stream_shop_sales,
        warehouse.load_sales_warehouse,
    ),
}

JOBS: dict[str, Job] = {
    job.__name__: job for jobs in JOBS_BY_SUBJECT.values() for job in jobs
}


def get_required_options(job: Job) -> list[str]:
    """Return the names of a job's keyword-only parameters that have no default."""
    parameters = inspect.signature(job).parameters.values()
    return [
        param.name
        for param in parameters
        if param.kind is param.KEYWORD_ONLY and param.default is param.empty
    ]
