"""Pure-Python checks of the expected output of jobs that reference SQL does not cover."""

import hashlib
import itertools
import json
import math
import re
from collections import Counter, defaultdict
from collections.abc import Callable
from datetime import date, datetime, timezone
from operator import itemgetter
from urllib.parse import parse_qsl

import pytest
from pyspark.sql import DataFrame

from campusworks.plain_sql import get_sql_statements
from campusworks.plans.term import REPORTING_PERIODS
from tests.support import serial
from tests.support.brute_maps import (
    ReferenceRoadNetwork,
    best_paths,
    parse_geojson_coordinates,
    geodesic_distance,
    is_valid,
    find_pairs_within_radius,
    wkt_points,
)
from tests.support.compare import assert_matches_sql, assert_rows, rows, run_sql
from tests.support.data import load_rows_by_id, load, make_point
from tests.support.school import ReferenceSchool

Check = Callable[[DataFrame, str], None]
CHECKS: dict[str, Check] = {}


def check(function: Check) -> Check:
    """Register a function as the check for the job of the same name."""
    CHECKS[function.__name__] = function
    return function


def assert_expected(job_name: str, result: DataFrame, data_dir: str) -> None:
    """Validate a job's result against its registered check, its reference SQL, or both if it has both."""
    if job_name in CHECKS:
        CHECKS[job_name](result, data_dir)
    if job_name in get_sql_statements() or job_name not in CHECKS:
        assert_matches_sql(result, get_sql_statements()[job_name], data_dir)


def _approx_distance(metres: float) -> object:
    return pytest.approx(metres, rel=2e-3 if metres > 100_000 else 1e-6, abs=1e-3)


@check
def settle_transfers(result, data_dir):
    assert_rows(result, serial.ReferenceBank(data_dir, ["transfer"]).verdicts)


@check
def settle_enrollments(result, data_dir):
    assert_rows(result, serial.ReferenceBank(data_dir, ["enroll"]).verdicts)


@check
def stream_account_settlement(result, data_dir):
    assert_rows(
        result, serial.ReferenceBank(data_dir, ["transfer", "enroll"]).accounts()
    )


def _expected_imported_students(data_dir):
    return run_sql(get_sql_statements()["import_students"], data_dir).to_pylist()


@check
def post_payments_to_records(result, data_dir):
    bank = serial.ReferenceBank(
        data_dir,
        ["transfer", "enroll"],
        datetime(2024, 12, 1, tzinfo=timezone.utc),
        limit=10**8,
    )
    imported_rows = [
        row for row in _expected_imported_students(data_dir) if row["outcome"] != "kept"
    ]
    bank.balance |= {row["student_id"]: row["balance"] for row in imported_rows}
    bank.serve(bank.waiting)
    courses_per_student, students_per_course = (
        Counter(pair[index] for pair in bank.enrolled) for index in (0, 1)
    )
    students = [
        ("students", key, balance, None, courses_per_student[key])
        for key, balance in bank.balance.items()
    ]
    courses = [
        ("courses", key, None, course["seats"], students_per_course[key])
        for key, course in bank.courses.items()
    ]
    assert_rows(result, students + courses)


@check
def audit_record_maintenance(result, data_dir):
    expected, entry_counts = [], Counter()
    entries = serial.expected_maintenance_entries(
        data_dir, _expected_imported_students(data_dir)
    )
    for stage, entity, op, row in sorted(entries, key=lambda entry: -entry[0]):
        record_key = (entity, row[f"{entity}_id"])
        timestamp = datetime(2025, 1, 1, stage - 1, tzinfo=timezone.utc)
        entry_counts[record_key] += 1
        values = map(
            row.get, ("student_id", "course_id", "last_name", "balance", "grade")
        )
        expected.append(
            (
                stage,
                *record_key,
                op,
                timestamp,
                "registrar",
                *values,
                entry_counts[record_key],
            )
        )
    assert_rows(result, expected)


@check
def apply_teacher_and_course_changes(result, data_dir):
    assert_rows(result, serial.expected_staffing_verdicts(data_dir))


@check
def stream_school_records(result, data_dir):
    assert_rows(result, ReferenceSchool(data_dir).roll_call())


@check
def track_record_activity(result, data_dir):
    timestamps = [datetime(2025, 1, 1, hour, tzinfo=timezone.utc) for hour in range(4)]
    bank = serial.ReferenceBank(
        data_dir, ["transfer", "enroll"], before=serial.EVER, limit=10**8
    )
    update_times = defaultdict(list)
    max_course_id = max(bank.courses, default=None)
    bank.courses.pop(max_course_id, None)
    bank.enrolled = {pair for pair in bank.enrolled if pair[1] != max_course_id}
    for row in run_sql(get_sql_statements()["import_courses"], data_dir).to_pylist():
        if row["outcome"] == "loaded":
            bank.courses[row["course_id"]] = row | {"geom": None}
            update_times["course", row["course_id"]].append(timestamps[1])

    bank.serve(bank.waiting)
    calls = load_rows_by_id(data_dir, "service_calls")
    for call in (
        calls[call_id]
        for call_id, outcome, *_ in bank.verdicts
        if outcome == "accepted"
    ):
        target = (
            ("course", call["course_id"])
            if call["service"] == "enroll"
            else ("student", call["other_student_id"])
        )
        for record_key in {("student", call["student_id"]), target}:
            update_times[record_key].append(timestamps[2])

    records = {
        "student": load_rows_by_id(data_dir, "students"),
        "teacher": load_rows_by_id(data_dir, "teachers"),
        "course": bank.courses,
    }
    for call in sorted(
        load(data_dir, "service_calls", service="locate"),
        key=itemgetter("called_at", "call_id"),
    ):
        kind = "student" if call["subject_kind"] is None else call["subject_kind"]
        if (
            kind in records
            and call[f"{kind}_id"] in records[kind]
            and None not in (call["lon"], call["lat"])
        ):
            records[kind][call[f"{kind}_id"]]["geom"] = make_point(
                call["lon"], call["lat"]
            )
            update_times[kind, call[f"{kind}_id"]].append(timestamps[3])

    def build_expected_row(kind, key, row):
        balance = bank.balance[key] if kind == "student" else None
        record_updates = update_times[kind, key]
        coordinates = (row["geom"] or make_point(None, None)).values()
        return (
            f"{kind}s",
            key,
            balance,
            row.get("seats"),
            *coordinates,
            len(record_updates),
            max(record_updates, default=None),
        )

    assert_rows(
        result,
        [
            build_expected_row(kind, *record)
            for kind, table in records.items()
            for record in table.items()
        ],
    )


def _expected_logged_requests(data_dir):
    for request in load(data_dir, "web_requests"):
        if not request["url_path"].startswith("/static/"):
            user_candidates = (request["student_id"], request["header_user"], "anonimo")
            user = next(str(user) for user in user_candidates if user is not None)
            yield request["event_time"] or request["arrived_at"], request[
                "request_id"
            ], user, request["url_path"]


@check
def enrich_requests_as_of(result, data_dir):
    school = ReferenceSchool(data_dir, kinds=["student"], until=serial.EVER)
    expected = []
    for ts, request_id, user, _ in sorted(_expected_logged_requests(data_dir)):
        school.advance(ts)
        student = re.fullmatch(r"0|-?[1-9][0-9]*", user) and school.records[
            "student"
        ].get(int(user))
        if student:
            name = f"{student['first_name']} {student['last_name']}"
            enrichment = name, student["street_address"], student["balance"], None
        else:
            enrichment = (
                None,
                None,
                None,
                None if user == "anonimo" else "Usuario no encontrado",
            )
        expected.append((request_id, ts, user, *enrichment))
    assert_rows(result, expected)


@check
def stream_activity_summary(result, data_dir):
    periods = [tuple(map(date.fromisoformat, period)) for period in REPORTING_PERIODS]
    paths = defaultdict(list)
    for (ts, _, user, path), (start_date, end_date) in itertools.product(
        _expected_logged_requests(data_dir), periods
    ):
        if user != "anonimo" and start_date <= ts.date() <= end_date:
            paths[start_date, end_date, user].append(path)
    assert_rows(
        result.drop("distinct_paths"),
        [(*key, len(user_paths)) for key, user_paths in paths.items()],
    )
    for *key, _, estimate in rows(result):
        assert 1 <= estimate == pytest.approx(len(set(paths[tuple(key)])), rel=0.05)


@check
def apply_student_changes(result, data_dir):
    assert_rows(result, serial.expected_students(data_dir))


@check
def stream_enrollment_audit(result, data_dir):
    assert_rows(result, serial.expected_enrollments(data_dir)[1])


@check
def stream_grade_summary(result, data_dir):
    assert_rows(result, serial.expected_grade_summary(data_dir))


@check
def assign_courses_round_robin(result, data_dir):
    teachers = load_rows_by_id(data_dir, "teachers")
    course_ids = sorted(load_rows_by_id(data_dir, "courses"))
    expected_slots = [
        (course_id, index % len(teachers))
        for index, course_id in enumerate(course_ids)
        if teachers
    ]
    assignments = rows(result)
    assert sorted(row[:2] for row in assignments) == expected_slots
    assigned_teachers = [
        teacher_id for _, teacher_id in {row[1:] for row in assignments}
    ]
    assert (
        len(assigned_teachers)
        == len(set(assigned_teachers) & set(teachers))
        == min(len(course_ids), len(teachers))
    )


@check
def sample_course_rosters(result, data_dir):
    students = load_rows_by_id(data_dir, "students")
    sampled_rows = rows(result)
    seats = range(1, min(50, len(students)) + 1)
    assert sorted(row[:2] for row in sampled_rows) == sorted(
        itertools.product(load_rows_by_id(data_dir, "courses"), seats)
    )
    assert len(
        {
            (course_id, student_id)
            for course_id, _, student_id in sampled_rows
            if student_id in students
        }
    ) == len(sampled_rows)


@check
def unlock_student_notes(result, data_dir):
    students = load_rows_by_id(data_dir, "students")

    def get_expected_outcome(call):
        if call["student_id"] is None or not call["secret_text"]:
            return "missing_input"
        if call["student_id"] not in students:
            return "unknown_student"
        digest = hashlib.md5(call["secret_text"].encode()).hexdigest()
        return (
            "ok"
            if digest == students[call["student_id"]]["secret_md5"]
            else "wrong_secret"
        )

    calls = load(data_dir, "service_calls", service="unlock")
    assert_rows(
        result.drop("note"),
        [
            (call["call_id"], call["student_id"], get_expected_outcome(call))
            for call in calls
        ],
    )
    decrypted_rows = rows(result.filter("note IS NOT NULL"))
    ciphertexts = [
        students[call["student_id"]]["note_cipher"]
        for call in calls
        if get_expected_outcome(call) == "ok"
    ]
    encrypted_notes = [
        ciphertext for ciphertext in ciphertexts if ciphertext and len(ciphertext) > 40
    ]
    assert (
        len(decrypted_rows) >= len(encrypted_notes) // 2
    ), "only a few notes are damaged"
    for _, student_id, outcome, note in decrypted_rows:
        assert (
            outcome == "ok"
            and len(note.encode()) == len(students[student_id]["note_cipher"]) - 28
        )


@check
def parse_request_parameters(result, data_dir):
    def reject_constant(constant):
        raise ValueError(constant)

    def serialize_value(value):
        return (
            value
            if isinstance(value, str | None)
            else json.dumps(value, separators=(",", ":"), ensure_ascii=False)
        )

    def extract_parameters(request):
        if query_params := dict(
            reversed(parse_qsl(request["query_string"], keep_blank_values=True))
        ):
            return [(name, value, "query") for name, value in query_params.items()]
        try:
            body = json.loads(
                request["json_body"] or "", parse_constant=reject_constant
            )
        except ValueError:
            return []
        return (
            [(name, serialize_value(value), "body") for name, value in body.items()]
            if isinstance(body, dict)
            else []
        )

    requests = [
        row
        for row in load_rows_by_id(data_dir, "web_requests").values()
        if not row["url_path"].startswith("/static/")
    ]
    assert_rows(
        result,
        [
            (request["request_id"], *parameter)
            for request in requests
            for parameter in extract_parameters(request)
        ],
    )


@check
def load_way_geometry(result, data_dir):
    expected = {}
    for way_id, way in load_rows_by_id(data_dir, "ways").items():
        if points := wkt_points(way["wkt"]):
            geometry_type, coordinates = (
                ("Point", points[0]) if len(points) == 1 else ("LineString", points)
            )
            expected[way_id] = (
                way_id,
                geometry_type,
                len(points),
                *points[0],
                *points[-1],
                coordinates,
            )
        else:
            expected[way_id] = (way_id, "invalid", *[None] * 6)
    assert sorted(
        (*row[:-1], parse_geojson_coordinates(row[-1], row[1])) for row in rows(result)
    ) == sorted(expected.values())


@check
def build_road_topology(result, data_dir):
    assert_rows(result, ReferenceRoadNetwork(data_dir).topology())


@check
def snap_students_to_network(result, data_dir):
    network = ReferenceRoadNetwork(data_dir)
    located_students = [
        row
        for row in load(data_dir, "students")
        if is_valid(row["geom"]) and network.vertices
    ]
    assert_rows(
        result,
        [
            (student["student_id"], *network.snap(student["geom"]))
            for student in located_students
        ],
    )


@check
def plan_routes(result, data_dir):
    def summarize_route(route):
        if isinstance(route, str):
            return route, None, None
        total_cost = route[-1][2] + route[-1][3]
        return "ok", total_cost, math.ceil(total_cost / 83.33)

    assert_rows(
        result,
        [
            (call_id, *summarize_route(route))
            for call_id, route in ReferenceRoadNetwork(data_dir).routes().items()
        ],
    )


@check
def route_steps(result, data_dir):
    network = ReferenceRoadNetwork(data_dir)
    paths = {
        call_id: steps
        for call_id, steps in network.routes().items()
        if not isinstance(steps, str)
    }
    expected = [
        (call_id, step_no, *step, network.lines[step[1]])
        for call_id, steps in sorted(paths.items())
        for step_no, step in enumerate(steps, 1)
    ]
    assert (
        sorted(
            (*row[:-1], parse_geojson_coordinates(row[-1], "LineString"))
            for row in rows(result)
        )
        == expected
    )


@check
def build_route_overlay(result, data_dir):
    shortcuts = rows(result)
    edges = ReferenceRoadNetwork(data_dir).edges()
    overlay_edges = [
        (edge_id, low, high, cost)
        for edge_id, (_, low, high, cost, _) in enumerate(shortcuts)
    ]
    boundary_vertices = {
        vertex for _, low, high, _ in overlay_edges for vertex in (low, high)
    }

    def get_boundary_distances(graph_edges, origin):
        paths = best_paths(graph_edges, origin).items()
        return {
            vertex: sum(step[2] for step in steps)
            for vertex, steps in paths
            if vertex in boundary_vertices
        }

    assert bool(boundary_vertices) == (len(edges) > 1000)
    assert all(
        get_boundary_distances(overlay_edges, vertex)
        == get_boundary_distances(edges, vertex)
        for vertex in boundary_vertices
    )


@check
def way_traffic(result, data_dir):
    paths = [
        tuple(steps)
        for steps in ReferenceRoadNetwork(data_dir).routes().values()
        if not isinstance(steps, str)
    ]
    call_counts, distinct_route_counts = (
        Counter(step[1] for steps in routes for step in steps)
        for routes in (paths, set(paths))
    )
    assert_rows(
        result,
        [
            (way_id, count, distinct_route_counts[way_id])
            for way_id, count in call_counts.items()
        ],
    )


@check
def nearby_places(result, data_dir):
    places = load_rows_by_id(data_dir, "places")
    calls = load(data_dir, "service_calls", service="nearby")
    probes = [
        (call["call_id"], call, 1000 if call["radius_m"] is None else call["radius_m"])
        for call in calls
    ]
    expected = find_pairs_within_radius(
        probes, [(key, place["geom"]) for key, place in places.items()]
    )
    actual = rows(result)
    matches_by_call = defaultdict(list)
    assert sorted(row[:2] for row in actual) == sorted(expected)
    for call_id, place_id, name, kind, distance, row_no in actual:
        assert (name, kind) == (
            places[place_id]["place_name"],
            places[place_id]["place_kind"],
        )
        assert distance == _approx_distance(expected[call_id, place_id])
        matches_by_call[call_id].append((distance, place_id, row_no))
    for matches in matches_by_call.values():
        assert [row_no for _, _, row_no in sorted(matches)] == list(
            range(1, len(matches) + 1)
        )


@check
def places_near_point(result, data_dir):
    places = [(row["place_id"], row["geom"]) for row in load(data_dir, "places")]
    distances = find_pairs_within_radius([(0, make_point(0, 39.6), 1000)], places)
    ranked = enumerate(
        sorted((distance, place_id) for (_, place_id), distance in distances.items()), 1
    )
    expected = [
        (row_no, place_id, _approx_distance(distance))
        for row_no, (distance, place_id) in ranked
    ]
    assert sorted(rows(result.select("row_no", "place_id", "distance_m"))) == expected


@check
def services_near_students(result, data_dir):
    places = load_rows_by_id(data_dir, "places")
    kinds = ("clinica", "farmacia", "correos")
    services = [
        (key, row["geom"]) for key, row in places.items() if row["place_kind"] in kinds
    ]
    expected = find_pairs_within_radius(
        [(row["student_id"], row["geom"], 3000) for row in load(data_dir, "students")],
        services,
    )
    actual = rows(result)
    assert sorted(row[:2] for row in actual) == sorted(expected)
    for student_id, place_id, name, kind, distance, geojson in actual:
        place = places[place_id]
        assert (name, kind) == (place["place_name"], place["place_kind"])
        assert parse_geojson_coordinates(geojson, "Point") == list(
            place["geom"].values()
        )
        assert distance == _approx_distance(expected[student_id, place_id])


@check
def commute_distances(result, data_dir):
    students = load_rows_by_id(data_dir, "students")
    courses = load_rows_by_id(data_dir, "courses")
    assert_rows(
        result.drop("distance_m"),
        [tuple(row.values())[:3] for row in load(data_dir, "enrollments")],
    )
    for _, student_id, course_id, distance in rows(result):
        endpoints = [
            students.get(student_id, {}).get("geom"),
            courses.get(course_id, {}).get("geom"),
        ]
        if all(map(is_valid, endpoints)):
            expected = geodesic_distance(*endpoints)
            assert distance == (
                pytest.approx(2e7, rel=5e-3)
                if expected is None
                else _approx_distance(expected)
            )
        else:
            assert distance is None


@check
def export_map_layers(result, data_dir):
    teachers = load_rows_by_id(data_dir, "teachers")
    courses_with_teachers = [
        teachers[row["teacher_id"]] | row
        for row in load(data_dir, "courses")
        if row["teacher_id"] in teachers
    ]
    layers = {
        "places": (load(data_dir, "places"), "place_id", "place_name", "place_kind"),
        "students": (
            load(data_dir, "students"),
            "student_id",
            "first_name",
            "last_name",
        ),
        "teachers": (teachers.values(), "teacher_id", "teacher_name", None),
        "courses": (courses_with_teachers, "course_id", "course_name", "teacher_name"),
    }
    expected = []
    for layer, (records, *columns) in layers.items():
        for record in records:
            raw_coordinates = (record["geom"] or {}).values()
            position = [
                value
                for value in raw_coordinates
                if value is not None and math.isfinite(value)
            ]
            if len(position) == 2 or layer == "places":
                expected.append(
                    (
                        layer,
                        *map(record.get, columns),
                        *(position if len(position) == 2 else [None] * 2),
                    )
                )
    exported = rows(result)
    assert Counter(row[:-1] for row in exported) == Counter(expected)
    for *_, lon, lat, geojson in exported:
        assert parse_geojson_coordinates(geojson, "Point") == (
            None if lon is None else [lon, lat]
        )
