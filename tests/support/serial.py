"""One-row-at-a-time versions of the jobs whose results depend on order, to compare the real ones with."""

import math
from collections import defaultdict
from collections.abc import Collection
from datetime import datetime, timezone
from decimal import ROUND_HALF_UP, Decimal

from tests.support.data import load_rows_by_id, load

EVER, NEVER = (
    limit.replace(tzinfo=timezone.utc) for limit in (datetime.min, datetime.max)
)


class ReferenceBank:
    """Serves transfer and enrollment calls one after the other."""

    def __init__(
        self,
        data_dir: str,
        services: Collection[str],
        before: datetime = NEVER,
        limit: float = math.inf,
    ) -> None:
        self.balance = {
            key: row["balance"]
            for key, row in load_rows_by_id(data_dir, "students").items()
        }
        self.courses = load_rows_by_id(data_dir, "courses")
        self.enrolled = {
            (row["student_id"], row["course_id"])
            for row in load(data_dir, "enrollments")
        }
        self.flows, self.limit = defaultdict(int), limit
        calls = [
            call
            for call in load(data_dir, "service_calls")
            if call["service"] in services
        ]
        self.waiting = [call for call in calls if call["called_at"] >= before]
        self.serve([call for call in calls if call["called_at"] < before])

    def serve(self, calls: list[dict]) -> None:
        """Serve these calls in order of time, and keep their verdicts."""
        calls = sorted(calls, key=lambda call: (call["called_at"], call["call_id"]))
        serve = {"transfer": self._transfer, "enroll": self._enroll}
        outcomes = [(call["call_id"], serve[call["service"]](call)) for call in calls]
        self.verdicts = [
            (
                (call_id, outcome, None, None)
                if isinstance(outcome, str)
                else (call_id, "accepted", *outcome)
            )
            for call_id, outcome in outcomes
        ]

    def accounts(self) -> list[tuple]:
        """Each student's closing balance, and the sums sent, received and paid in fees."""
        kinds = ("sent", "received", "fees")
        return [
            (key, balance, *[self.flows[key, kind] for kind in kinds])
            for key, balance in self.balance.items()
        ]

    def _transfer(self, call: dict) -> str | tuple:
        payer = call["student_id"]
        payee = call["other_student_id"]
        amount = call["amount"]
        if None in (payer, payee, amount):
            return "missing_input"
        if payer not in self.balance:
            return "unknown_source"
        if payee not in self.balance:
            return "unknown_target"
        if amount <= 0:
            return "bad_amount"
        if self.balance[payer] < amount:
            return "low_balance"
        if payer != payee and self.balance[payee] + amount >= self.limit:
            return "balance_limit"
        self.balance[payer] -= amount
        self.balance[payee] += amount
        self.flows[payer, "sent"] += amount
        self.flows[payee, "received"] += amount
        return self.balance[payer], self.balance[payee]

    def _enroll(self, call: dict) -> str | tuple:
        student, course_id = pair = call["student_id"], call["course_id"]
        if None in pair:
            return "missing_input"
        if student not in self.balance:
            return "unknown_student"
        if course_id not in self.courses:
            return "unknown_course"
        course = self.courses[course_id]
        if course["price"] is None:
            return "no_price"
        if self.balance[student] < course["price"]:
            return "low_balance"
        if (course["seats"] or 0) <= 0:
            return "no_seat"
        if pair in self.enrolled:
            return "already_enrolled"
        if self.balance[student] - course["price"] >= self.limit:
            return "balance_limit"
        self.enrolled.add(pair)
        self.balance[student] -= course["price"]
        self.flows[student, "fees"] += course["price"]
        course["seats"] -= 1
        return self.balance[student], course["seats"]


def _load_ordered_changes(data_dir: str, entity: str, *key: str) -> list[dict]:
    logged = load(data_dir, "record_changes", entity=entity)
    distinct = {
        change["change_id"]: change
        for change in logged
        if None not in map(change.get, key)
    }
    return sorted(
        distinct.values(), key=lambda change: (change["stamp"], change["change_id"])
    )


def expected_students(data_dir: str) -> list[tuple]:
    """The students after their logged changes."""
    students = load_rows_by_id(data_dir, "students")
    texts = ("first_name", "last_name", "street_address")
    for change in _load_ordered_changes(data_dir, "student", "student_id"):
        key, values = change["student_id"], {
            name: change[name] for name in (*texts, "balance")
        }
        valid = None not in values.values() and abs(values["balance"]) < 10**8
        valid = valid and all(len(values[name]) <= 255 for name in texts)
        if change["op"] == "I" and valid and key not in students:
            students[key] = {"birthday": None, "modified_at": change["stamp"], **values}
        elif change["op"] == "U" and valid and key in students:
            students[key].update(values, modified_at=change["stamp"])
        elif change["op"] == "D":
            students.pop(key, None)
    shown = (*texts, "birthday", "balance", "modified_at")
    return [(key, *[row[name] for name in shown]) for key, row in students.items()]


def expected_enrollments(data_dir: str) -> tuple[dict, list[tuple]]:
    """The grades by student and course after the logged changes, and the audit trail."""
    students = load_rows_by_id(data_dir, "students")
    courses = load_rows_by_id(data_dir, "courses")
    grades = {
        (row["student_id"], row["course_id"]): row["grade"]
        for row in load(data_dir, "enrollments")
    }
    trail = []
    for change in _load_ordered_changes(
        data_dir, "enrollment", "student_id", "course_id"
    ):
        op = change["op"]
        pair = (change["student_id"], change["course_id"])
        may_insert = pair not in grades and pair[0] in students and pair[1] in courses
        if (op == "I" and may_insert) or (op == "U" and pair in grades):
            grade = grades[pair] = change["grade"]
        elif op == "D" and pair in grades:
            grade = grades.pop(pair)
        else:
            continue
        trail.append(
            (change["change_id"], op, change["stamp"], change["actor"], *pair, grade)
        )
    return grades, trail


def expected_grade_summary(data_dir: str) -> list[tuple]:
    """Each student's mean grade and number of marks after the logged changes."""
    marks = load_rows_by_id(data_dir, "evaluations")
    for change in _load_ordered_changes(data_dir, "evaluation", "evaluation_id"):
        key = change["evaluation_id"]
        if change["op"] == "I":
            marks.setdefault(key, change)
        elif change["op"] == "U" and key in marks:
            marks[key]["grade"] = change["grade"]
        elif change["op"] == "D":
            marks.pop(key, None)

    students = load_rows_by_id(data_dir, "students")
    enrollments = load_rows_by_id(data_dir, "enrollments")
    grades = defaultdict(list)
    for mark in marks.values():
        student = enrollments.get(mark["enrollment_id"], {}).get("student_id")
        if student in students:
            grades[student].append(mark["grade"])

    def mean(values: list) -> Decimal | None:
        given = [value for value in values if value is not None]
        return (
            (sum(given) / len(given)).quantize(Decimal("0.01"), ROUND_HALF_UP)
            if given
            else None
        )

    return [(student, mean(values), len(values)) for student, values in grades.items()]


def expected_staffing_verdicts(data_dir: str) -> list[tuple]:
    """The verdict on each change of a teacher or a course, with the record's name and teacher if it applied."""
    tables = {
        entity: {
            key: (row[f"{entity}_name"], row["teacher_id"])
            for key, row in load_rows_by_id(data_dir, f"{entity}s").items()
        }
        for entity in ("teacher", "course")
    }

    def apply(
        entity: str, op: str, key: int | None, name: str | None, teacher: int | None
    ) -> tuple:
        table = tables[entity]
        if (
            op not in ("I", "U", "D")
            or key is None
            or (op != "D" and (name is None or len(name) > 255))
        ):
            return "bad_change", None, None
        if (op == "I") == (key in table):
            return "key_exists" if op == "I" else "not_found", None, None
        if (
            entity == "course"
            and op != "D"
            and teacher not in (None, *tables["teacher"])
        ):
            return "unknown_teacher", None, None
        if (
            entity == "teacher"
            and op == "D"
            and any(holder == key for _, holder in tables["course"].values())
        ):
            return "has_courses", None, None
        if op == "D":
            return "applied", *table.pop(key)
        table[key] = name, teacher
        return "applied", name, teacher

    changes = _load_ordered_changes(data_dir, "teacher") + _load_ordered_changes(
        data_dir, "course"
    )
    verdicts = []
    for change in sorted(
        changes, key=lambda change: (change["stamp"], change["change_id"])
    ):
        asked = change["entity"], change["op"], change[change["entity"] + "_id"]
        verdicts.append(
            (
                change["change_id"],
                *asked,
                *apply(*asked, change["record_name"], change["teacher_id"]),
            )
        )
    return verdicts


def expected_maintenance_entries(data_dir: str, imported: list[dict]) -> list[tuple]:
    """Stage, entity, operation and record for all that the import, the renumbering and the deletes touch."""
    students = {row["student_id"]: row for row in imported}
    enrollments = load(data_dir, "enrollments")
    entries = [
        (1, "student", row["outcome"][0].upper(), row)
        for row in imported
        if row["outcome"] != "kept"
    ]

    wishes, holders = {}, {}
    calls = load(data_dir, "service_calls", service="renumber")
    for call in sorted(calls, key=lambda call: (call["called_at"], call["call_id"])):
        if call["student_id"] in students and call["other_student_id"] not in (
            None,
            *students,
        ):
            wishes.setdefault(call["student_id"], call["other_student_id"])
    new_ids = {
        old: new for old, new in wishes.items() if holders.setdefault(new, old) == old
    }

    present = {
        "student": {new_ids.get(key, key) for key in students},
        "course": load_rows_by_id(data_dir, "courses"),
    }
    doomed = {
        (f"{entity}_id", change[f"{entity}_id"])
        for entity in ("student", "course")
        for change in _load_ordered_changes(data_dir, entity, f"{entity}_id")
        if change["op"] == "D" and change[f"{entity}_id"] in present[entity]
    }
    for entity, records in (
        ("student", imported),
        ("enrollment", enrollments),
        ("course", load(data_dir, "courses")),
    ):
        for row in records:
            if row.get("student_id") in new_ids:
                row = row | {"student_id": new_ids[row["student_id"]]}
                entries.append((2, entity, "U", row))
            if any(
                (key, row.get(key)) in doomed for key in ("student_id", "course_id")
            ):
                entries.append((3, entity, "D", row))
    return entries
