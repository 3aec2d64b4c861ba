"""In-memory reference model of the school's records that applies changes and service calls sequentially."""

from collections import Counter
from collections.abc import Collection
from datetime import datetime

from tests.support.data import load_rows_by_id, load
from tests.support.serial import NEVER

_EVENT_KINDS = ("student", "teacher", "course", "enrollment", "transfer", "enroll")
_TEXT_COLUMNS = ("first_name", "last_name", "street_address")
_DECIMAL_OVERFLOW_LIMIT = 10**8


class ReferenceSchool:
    """Applies events of the given kinds to ``records`` (indexed by entity and key) and audits writes in ``trail``."""

    def __init__(
        self,
        data_dir: str,
        kinds: Collection[str] = _EVENT_KINDS,
        until: datetime = NEVER,
    ) -> None:
        self.records = {
            entity: load_rows_by_id(data_dir, f"{entity}s")
            for entity in ("student", "teacher", "course")
        }
        enrollments = load(data_dir, "enrollments")
        self.records["enrollment"] = {
            (row["student_id"], row["course_id"]): row for row in enrollments
        }
        events = [
            (row["stamp"], 0, key, row["entity"], row)
            for key, row in load_rows_by_id(data_dir, "record_changes").items()
        ]
        if "transfer" in kinds:
            calls = load_rows_by_id(data_dir, "service_calls").items()
            events += [
                (row["called_at"], 1, key, row["service"], row) for key, row in calls
            ]
        self.waiting = sorted(
            (event for event in events if event[3] in kinds), reverse=True
        )
        self.trail = []
        self.advance(until)

    def advance(self, until: datetime) -> None:
        """Apply pending events with a timestamp at or before ``until``."""
        while self.waiting and self.waiting[-1][0] <= until:
            self.now, _, _, kind, event = self.waiting.pop()
            getattr(self, f"_{kind}")(event)

    def roll_call(self) -> list[tuple]:
        """Return (table, ID, name, balance, seats, enrollment count) for each student, teacher and course."""
        counts_by_student, counts_by_course = (
            Counter(key[index] for key in self.records["enrollment"])
            for index in (0, 1)
        )
        students, teachers, courses, _ = (
            table.items() for table in self.records.values()
        )
        return [
            *(
                (
                    "students",
                    key,
                    row["last_name"],
                    row["balance"],
                    None,
                    counts_by_student[key],
                )
                for key, row in students
            ),
            *(
                ("teachers", key, row["teacher_name"], None, None, None)
                for key, row in teachers
            ),
            *(
                (
                    "courses",
                    key,
                    row["course_name"],
                    None,
                    row["seats"],
                    counts_by_course[key],
                )
                for key, row in courses
            ),
        ]

    def _write(
        self,
        entity: str,
        op: str,
        key: object,
        values: dict,
        is_valid: bool = True,
        **defaults,
    ) -> None:
        table = self.records[entity]
        if (
            key is None
            or op not in ("I", "U", "D")
            or (op == "I") == (key in table)
            or not (is_valid or op == "D")
        ):
            return
        row = table.pop(key) if op == "D" else table.setdefault(key, defaults)
        row.update({} if op == "D" else values)
        self.trail.append(
            (
                self.now,
                entity,
                op,
                row.get("balance"),
                row.get("seats"),
                row.get("grade"),
            )
        )
        if op == "D" and entity in ("student", "course"):
            for enrollment_key in [
                pair
                for pair in self.records["enrollment"]
                if pair[entity == "course"] == key
            ]:
                self._write("enrollment", "D", enrollment_key, {})

    def _student(self, change: dict) -> None:
        values = {name: change[name] for name in (*_TEXT_COLUMNS, "balance")}
        is_valid = (
            all(map(_is_valid_text, map(change.get, _TEXT_COLUMNS)))
            and values["balance"] is not None
        )
        self._write(
            "student",
            change["op"],
            change["student_id"],
            values,
            is_valid and abs(values["balance"]) < _DECIMAL_OVERFLOW_LIMIT,
        )

    def _teacher(self, change: dict) -> None:
        key = change["teacher_id"]
        name = change["record_name"]
        if change["op"] != "D" or all(
            course["teacher_id"] != key for course in self.records["course"].values()
        ):
            self._write(
                "teacher",
                change["op"],
                key,
                {"teacher_name": name},
                _is_valid_text(name),
            )

    def _course(self, change: dict) -> None:
        values = {
            "course_name": change["record_name"],
            "teacher_id": change["teacher_id"],
        }
        is_valid = _is_valid_text(change["record_name"]) and change["teacher_id"] in (
            None,
            *self.records["teacher"],
        )
        self._write(
            "course",
            change["op"],
            change["course_id"],
            values,
            is_valid,
            seats=50,
            price=None,
        )

    def _enrollment(self, change: dict) -> None:
        student_id, course_id = key = change["student_id"], change["course_id"]
        is_valid = change["op"] != "I" or (
            student_id in self.records["student"]
            and course_id in self.records["course"]
        )
        self._write(
            "enrollment",
            change["op"],
            None if None in key else key,
            {"grade": change["grade"]},
            is_valid,
        )

    def _transfer(self, call: dict) -> None:
        keys = (call["student_id"], call["other_student_id"])
        amount = call["amount"] or 0
        payer, payee = map(self.records["student"].get, keys)
        if payer and payee and 0 < amount <= payer["balance"]:
            if payer is payee:
                self._write("student", "U", keys[0], {})
            elif payee["balance"] + amount < _DECIMAL_OVERFLOW_LIMIT:
                self._write(
                    "student", "U", keys[0], {"balance": payer["balance"] - amount}
                )
                self._write(
                    "student", "U", keys[1], {"balance": payee["balance"] + amount}
                )

    def _enroll(self, call: dict) -> None:
        key = call["student_id"], call["course_id"]
        student = self.records["student"].get(key[0])
        course = self.records["course"].get(key[1])
        if (
            not student
            or not course
            or course["price"] is None
            or key in self.records["enrollment"]
        ):
            return
        if (
            0 <= student["balance"] - course["price"] < _DECIMAL_OVERFLOW_LIMIT
            and (course["seats"] or 0) > 0
        ):
            self._write(
                "student",
                "U",
                key[0],
                {"balance": student["balance"] - course["price"]},
            )
            self._write("course", "U", key[1], {"seats": course["seats"] - 1})
            self._write("enrollment", "I", key, {})


def _is_valid_text(text: str | None) -> bool:
    return text is not None and len(text) <= 255
