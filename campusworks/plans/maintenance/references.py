"""Find teacher and course changes that violate the foreign key between the two tables.

A course may only reference an existing teacher, and a teacher with a course may not be deleted. A teacher's violations
thus depend on the *moves* (course assignments gained or lost), and a course's moves on which of its changes are rejected.
Both depend only on earlier events, so computing them alternately converges to the result of applying the changes
sequentially. The evaluation is semi-naive: after the first pass, only the courses with a changed violation and the
teachers with a changed move are replayed, and only the deltas are written.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from campusworks.operators.changelog import DELETE, INSERT, CHANGE_ORDER_COLUMNS, UPDATE
from campusworks.operators.joins import semi_join_batch, union_all
from campusworks.operators.ordering import SkewAwareGrouping, PrefixScan
from campusworks.sources.scratch import materialize

_FACT_KEY = ["teacher_id", "course_id", *CHANGE_ORDER_COLUMNS]


class _WeightedFacts:
    """First-pass facts and later corrections, each with an integer ``weight`` to be summed by ``_FACT_KEY``."""

    def __init__(self, first: DataFrame) -> None:
        self._first = self.latest = materialize(first)
        self._corrections = self._first.limit(0)

    @property
    def rows(self) -> DataFrame:
        return self._first.union(self._corrections)

    def revise(self, recomputed: DataFrame, frontier: DataFrame) -> None:
        """Replace the facts for the frontier's keys, and store the resulting delta as ``latest``."""
        retractions = _filter_to_frontier(self.rows, frontier).withColumn(
            "weight", -F.col("weight")
        )
        parts = (_sum_weights(recomputed.union(retractions)), True), (
            self._corrections,
            False,
        )
        corrections = materialize(
            union_all(
                df.withColumn("is_latest", F.lit(is_latest)) for df, is_latest in parts
            )
        )
        self._corrections, self.latest = corrections.drop(
            "is_latest"
        ), corrections.filter("is_latest")


def find_foreign_key_violations(
    teachers: DataFrame, courses: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the ``change_id`` of each well-formed change that references a missing teacher or deletes one with a course."""
    op = F.col("op")
    by_teacher = SkewAwareGrouping(changes, ["teacher_id"])
    by_course = SkewAwareGrouping(changes, ["course_id"])
    teacher_changes, course_changes = (
        changes.filter(F.col("entity") == entity) for entity in ("teacher", "course")
    )
    stored_courses = semi_join_batch(courses, course_changes, ["course_id"]).select(
        "course_id", "teacher_id"
    )
    stored_courses = stored_courses.withColumn("op", F.lit(INSERT))
    course_events = materialize(
        union_all([course_changes.select(*_FACT_KEY, op), stored_courses])
    )
    courses_by_teacher = semi_join_batch(
        courses, teacher_changes.filter(op == DELETE), ["teacher_id"]
    ).groupBy("teacher_id")
    teacher_events = [
        course_changes.filter((op != DELETE) & F.col("teacher_id").isNotNull()).select(
            _FACT_KEY
        ),
        teacher_changes.filter(op != UPDATE).select(
            "teacher_id", *CHANGE_ORDER_COLUMNS, op
        ),
        semi_join_batch(teachers, course_changes, ["teacher_id"]).select(
            "teacher_id", F.lit(INSERT).alias("op")
        ),
        courses_by_teacher.agg(F.count("*").alias("weight")),
    ]
    teacher_events = materialize(union_all(teacher_events))

    moves = _WeightedFacts(by_course.apply(course_events, _moves))
    violations = _WeightedFacts(
        by_teacher.apply(union_all([teacher_events, moves.rows]), _detect_violations)
    )
    while not (frontier := violations.latest.select("course_id").dropna()).isEmpty():
        rejected = _sum_weights(_filter_to_frontier(violations.rows, frontier))
        allowed = _filter_to_frontier(course_events, frontier).join(
            rejected, "change_id", "left_anti"
        )
        moves.revise(by_course.apply(allowed, _moves), frontier)
        frontier = moves.latest.select("teacher_id")
        violations.revise(
            by_teacher.apply(
                _filter_to_frontier(union_all([teacher_events, moves.rows]), frontier),
                _detect_violations,
            ),
            frontier,
        )
    return materialize(_sum_weights(violations.rows).select("change_id"))


def _filter_to_frontier(rows: DataFrame, frontier: DataFrame) -> DataFrame:
    return rows.join(frontier, frontier.columns, "left_semi").select(rows.columns)


def _sum_weights(facts: DataFrame) -> DataFrame:
    return (
        facts.groupBy(_FACT_KEY)
        .agg(F.sum("weight").alias("weight"))
        .filter(F.col("weight") != 0)
    )


def _weight_literal(weight: int) -> Column:
    return F.lit(weight).cast("long").alias("weight")


def _moves(lines: DataFrame, scan: PrefixScan) -> DataFrame:
    """Convert the allowed course changes into +1 and -1 deltas to each teacher's course count."""
    op, teacher_id = F.col("op"), F.col("teacher_id")
    lines = scan(
        lines, CHANGE_ORDER_COLUMNS, latest={"came": F.when(op != UPDATE, op == INSERT)}
    )
    effective = lines.filter((op == INSERT) != F.col("came").eqNullSafe(True))
    with_previous = scan(
        effective, CHANGE_ORDER_COLUMNS, latest={"before": F.struct(teacher_id)}
    ).filter(F.col("change_id").isNotNull())
    decrement = F.struct(
        F.when(op != INSERT, F.col("before.teacher_id")).alias("teacher_id"),
        _weight_literal(-1),
    )
    increment = F.struct(
        F.when(op != DELETE, teacher_id).alias("teacher_id"), _weight_literal(1)
    )
    return (
        with_previous.select(
            "course_id", *CHANGE_ORDER_COLUMNS, F.inline(F.array(decrement, increment))
        )
        .dropna()
        .select(*_FACT_KEY, "weight")
    )


def _detect_violations(lines: DataFrame, scan: PrefixScan) -> DataFrame:
    """Find foreign key violations from each teacher's course count deltas, inserts, deletes and referencing course changes."""
    op = F.col("op")
    lines = scan(lines, CHANGE_ORDER_COLUMNS, sums={"load": F.col("weight")}).filter(
        F.col("weight").isNull()
    )
    is_blocked_delete = (op == DELETE) & (F.col("load") > 0)
    lines = scan(
        lines,
        CHANGE_ORDER_COLUMNS,
        latest={"came": F.when(~is_blocked_delete, op == INSERT)},
    )
    return lines.filter(
        is_blocked_delete | (op.isNull() & ~F.col("came").eqNullSafe(True))
    ).select(*_FACT_KEY, _weight_literal(1))
