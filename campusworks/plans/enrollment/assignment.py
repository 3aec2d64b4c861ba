"""Random course assignment and roster sampling.

Randomness comes from hashing each id with a seed, so results are independent of input order and
partitioning, and deterministic across task retries.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusworks.functions.numbers import integer_divide
from campusworks.operators.ordering import Order, number_rows
from campusworks.session import get_shuffle_partitions
from campusworks.sources.store import Store, publish_tables
from campusworks.sources.tables import read_current_tables


def _seeded_hash(seed: int, column: str) -> Column:
    return F.xxhash64(F.lit(seed), F.lit(column), column)


def _positions(df: DataFrame, order_by: Order) -> DataFrame:
    return number_rows(df, order_by, "position").withColumn(
        "position", F.col("position") - 1
    )


def shuffle_ids(df: DataFrame, id_column: str, seed: int) -> DataFrame:
    """Return each id with its zero-based ``position`` in a seeded random permutation."""
    return _positions(df.select(id_column), [_seeded_hash(seed, id_column), id_column])


def assign_courses_round_robin(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None, seed: int = 42
) -> DataFrame:
    """Assign courses round-robin, in id order, to randomly ordered teachers, so loads differ by at most one.

    Publishes the courses with their new teachers, and returns each course's slot in the teacher order.
    """
    courses, teachers = read_current_tables(
        Store(spark, output_dir), data_dir, "courses", "teachers"
    )
    teacher_slots = shuffle_ids(teachers, "teacher_id", seed).withColumnRenamed(
        "position", "slot"
    )
    slot = F.try_mod("position", F.lit(teachers.count()))
    assignments = (
        _positions(courses.drop("teacher_id"), ["course_id"])
        .withColumn("slot", slot)
        .join(teacher_slots, "slot", "left")
    )
    publish_tables(spark, output_dir, {"courses": assignments.select(courses.columns)})
    return assignments.select("course_id", "slot", "teacher_id").filter(
        F.col("teacher_id").isNotNull()
    )


def sample_course_rosters(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    seats: int = 50,
    seed: int = 42
) -> DataFrame:
    """Sample students without replacement for each course, and overwrite the roster table.

    Students are arranged in a random circular order, and each course takes a contiguous slice from a random
    offset. Every student is equally likely to be selected, and only courses and students are shuffled, never
    the exploded roster rows. Samples for different courses are not independent.
    """
    if seats < 1:
        raise ValueError("A roster needs at least one seat.")
    courses, students = read_current_tables(
        Store(spark, output_dir), data_dir, "courses", "students"
    )
    ring_size = max(students.count(), 1)
    seats = min(seats, ring_size)
    start = F.pmod(_seeded_hash(seed, "course_id"), F.lit(ring_size))
    rosters = (
        courses.select(
            "course_id",
            integer_divide(start, seats).alias("stretch"),
            (start % seats).alias("offset"),
        )
        .repartition(get_shuffle_partitions(spark), "stretch")
        .join(
            _build_overlapping_windows(
                shuffle_ids(students, "student_id", seed), ring_size, seats
            ),
            "stretch",
        )
        .select(
            "course_id",
            F.posexplode(
                F.slice("student_ids", F.col("offset").cast("int") + 1, seats)
            ),
        )
        .select(
            "course_id",
            (F.col("pos") + 1).alias("seat_no"),
            F.col("col").alias("student_id"),
        )
    )
    return publish_tables(spark, output_dir, {"rosters": rosters}).read("rosters")


def _build_overlapping_windows(
    student_positions: DataFrame, ring_size: int, seats: int
) -> DataFrame:
    """Build sliding windows of ``2 * seats`` student ids with a step of ``seats``, so any roster fits within one."""
    position = F.col("position")
    wraparound = student_positions.filter(position < seats).withColumn(
        "position", position + ring_size
    )
    window_index = integer_divide(position, seats)
    ordered_ids = F.sort_array(F.collect_list(F.struct("position", "student_id")))[
        "student_id"
    ]
    return (
        student_positions.unionByName(wraparound)
        .withColumn("stretch", F.explode(F.array(window_index - 1, window_index)))
        .groupBy("stretch")
        .agg(ordered_ids.alias("student_ids"))
    )
