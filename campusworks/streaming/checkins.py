"""Ingest check-in coordinates as point geometries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from campusworks.functions.geometry import is_valid_point, point
from campusworks.functions.labels import first_matching_label
from campusworks.streaming.runner import (
    AVAILABLE_NOW,
    TriggerConfig,
    read_table_stream,
    stream_to_files,
)


def ingest_checkin_points(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Validate and store the coordinates of streaming check-in calls, and return each call's verdict.

    ``checkins`` is partitioned by verdict: valid points go to ``verdict=saved``, and rejected calls keep
    their original coordinates in the partition for their rejection reason.
    """
    calls = read_table_stream(spark, data_dir, "service_calls", pace).filter(
        F.col("service") == "checkin"
    )
    geom = point(F.col("lon"), F.col("lat"))
    rejection_rules = {
        "missing_input": F.col("lon").isNull() | F.col("lat").isNull(),
        "bad_point": ~is_valid_point(geom),
    }
    validated = calls.select(
        "call_id",
        "called_at",
        geom.alias("geom"),
        first_matching_label(rejection_rules, "saved").alias("verdict"),
    )
    checkins = stream_to_files(validated, output_dir, "checkins", "verdict", pace)
    coordinate_columns = [
        F.when(F.col("verdict") == "saved", F.col("geom")[axis]).alias(axis)
        for axis in ("lon", "lat")
    ]
    return checkins.select("call_id", "called_at", "verdict", *coordinate_columns)
