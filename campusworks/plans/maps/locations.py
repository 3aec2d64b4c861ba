"""Store, update and export the locations of students, teachers, courses and places."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from campusworks.functions.dates import TimestampLike
from campusworks.functions.geometry import point, point_to_geojson
from campusworks.functions.labels import first_matching_label
from campusworks.functions.numbers import is_finite
from campusworks.operators.changelog import UPDATE
from campusworks.operators.joins import lookup_join, semi_join_batch, union_all
from campusworks.operators.ordering import first_per_group
from campusworks.plans.audit.stored import REGISTRAR, append_maintenance_audit
from campusworks.plans.bookkeeping import filter_unprocessed_events
from campusworks.sources.exports import export_files
from campusworks.sources.schemas import POINT
from campusworks.sources.scratch import materialize
from campusworks.sources.store import Store
from campusworks.sources.tables import (
    read_service_calls,
    read_tables,
    read_tables_for_update,
)

# Record kinds that accept location updates. The first is the default when a call specifies none.
MOVABLE_KINDS = ("student", "teacher", "course")

_JOURNAL = "locate_calls"
_RECORD_KEY = ["kind", "record_id"]


def record_id_for_kind(kind: Column, kinds: Sequence[str]) -> Column:
    """Return each call's ``<kind>_id`` value, or null if its kind is not in ``kinds``."""
    return F.coalesce(*[F.when(kind == name, F.col(f"{name}_id")) for name in kinds])


def read_locations(
    spark: SparkSession, data_dir: str, kinds: Sequence[str]
) -> DataFrame:
    """Read the given record kinds into one DataFrame with columns ``kind``, ``record_id`` and ``geom``."""
    return _union_locations(
        dict(zip(kinds, read_tables(spark, data_dir, *[f"{kind}s" for kind in kinds])))
    )


def _union_locations(tables: Mapping[str, DataFrame]) -> DataFrame:
    location_dfs = (
        table.select(F.lit(kind), f"{kind}_id", "geom")
        for kind, table in tables.items()
    )
    return union_all(df.toDF(*_RECORD_KEY, "geom") for df in location_dfs)


def append_with_locations(store: Store, table_name: str, df: DataFrame) -> DataFrame:
    """Append rows with a ``geom`` column to a stored table, adding the column to its schema if missing.

    Existing rows are not rewritten and read as null in the new column. Returns the full table.
    """
    with store.release() as release:
        if "geom" not in release.read(table_name).columns:
            release.add_column(table_name, "geom", POINT)
        release.append(table_name, df)
    return store.read(table_name)


def update_locations(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    run_time: TimestampLike | None = None,
    actor: str = REGISTRAR,
) -> DataFrame:
    """Update the stored students, teachers and courses with their latest reported locations.

    Atomically publishes the three tables, the verdicts in ``locate_calls``, and an audit row per accepted call,
    timestamped with ``run_time`` (default: the call time). Each call is processed only once, and a late-arriving
    call never overwrites a newer location. Returns each call's verdict and, if accepted, its record's current location.
    """
    is_accepted = F.col("verdict") == "updated"
    store = Store(spark, output_dir)
    calls = filter_unprocessed_events(
        store, read_service_calls(spark, data_dir, "locate"), "call_id", _JOURNAL
    )
    with store.release() as release:
        tables = dict(
            zip(
                MOVABLE_KINDS,
                read_tables_for_update(
                    release, data_dir, *[f"{kind}s" for kind in MOVABLE_KINDS]
                ),
            )
        )
        verdicts = materialize(
            _validate_location_updates(calls, _union_locations(tables))
        )
        release.create(_JOURNAL, verdicts.schema)
        updates = verdicts.unionByName(
            semi_join_batch(release.read(_JOURNAL), verdicts, _RECORD_KEY)
        ).filter(is_accepted)
        release.append(_JOURNAL, verdicts)
        latest_updates = first_per_group(
            updates, _RECORD_KEY, [F.desc("called_at"), F.desc("call_id")]
        )
        latest_updates = materialize(
            latest_updates.join(verdicts, "call_id", "left_semi")
        )
        for kind, table in tables.items():
            release.merge(
                f"{kind}s",
                _apply_location_updates(kind, table, latest_updates).select(
                    table.columns
                ),
                [f"{kind}_id"],
            )
        changes = {
            kind: _apply_location_updates(kind, table, verdicts.filter(is_accepted))
            for kind, table in tables.items()
        }
        append_maintenance_audit(release, "update_locations", changes, run_time, actor)

    journal = store.read(_JOURNAL)
    locations = _union_locations(
        {kind: store.read(f"{kind}s") for kind in MOVABLE_KINDS}
    )
    final_coords = [
        F.col("geom")[axis].alias(f"final_{axis}") for axis in ("lon", "lat")
    ]
    results = union_all(
        [
            journal.filter(is_accepted).join(locations, _RECORD_KEY, "left"),
            journal.filter(~is_accepted),
        ]
    )
    return results.select("call_id", "verdict", *final_coords)


def _validate_location_updates(calls: DataFrame, locations: DataFrame) -> DataFrame:
    kind = F.coalesce("subject_kind", F.lit(MOVABLE_KINDS[0]))
    calls = calls.withColumns(
        {"kind": kind, "record_id": record_id_for_kind(kind, MOVABLE_KINDS)}
    )
    rejection_rules = {
        "bad_kind": ~kind.isin(*MOVABLE_KINDS),
        "missing_input": F.col("record_id").isNull()
        | F.col("lon").isNull()
        | F.col("lat").isNull(),
        "not_found": ~F.col("known"),
    }
    verdict = first_matching_label(rejection_rules, otherwise="updated").alias(
        "verdict"
    )
    return lookup_join(calls, locations, _RECORD_KEY, "known").select(
        "call_id", "called_at", *_RECORD_KEY, "lon", "lat", verdict
    )


def _apply_location_updates(kind: str, table: DataFrame, calls: DataFrame) -> DataFrame:
    """Return one updated record per call of this ``kind``, with ``geom`` set to the reported location."""
    updates = calls.filter(F.col("kind") == kind).withColumnRenamed(
        "record_id", f"{kind}_id"
    )
    return table.join(updates, f"{kind}_id").withColumns(
        {"geom": point(F.col("lon"), F.col("lat")), "op": F.lit(UPDATE)}
    )


def _build_map_layer(
    records: DataFrame, label_column: str, detail: Column, *extra_columns: str
) -> DataFrame:
    geom = F.when(
        is_finite(F.col("geom.lon")) & is_finite(F.col("geom.lat")), F.col("geom")
    )
    return records.select(
        F.col(records.columns[0]).alias("record_id"),
        F.col(label_column).alias("label"),
        detail.cast("string").alias("detail"),
        geom["lon"].alias("lon"),
        geom["lat"].alias("lat"),
        point_to_geojson(geom).alias("geojson"),
        *extra_columns,
    )


def export_map_layers(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Export places, students, teachers and taught courses as four layers of JSON records with GeoJSON.

    All places are included; the other layers exclude records without a location. Returns the union of the
    layers, read back from the exported files.
    """
    places, students, teachers, courses = read_tables(
        spark, data_dir, "places", "students", "teachers", "courses"
    )
    taught_courses = courses.join(
        teachers.select("teacher_id", "teacher_name"), "teacher_id"
    ).drop("teacher_id")
    has_location = F.col("lon").isNotNull()
    layers = {
        "places": _build_map_layer(
            places, "place_name", F.col("place_kind"), "address", "description"
        ),
        "students": _build_map_layer(students, "first_name", F.col("last_name")).filter(
            has_location
        ),
        "teachers": _build_map_layer(teachers, "teacher_name", F.lit(None)).filter(
            has_location
        ),
        "courses": _build_map_layer(
            taught_courses, "course_name", F.col("teacher_name")
        ).filter(has_location),
    }
    exported = export_files(
        spark, output_dir, {f"layer_{name}": df for name, df in layers.items()}, "json"
    )
    output_columns = layers["students"].columns
    return union_all(
        exported[f"layer_{name}"].select(F.lit(name).alias("layer"), *output_columns)
        for name in layers
    )
