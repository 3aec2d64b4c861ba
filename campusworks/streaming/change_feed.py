"""Apply one entity's change log with the same result regardless of arrival order or batch boundaries.

Every change is journaled with the row's before image. When a change arrives late, its key is rolled back
using that image, and the later changes are reapplied after it. The journal is read only from the batch's
earliest timestamp onward, which is also enough to deduplicate redelivered changes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusworks.operators.changelog import (
    CHANGE_ORDER_COLUMNS,
    ReplayResult,
    replay_changes,
)
from campusworks.operators.joins import semi_join_batch
from campusworks.operators.ordering import first_per_group
from campusworks.sources.scratch import materialize
from campusworks.sources.store import PendingVersion


def select_entity_changes(
    change_log: DataFrame,
    entity: str,
    key_columns: Sequence[str],
    value_columns: Sequence[str],
) -> DataFrame:
    """Select the changes for one entity, dropping those with a null in any key column."""
    entity_changes = change_log.filter(F.col("entity") == entity).dropna(
        subset=list(key_columns)
    )
    return entity_changes.select(
        "change_id", "op", "stamp", "actor", *key_columns, *value_columns
    )


def replay_batch(
    release: PendingVersion,
    table_name: str,
    target: DataFrame,
    batch: DataFrame,
    key_columns: list[str],
    updatable: Sequence[str],
) -> ReplayResult:
    """Replay a batch of changes against a stored table, and record them in ``<table_name>_journal``.

    ``target`` must contain at least the table's rows for the batch's keys. The result also includes previously
    processed changes that had to be reapplied (flagged ``again``), and supersedes their earlier results.
    """
    journal_table = f"{table_name}_journal"
    changes = batch.distinct().withColumn("again", F.lit(False))
    if journal_table in release:
        min_micros = F.lit(batch.agg(F.min(F.unix_micros("stamp"))).first()[0]).cast(
            "long"
        )
        recent_changes = release.read(journal_table).filter(
            F.col("stamp") >= F.timestamp_micros(min_micros)
        )
        changes = materialize(changes.join(recent_changes, "change_id", "left_anti"))
        earliest_per_key = materialize(
            changes.groupBy(key_columns).agg(
                F.min(F.struct(*CHANGE_ORDER_COLUMNS)).alias("earliest")
            )
        )
        later_changes = materialize(
            recent_changes.join(earliest_per_key, key_columns).filter(
                F.struct(*CHANGE_ORDER_COLUMNS) > F.col("earliest")
            )
        )
        rollback_points = first_per_group(
            later_changes, key_columns, CHANGE_ORDER_COLUMNS
        )
        current_rows = (
            semi_join_batch(target, earliest_per_key, key_columns)
            .join(rollback_points, key_columns, "left_anti")
            .select(target.columns)
        )
        target = current_rows.union(
            rollback_points.filter(F.col("found").isNotNull()).select("found.*")
        )
        changes = changes.union(later_changes.select(*batch.columns, F.lit(True)))

    replay = replay_changes(target, changes, key_columns, updatable, with_found=True)
    revise(
        release, journal_table, replay.changes.select(*batch.columns, "found", "again")
    )
    return replay


def revise(release: PendingVersion, table_name: str, changes: DataFrame) -> None:
    """Write rows to a table keyed by ``change_id``.

    Reapplied changes (flagged ``again``) replace their existing row, or remove it if flagged ``deleted``.
    """
    if changes.filter("again").isEmpty():
        inserts = (
            changes.filter(~F.col("deleted"))
            if "deleted" in changes.columns
            else changes
        )
        release.append(table_name, inserts.drop("again", "deleted"))
    else:
        release.merge(table_name, changes.drop("again"), ["change_id"])
