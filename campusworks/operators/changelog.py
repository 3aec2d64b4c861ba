"""Applying an ordered log of inserts, updates and deletes to a keyed table."""

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campusworks.operators.joins import semi_join_batch
from campusworks.operators.ordering import (
    SkewAwareGrouping,
    PrefixScan,
    first_per_group,
)
from campusworks.sources.scratch import materialize

INSERT, UPDATE, DELETE, PATCH = "I", "U", "D", "P"
CHANGE_ORDER_COLUMNS = ["stamp", "change_id"]


@dataclass(frozen=True)
class ReplayResult:
    """The result of replaying a change log.

    ``changes`` holds every change with an ``effective`` flag. For an effective change, the table's columns
    hold the full row: the post-image or, for a delete, the pre-image. If requested, each change also has
    its pre-image in the ``found`` struct, which is null if the key did not exist.
    """

    changes: DataFrame
    key: Sequence[str]
    table_columns: Sequence[str]

    @property
    def effective(self) -> DataFrame:
        """The changes that took effect, which form the audit trail."""
        return self.changes.filter("effective").drop("effective")

    @property
    def clashing_inserts(self) -> DataFrame:
        """The inserts rejected because their key already existed."""
        return self.changes.filter(~F.col("effective") & (F.col("op") == INSERT)).drop(
            "effective"
        )

    def final_rows(self) -> DataFrame:
        """Compute the final state of every changed key: the table's columns and a ``deleted`` flag."""
        latest = first_per_group(
            self.effective, self.key, [F.desc(name) for name in CHANGE_ORDER_COLUMNS]
        )
        return materialize(
            latest.select(*self.table_columns, (F.col("op") == DELETE).alias("deleted"))
        )

    def touched_rows(self) -> DataFrame:
        """Like ``final_rows``, but include keys whose changes were all no-ops. Requires the ``found`` column."""
        is_effective = F.col("effective")
        pre_image = F.col("found")
        value_cols = [name for name in self.table_columns if name not in self.key]
        latest = first_per_group(
            self.changes, self.key, [F.desc(name) for name in CHANGE_ORDER_COLUMNS]
        )
        latest = latest.withColumns(
            {
                name: F.when(is_effective, F.col(name)).otherwise(pre_image[name])
                for name in value_cols
            }
        )
        is_deleted = F.when(is_effective, F.col("op") == DELETE).otherwise(
            pre_image.isNull()
        )
        return materialize(
            latest.select(*self.table_columns, is_deleted.alias("deleted"))
        )


def replay_changes(
    table: DataFrame,
    changes: DataFrame,
    key: Sequence[str],
    updatable: Sequence[str],
    with_found: bool = False,
    patchable: Sequence[str] = (),
) -> ReplayResult:
    """Compute the effect of each change when applied in order of ``stamp`` and then ``change_id``.

    An insert (``op`` I) adds a new key, with nulls for columns missing from ``changes``. An update (U)
    sets the ``updatable`` columns of an existing key, a patch (P) sets the ``patchable`` ones if there are any, and a
    delete (D) removes the key. Anything else is a no-op. Changes must be distinct and have no null key columns.

    No iteration is needed: a key exists after an insert and is absent after a delete, whether or not they
    took effect, so the latest insert or delete before a change determines whether its key exists.
    """
    columns_by_op = {INSERT: table.columns, UPDATE: updatable} | (
        {PATCH: patchable} if patchable else {}
    )
    column_groups = defaultdict(list)
    for name in table.drop(*key).columns:
        column_groups[
            tuple(op for op, columns in columns_by_op.items() if name in columns)
        ].append(name)

    def resolve_changes(history: DataFrame, scan: PrefixScan) -> DataFrame:
        history = _forward_fill_columns(
            _with_effective_flag(history, scan, [*columns_by_op, DELETE]),
            scan,
            column_groups,
        )
        if not with_found:
            return history
        post_image = F.struct(
            F.when(F.col("op") != DELETE, F.struct(*table.columns)).alias("row")
        )
        history = scan(
            history,
            CHANGE_ORDER_COLUMNS,
            latest={"found": F.when(F.col("effective"), post_image)},
        )
        return history.withColumn("found", F.col("found.row"))

    changes = materialize(changes)
    # Treat existing rows as inserts with a null stamp, so that they sort first.
    existing_rows = semi_join_batch(table, changes, key).withColumn("op", F.lit(INSERT))
    resolved = SkewAwareGrouping(changes, key).apply(
        existing_rows.unionByName(changes, allowMissingColumns=True), resolve_changes
    )
    return ReplayResult(
        materialize(resolved.filter(F.col("change_id").isNotNull())), key, table.columns
    )


def _with_effective_flag(
    history: DataFrame, scan: PrefixScan, known_ops: list[str]
) -> DataFrame:
    op = F.col("op")
    history = scan(
        history,
        CHANGE_ORDER_COLUMNS,
        latest={"_present": F.when(op.isin(INSERT, DELETE), op == INSERT)},
    )
    is_applicable = F.when(
        F.col("_present"), op.isin(known_ops) & (op != INSERT)
    ).otherwise(op == INSERT)
    return history.withColumn(
        "effective", F.coalesce(is_applicable, F.lit(False))
    ).drop("_present")


def _forward_fill_columns(
    history: DataFrame, scan: PrefixScan, column_groups: Mapping[tuple, list[str]]
) -> DataFrame:
    """Forward-fill the columns that an effective change does not set from the latest change that set them."""
    is_effective = F.col("effective")
    latest = {}
    filled = {}
    for ops, columns in column_groups.items():
        source_col, sets_columns = f"_set_by_{''.join(ops)}", F.col("op").isin(*ops)
        latest[source_col] = F.when(is_effective & sets_columns, F.struct(*columns))
        filled |= {
            name: F.when(
                is_effective & ~sets_columns, F.col(source_col)[name]
            ).otherwise(F.col(name))
            for name in columns
        }
    return (
        scan(history, CHANGE_ORDER_COLUMNS, latest=latest)
        .withColumns(filled)
        .drop(*latest)
    )
