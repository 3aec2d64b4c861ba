"""Settle calls against shared balances in parallel, with the same result as sequential processing.

A call is a transaction with a few legs, each of which changes one account and may require a minimum
balance. The call is accepted if all its minimums are met when it is processed; a rejected call changes
nothing. A decision can therefore depend on earlier ones, but in practice most do not:

1. Running sums give lower and upper bounds on the balance before each leg, regardless of earlier
   decisions. This decides every call that is certain to succeed or fail.
2. Undecided calls connect their contested accounts into independent clusters. An account that is only
   credited, or always has sufficient funds, adds no edges. Each cluster is replayed in order by one task.
3. A cluster too large for one task is sorted once and split into time slices. The slices are replayed
   sequentially, carrying forward only the balances of accounts that later slices use.
"""

import itertools
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from operator import attrgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BooleanType, LongType

from campusworks.operators.components import connected_components
from campusworks.operators.joins import union_all
from campusworks.operators.ordering import SkewAwareGrouping, PrefixScan
from campusworks.session import register_pickle_by_value, get_max_task_rows
from campusworks.sources.formats import create_empty_df
from campusworks.sources.schemas import ID, TEXT, build_struct
from campusworks.sources.scratch import materialize

register_pickle_by_value(__name__)

_LEG_ORDER = ["called_at", "call_id", "leg_no"]
_LEG_COLUMNS = [*_LEG_ORDER, "account", "opening", "delta", "need"]
# Replay streams legs and keeps one balance per account, so a task can handle more legs than typical rows.
_REPLAYED_LEGS_PER_TASK_ROW = 10
_VERDICTS_PER_BATCH = 10_000
_OUTCOME = build_struct(
    call_id=ID,
    replayed=BooleanType(),
    account=TEXT,
    balance=LongType(),
    needed_until=LongType(),
)
_ARROW_OUTCOME = to_arrow_schema(_OUTCOME)


def settle_calls(legs: DataFrame) -> DataFrame:
    """Accept or reject each call, ordered by ``called_at`` and then ``call_id``.

    Each leg also has a ``leg_no`` within its call, an ``account``, that account's ``opening`` balance, the
    ``delta`` to apply, and a nullable minimum balance, ``need``. Amounts are integers. If a call has
    multiple legs on one account, only the first may set ``need``.

    Returns the legs with ``accepted`` and ``before``, the account balance immediately before the leg.
    """
    accounts = SkewAwareGrouping(legs, ["account"])
    prechecked = materialize(
        _decide_calls_by_bounds(accounts.apply(legs, _add_balance_bounds))
    )
    decided = prechecked.join(_replay_clusters(prechecked), "call_id", "left")
    decided = decided.select(
        *_LEG_COLUMNS, F.coalesce("accepted", "replayed").alias("accepted")
    )

    accepted_deltas = {"before": F.when(F.col("accepted"), F.col("delta"))}
    settled = accounts.apply(
        decided, lambda rows, scan: scan(rows, _LEG_ORDER, sums=accepted_deltas)
    )
    return settled.withColumn("before", F.col("opening") + F.col("before"))


def _add_balance_bounds(legs: DataFrame, scan: PrefixScan) -> DataFrame:
    """Check each leg's minimum balance against the lower and upper bounds on its account balance.

    A leg is ``contested`` if the bounds are inconclusive for it or for a later leg on the same account.
    """
    opening = F.col("opening")
    delta = F.col("delta")
    min_balance = F.col("need")
    movements = {
        "debits": F.least(delta, F.lit(0)),
        "credits": F.greatest(delta, F.lit(0)),
    }
    covered = F.when(
        min_balance.isNull() | (opening + F.col("debits") >= min_balance), True
    )
    covered = covered.when(opening + F.col("credits") < min_balance, False)
    bounded = scan(legs, _LEG_ORDER, sums=movements).select(
        *_LEG_COLUMNS, covered.alias("covered")
    )

    is_undecided = F.col("covered").isNull()
    bounded = scan(
        bounded,
        [F.desc(name) for name in _LEG_ORDER],
        sums={"later_doubts": is_undecided.cast("int")},
    )
    return bounded.withColumn(
        "contested", is_undecided | (F.col("later_doubts") > 0)
    ).drop("later_doubts")


def _decide_calls_by_bounds(legs: DataFrame) -> DataFrame:
    """Decide the calls whose bounds are conclusive, and add graph edges between each call's contested accounts."""
    call_window = Window.partitionBy("call_id")
    covered = F.col("covered")
    decision = F.when(~F.min(covered).over(call_window), False).when(
        ~F.max(covered.isNull()).over(call_window), True
    )
    # A hash collision only puts two accounts in the same cluster; replay still tracks balances by account name.
    node = F.when(F.col("contested"), F.xxhash64("account"))
    edge_columns = {"node": node, "call_node": F.min(node).over(call_window)}
    return legs.withColumns({"accepted": decision, **edge_columns})


def _replay_clusters(legs: DataFrame) -> DataFrame:
    """Replay the undecided calls and return their decisions in the ``replayed`` column."""
    is_undecided = F.col("accepted").isNull()
    contested = legs.where(F.col("contested") & (is_undecided | F.col("accepted")))
    clusters = connected_components(
        contested.where(is_undecided).select("node", "call_node")
    )
    clustered = contested.join(clusters, "node", "left").withColumn(
        "cluster", F.coalesce("component", "node")
    )

    slice_size = _REPLAYED_LEGS_PER_TASK_ROW * get_max_task_rows(legs.sparkSession)
    groups = SkewAwareGrouping(clustered, ["cluster"], slice_size)
    if not groups.any_hot:
        return _replay_slice(clustered.withColumn("needed_until", F.lit(0)), 0).select(
            "call_id", "replayed"
        )

    sliced = _split_into_slices(
        groups.apply(
            clustered,
            lambda rows, scan: scan(rows, _LEG_ORDER, sums={"earlier": F.lit(1)}),
        ),
        slice_size,
    )
    balances = create_empty_df(legs.sparkSession, _OUTCOME).drop("call_id", "replayed")
    decisions = []
    for number in range(sliced.agg(F.max("slice")).first()[0] + 1):
        slice_legs = sliced.where(F.col("slice") == number).join(
            balances.drop("needed_until"), "account", "left"
        )
        outcome = _replay_slice(
            slice_legs.withColumn("opening", F.coalesce("balance", "opening")), number
        )
        decisions.append(
            outcome.where(F.col("account").isNull()).select("call_id", "replayed")
        )
        updated = outcome.where(F.col("account").isNotNull()).select(balances.columns)
        unchanged = balances.where(F.col("needed_until") > number).join(
            updated, "account", "left_anti"
        )
        balances = materialize(unchanged.union(updated))
    return union_all(decisions)


def _split_into_slices(legs: DataFrame, slice_size: int) -> DataFrame:
    """Assign each leg a ``slice`` and materialize in slice order for data skipping. Undecided calls are never split."""
    slice_number = F.floor(
        F.min("earlier").over(Window.partitionBy("cluster", "call_id")) / slice_size
    )
    legs = materialize(legs.withColumn("slice", slice_number))
    last_slices = materialize(
        legs.groupBy("account").agg(F.max("slice").alias("needed_until"))
    )
    return materialize(legs.join(last_slices, "account").orderBy("slice", "call_id"))


def _replay_slice(legs: DataFrame, number: int) -> DataFrame:
    """Replay one slice, returning a row per decision and a ``balance`` row per ``account`` used by a later slice."""
    sorted_legs = (
        legs.repartition("cluster")
        .sortWithinPartitions("cluster", *_LEG_ORDER)
        .select(*_Leg._fields)
    )
    return materialize(
        sorted_legs.mapInArrow(partial(_replay, number=number), _OUTCOME)
    )


class _Leg(NamedTuple):
    cluster: int
    call_id: int
    accepted: bool | None
    account: str
    opening: int
    delta: int
    need: int | None
    needed_until: int


def _replay(batches: Iterator[pa.RecordBatch], number: int) -> Iterator[pa.RecordBatch]:
    legs = itertools.chain.from_iterable(
        map(_Leg, *batch.to_pydict().values()) for batch in batches
    )
    clusters = itertools.groupby(legs, attrgetter("cluster"))
    outcomes = itertools.chain.from_iterable(
        _replay_cluster_in_order(cluster, number) for _, cluster in clusters
    )
    while chunk := list(itertools.islice(outcomes, _VERDICTS_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(chunk, _ARROW_OUTCOME)


def _replay_cluster_in_order(cluster: Iterator[_Leg], number: int) -> Iterator[dict]:
    net_change, carry_forward = defaultdict(int), {}
    for call_id, group in itertools.groupby(cluster, attrgetter("call_id")):
        legs = list(group)
        accepted = legs[0].accepted
        if accepted is None:
            accepted = all(
                leg.need is None or leg.opening + net_change[leg.account] >= leg.need
                for leg in legs
            )
            yield {"call_id": call_id, "replayed": accepted}
        for leg in legs:
            net_change[leg.account] += leg.delta if accepted else 0
            if leg.needed_until > number:
                carry_forward[leg.account] = leg
    for account, leg in carry_forward.items():
        yield {
            "account": account,
            "balance": leg.opening + net_change[account],
            "needed_until": leg.needed_until,
        }
