"""Build a trie of shared conversation prefixes and compute the tokens saved by caching each prefix.

1. Each distinct turn is dictionary-encoded as an integer, so a conversation becomes a sequence of turn ids.
2. The sequences are sorted and range-partitioned into shards with a bounded number of turns. Conversation ids
   break ties, so heavily duplicated sequences are spread across shards without skew.
3. A task builds each shard's ternary search tree (Bentley and Sedgewick, 1997) and aggregates its subtrees.
4. Only nodes on a shard's first and last sequence can span shards. Each shard also receives the two adjacent
   sequences from its neighbors to avoid double counting, so these boundary nodes can be merged by summing.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import chain, groupby, islice, takewhile
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from campusworks.llm.hot_keys import salted_join
from campusworks.operators.ordering import with_running_values
from campusworks.session import get_shuffle_partitions
from campusworks.sources.scratch import materialize, materialize_with_cleanup

_TOTAL_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_SHARD_NODE_SCHEMA = pa.schema(
    {
        **dict.fromkeys(("node", "parent"), pa.binary()),
        **dict.fromkeys(
            ("shard", "depth", "conv_id", "parent_conv_id", *_TOTAL_COLUMNS), pa.int64()
        ),
        "on_boundary": pa.bool_(),
        "ending": pa.list_(pa.int64()),
    }
)
_DIGESTS_PER_BATCH = 10_000


class PrefixTrie(NamedTuple):
    """A trie's ``nodes`` and its ``endings``, which list the conversations that end at each node.

    A node is a distinct prefix of ``depth`` turns. Its columns are the opaque ``node`` and ``parent`` ids;
    ``conv_id`` and ``parent_conv_id``, the smallest conversation id with each of those prefixes; ``n_convs``, the
    number of conversations with the node's prefix; ``n_children``; and the subtree totals ``n_leaves`` and
    ``saved_tokens``, the tokens that caching avoids reprocessing.

    ``endings`` has the ``node`` and ascending ``conv_ids``. Long lists are split across rows, ordered by ``part``.
    """

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: Column | None = None,
    id_col: str = "conv_id",
    order_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
    shard_turns: int = 50_000,
) -> PrefixTrie:
    """Build a prefix trie from a DataFrame with one row per turn. Turns are equal if their role and text match.

    ``conversations`` may list additional integer ids; those without turns belong only to the root. ``tokens``
    is the size of a turn, by default the UTF-8 byte length of its text. A task holds the ids of about
    ``shard_turns`` turns, and conversations are never split across tasks.

    A null role or text is treated as empty, and texts are compared by SHA-256 without truncation. Turns are ordered
    by ``order_col``, nulls first, then by that digest; a duplicate row counts as another turn. Rows with a null
    conversation id are ignored, as are all other columns. With no conversations the trie is empty and has no root.
    """
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in (role_col, text_col))
    n_tokens = F.coalesce(
        F.octet_length(text) if tokens is None else tokens, F.lit(0)
    ).cast("long")
    conv_id = F.col(id_col).cast("long").alias("conv_id")
    normalized_turns = turns.select(
        conv_id, F.col(order_col), role, text, n_tokens
    ).toDF("conv_id", "turn", "role", "text", "tokens")
    extra_conv_ids = (
        normalized_turns.limit(0).select("conv_id")
        if conversations is None
        else conversations.select(conv_id)
    )

    def build_partial_nodes() -> DataFrame:
        sequences = _build_turn_sequences(
            normalized_turns.dropna(subset="conv_id"), extra_conv_ids.dropna()
        )
        shards = _assign_sequence_shards(sequences, shard_turns).repartition(
            get_shuffle_partitions(turns.sparkSession), "shard"
        )
        return shards.groupBy("shard").applyInArrow(
            _build_shard_nodes, from_arrow_schema(_SHARD_NODE_SCHEMA)
        )

    partial_nodes = materialize_with_cleanup(turns.sparkSession, build_partial_nodes)
    endings = (
        partial_nodes.where(F.size("ending") > 0)
        .select("node", "shard", "ending")
        .toDF("node", "part", "conv_ids")
    )
    return PrefixTrie(_merge_boundary_nodes(partial_nodes.drop("ending")), endings)


def compute_ending_digests(endings: DataFrame) -> DataFrame:
    """Hash each node's comma-joined ``conv_ids`` into ``ends_sha256``, streaming the parts to bound memory use."""

    def hash_node(node: bytes, parts: Iterator[dict]) -> dict:
        hasher = hashlib.sha256(next(parts)["ids"].encode())
        for part in parts:
            hasher.update(f",{part['ids']}".encode())
        return {"node": node, "ends_sha256": hasher.hexdigest()}

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = chain.from_iterable(batch.to_pylist() for batch in batches)
        digests = (hash_node(*group) for group in groupby(parts, itemgetter("node")))
        while chunk := list(islice(digests, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk)

    id_strings = endings.select(
        "node",
        "part",
        F.array_join(F.col("conv_ids").cast("array<string>"), ",").alias("ids"),
    )
    sorted_parts = id_strings.repartition("node").sortWithinPartitions("node", "part")
    return sorted_parts.mapInArrow(hash_partition, "node binary, ends_sha256 string")


def _build_turn_sequences(turns: DataFrame, extra_conv_ids: DataFrame) -> DataFrame:
    """Return each conversation's ``turn_ids`` and their ``tokens``, without shuffling any text."""
    digest = F.unhex(F.sha2(F.concat(F.sha2("role", 256), "text"), 256)).alias("digest")
    hashed_turns = materialize(turns.select("conv_id", "turn", digest, "tokens"))
    dictionary = hashed_turns.groupBy("digest").agg(
        F.count("*").alias("uses"), F.max("tokens").alias("tokens")
    )
    # Sort so that a retried task assigns the same ids.
    dictionary = dictionary.sortWithinPartitions("digest").withColumn(
        "turn_id", F.monotonically_increasing_id()
    )
    salt_key = F.struct("conv_id", "turn")
    encoded = salted_join(
        hashed_turns.drop("tokens"),
        materialize(dictionary),
        ["digest"],
        F.col("uses"),
        salt_key,
    )
    steps = encoded.select(
        "conv_id", F.struct("turn", "digest", "turn_id", "tokens").alias("step")
    )
    steps = steps.unionByName(extra_conv_ids, allowMissingColumns=True).groupBy(
        "conv_id"
    )
    steps = steps.agg(F.sort_array(F.collect_list("step")).alias("steps"))
    return materialize(
        steps.select(
            "conv_id", F.col("steps.turn_id").alias("turn_ids"), "steps.tokens"
        )
    )


def _assign_sequence_shards(sequences: DataFrame, shard_turns: int) -> DataFrame:
    """Assign each sequence a ``home`` shard, and replicate each shard's first and last to the adjacent ``shard``."""
    weight = F.size("turn_ids").cast("long") + 1
    total_weight = sequences.agg(F.sum(weight)).first()[0] or 1
    shard_size = min(
        shard_turns,
        math.ceil(total_weight / get_shuffle_partitions(sequences.sparkSession)),
    )
    with_offsets = with_running_values(
        sequences,
        ["turn_ids", "conv_id"],
        sums={"start": weight},
        latest={"previous": weight},
    )

    def get_shard(offset: Column) -> Column:
        return F.when(offset < total_weight, F.floor(offset / shard_size))

    start = F.col("start")
    shards = F.array(
        get_shard(start - F.col("previous")),
        get_shard(start),
        get_shard(start + weight),
    )
    shard = F.explode(F.array_distinct(F.array_compact(shards))).alias("shard")
    return with_offsets.select(
        *sequences.columns, get_shard(start).alias("home"), shard
    )


def _merge_boundary_nodes(partial_nodes: DataFrame) -> DataFrame:
    """Sum each boundary node's partial totals, and propagate its minimum ``conv_id`` to its children in each shard."""
    boundary_nodes = partial_nodes.where("on_boundary")
    min_exprs = [F.min(name).alias(name) for name in ("shard", "conv_id")]
    sum_exprs = [F.sum(n).alias(n) for n in _TOTAL_COLUMNS]
    merged = materialize(
        boundary_nodes.groupBy("node", "parent", "depth").agg(*min_exprs, *sum_exprs)
    )
    parents = boundary_nodes.select("node", "shard").join(
        merged.select("node", "conv_id"), "node"
    )
    nodes = partial_nodes.where(~F.col("on_boundary")).unionByName(
        merged, allowMissingColumns=True
    )
    nodes = nodes.join(
        parents.toDF("parent", "shard", "merged_conv_id"), ["parent", "shard"], "left"
    )
    parent_conv_id = F.coalesce("merged_conv_id", "parent_conv_id").alias(
        "parent_conv_id"
    )
    return nodes.select(
        "node", "parent", "conv_id", "depth", parent_conv_id, *_TOTAL_COLUMNS
    )


@dataclass(slots=True, eq=False)
class _Node:
    """A trie node. ``lower`` and ``higher`` point to siblings, and ``below`` to the search tree of its children."""

    turn_id: int
    tokens: int
    lower: "_Node | None" = None
    below: "_Node | None" = None
    higher: "_Node | None" = None
    ending: list[int] = field(default_factory=list)
    began_earlier: bool = False
    goes_on: bool = False


def _insert_sequence(
    root: _Node, turn_ids: Sequence[int], tokens: Sequence[int]
) -> list[_Node]:
    """Insert a sequence, creating any missing nodes, and return its path from the root."""
    path = [root]
    for turn_id, n_tokens in zip(turn_ids, tokens):
        prev_node, link = path[-1], "below"
        while (node := getattr(prev_node, link)) and node.turn_id != turn_id:
            prev_node = node
            link = "lower" if turn_id < node.turn_id else "higher"
        if node is None:
            setattr(prev_node, link, node := _Node(turn_id, n_tokens))
        path.append(node)
    return path


def _balanced_insertion_order(count: int) -> Iterator[int]:
    """Yield the indices of a sorted list in an insertion order that keeps the search trees balanced."""
    spans = [(0, count)]
    while spans:
        low, high = spans.pop()
        if low < high:
            yield (middle := (low + high) // 2)
            spans += [(middle + 1, high), (low, middle)]


def _build_search_tree(conversations: list[dict]) -> _Node:
    """Build a ternary search tree from conversations sorted by sequence and id."""
    root = _Node(0, 0)
    sequence_groups = [
        list(group) for _, group in groupby(conversations, itemgetter("turn_ids"))
    ]
    for group in map(
        sequence_groups.__getitem__, _balanced_insertion_order(len(sequence_groups))
    ):
        _insert_sequence(root, group[0]["turn_ids"], group[0]["tokens"])[-1].ending = [
            row["conv_id"] for row in group
        ]
    return root


def _common_prefix_nodes(
    root: _Node, local_row: dict, adjacent_row: dict
) -> list[_Node]:
    pairs = takewhile(
        lambda pair: pair[0] == pair[1],
        zip(local_row["turn_ids"], adjacent_row["turn_ids"]),
    )
    return _insert_sequence(
        root, [turn_id for turn_id, _ in pairs], local_row["tokens"]
    )


def _build_shard_nodes(table: pa.Table) -> pa.Table:
    rows = sorted(table.to_pylist(), key=itemgetter("turn_ids", "conv_id"))
    shard = table["shard"][0].as_py()
    local_rows = [row for row in rows if row["home"] == shard]
    root = _build_search_tree(local_rows)
    if rows[0]["home"] < shard:
        for node in _common_prefix_nodes(root, local_rows[0], rows[0]):
            node.began_earlier = True
    if rows[-1]["home"] > shard:
        for node in _common_prefix_nodes(root, local_rows[-1], rows[-1]):
            node.goes_on = True
    return pa.Table.from_pylist(
        _accumulate_totals(_traverse_top_down(root, shard)), _SHARD_NODE_SCHEMA
    )


def _traverse_top_down(
    root: _Node, shard: int
) -> list[tuple[_Node, dict, dict | None]]:
    """Return ``(node, row, parent_row)`` for every node, parents first, with each row's totals set to zero."""
    visited, stack = [], [(root, None)]
    while stack:
        node, parent_row = stack.pop()
        parent_id = parent_row and parent_row["node"]
        row = dict.fromkeys(_TOTAL_COLUMNS, 0) | {
            "node": hashlib.blake2b(
                (parent_id or b"") + node.turn_id.to_bytes(8), digest_size=16
            ).digest(),
            "parent": parent_id,
            "shard": shard,
            "depth": parent_row["depth"] + 1 if parent_row else 0,
            "conv_id": node.ending[0] if node.ending else math.inf,
            "on_boundary": node.began_earlier or node.goes_on,
            "ending": node.ending,
        }
        visited.append((node, row, parent_row))
        stack += [
            link
            for link in (
                (node.lower, parent_row),
                (node.higher, parent_row),
                (node.below, row),
            )
            if link[0]
        ]
    return visited


def _accumulate_totals(visited: list[tuple[_Node, dict, dict | None]]) -> list[dict]:
    """Aggregate totals into the rows bottom-up.

    A node is counted as a child, and its turn as uncached, only in the first shard that contains it. Conversations
    that end at a node sort before those that continue, so only its last shard can determine whether it is a leaf.
    """
    for node, row, parent_row in reversed(visited):
        is_first_shard = not node.began_earlier
        row["n_convs"] += len(node.ending)
        row["n_leaves"] += node.below is None and not node.goes_on
        row["saved_tokens"] += (row["n_convs"] - is_first_shard) * node.tokens
        if parent_row:
            parent_row["conv_id"] = min(parent_row["conv_id"], row["conv_id"])
            parent_row["n_children"] += is_first_shard
            for name in ("n_convs", "n_leaves", "saved_tokens"):
                parent_row[name] += row[name]
    for _, row, parent_row in visited:
        row["parent_conv_id"] = parent_row and parent_row["conv_id"]
    return [row for _, row, _ in visited]
