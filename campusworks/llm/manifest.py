"""A dataset manifest stored as a persistent Merkle tree, with a separate version for each changed row.

Each row is a leaf. The leaves of a group, such as a source, are hashed into its subroot, and the subroots into the
root. The tree is partitioned into aligned *blocks* of a few levels. The block roots of one tier are the leaves of
the next, so no task ever holds more than one block of a group.

Versions use path copying: each copies the ancestors of its leaf and shares all other nodes with the original tree
(Driscoll, Sarnak, Sleator and Tarjan, 1989). The task that holds the leaf's block copies the path within it.
Versions are never shuffled to upper blocks, since they would all converge on the root. Instead, each block
receives its Merkle proof and computes the rest of each version's path locally.
"""

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from campusworks.llm.arrays import map_texts
from campusworks.operators.joins import union_all
from campusworks.operators.ordering import with_running_values
from campusworks.session import get_shuffle_partitions
from campusworks.sources.scratch import materialize

DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_DIGEST_LENGTH = 64
_PROOF_TYPE = pa.list_(pa.struct({"before": pa.string(), "after": pa.string()}))
_PATHS_TYPE = pa.list_(
    pa.struct({"proof": _PROOF_TYPE, "copies": pa.list_(pa.string())})
)
# A block's proof paths are roughly 20 times the size of its digests.
_DIGEST_BYTES_PER_SLICE = 1 << 16


def leaf_digest(fields: Sequence[str | Column] = DOCUMENT_FIELDS) -> Column:
    """Return the SHA-256 of the fields, each encoded as ``<UTF-8 byte length>:<text>``, or ``-`` if null."""
    texts = [
        (F.col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    length_prefixed = [
        F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
        for text in texts
    ]
    return F.sha2(
        F.concat(*(F.coalesce(text, F.lit("-")) for text in length_prefixed)), 256
    )


def compute_root_from_proof(leaf: Column, proof: Column) -> Column:
    """Compute the Merkle root from a leaf and its proof. This is all a consumer needs to verify a row."""
    return F.aggregate(proof, leaf, _parent_digest)


def _parent_digest(child: Column, step: Column) -> Column:
    return F.sha2(F.concat(step.before, child, step.after), 256)


@dataclass(frozen=True)
class Manifest:
    """The lowest tier of a Merkle tree. ``blocks`` holds each block's ``members`` and the ``proof`` of its root."""

    blocks: DataFrame
    fields: Sequence[str]
    id_col: str
    group_col: str
    fan_out: int

    def versions(self, edits: DataFrame) -> DataFrame:
        """Create a version of the tree for every row whose ``leaf`` has a different ``new_leaf`` in ``edits``.

        Returns each row's id, group, ``leaf``, ``subroot``, ``root`` and ``proof``. The proof lists the sibling
        digests ``before`` and ``after`` the path at each level, which are also the nodes that the version shares
        with the original. ``copied_nodes`` holds the version's new nodes, from its leaf up to ``folded_root``.
        An unchanged row has none and is ``verified``. If a leaf has several edits, the smallest digest is used.
        """
        edits = (
            edits.where(F.col("leaf") != F.col("new_leaf"))
            .groupBy("leaf")
            .agg(F.min("new_leaf").alias("new_leaf"))
        )
        return self._versions(self._leaves().join(materialize(edits), "leaf"))

    def audit(self, snapshot: DataFrame) -> DataFrame:
        """Like ``versions``, but derive the edits from rows changed or deleted in a later ``snapshot`` of the dataset.

        A changed row's new leaf is the smallest digest with the same id. A deleted row gets the empty string's digest.
        """
        current_leaves = materialize(
            snapshot.select(
                F.col(self.id_col).alias("id"), leaf_digest(self.fields).alias("leaf")
            )
        )
        new_leaf_by_id = current_leaves.groupBy("id").agg(
            F.min("leaf").alias("new_leaf")
        )
        changed = (
            self._leaves()
            .join(current_leaves.select("leaf").distinct(), "leaf", "left_anti")
            .join(new_leaf_by_id, "id", "left")
        )
        return self._versions(
            changed.fillna({"new_leaf": hashlib.sha256().hexdigest()})
        )

    def _leaves(self) -> DataFrame:
        members = self.blocks.select(
            "tree", "block", F.posexplode("members").alias("place", "member")
        )
        return members.select(
            "tree", "block", "place", "member.id", F.col("member.digest").alias("leaf")
        )

    def _versions(self, changed: DataFrame) -> DataFrame:
        edits = changed.groupBy("tree", "block").agg(
            F.collect_list(F.struct("place", "new_leaf")).alias("edits")
        )
        blocks = self.blocks.repartition(
            get_shuffle_partitions(changed.sparkSession), "tree", "block"
        )
        leaves = _explode_members(
            blocks.join(edits, ["tree", "block"], "left"), self.fan_out, F.col("edits")
        )

        def append_parent_digest(path: Column, step: Column) -> Column:
            return F.array_append(path, _parent_digest(F.element_at(path, -1), step))

        block_path = F.col("copies")
        full_path = F.when(
            F.size(block_path) > 0,
            F.aggregate("upper_proof", block_path, append_parent_digest),
        ).otherwise(block_path)
        folded_root = F.coalesce(F.try_element_at("copied_nodes", F.lit(-1)), "root")
        return leaves.withColumn("copied_nodes", full_path).select(
            F.col("member.id").alias(self.id_col),
            F.col("tree.name").alias(self.group_col),
            F.col("member.digest").alias("leaf"),
            "subroot",
            "root",
            "proof",
            "copied_nodes",
            folded_root.alias("folded_root"),
            (folded_root == F.col("root")).alias("verified"),
        )


def build_manifest(
    rows: DataFrame,
    fields: Sequence[str] = DOCUMENT_FIELDS,
    id_col: str = "doc_id",
    group_col: str = "source",
    fan_out: int = 3,
    block_levels: int = 5,
) -> Manifest:
    """Build a Merkle tree over the ``leaf_digest`` of each row's ``fields``. Only digests are shuffled.

    Each group's leaves are sorted by id. Every ``fan_out`` consecutive nodes get a parent, the SHA-256 of their
    concatenated hex digests, as does any remainder, even a single node. This repeats until only the subroot is
    left. The subroots, sorted by group, are combined into the root in the same way. ``block_levels`` does not
    affect any digest.

    Null ids and the null group sort first, and ties on id are broken by leaf digest. Duplicate rows become separate
    leaves. Null and empty fields hash differently, and texts are never truncated. Empty input has no leaves and
    no root. Columns other than the fields, the id and the group are ignored.
    """
    if fan_out < 2 or block_levels < 1:
        raise ValueError(
            "A tree needs a fan-out of at least 2, and blocks of at least one level."
        )
    build_tiers = partial(_build_tiers, fan_out=fan_out, block_levels=block_levels)
    # Wrap the group in a struct to make joins on it null-safe.
    leaves = rows.select(
        F.struct(F.col(group_col).alias("name")), F.col(id_col), leaf_digest(fields)
    )
    lower_tiers = build_tiers(leaves.toDF("tree", "id", "digest"))

    subroots = union_all(
        tier.where("is_top").select(F.col("tree").alias("id"), "digest")
        for tier in lower_tiers
    )
    upper_tiers = build_tiers(subroots.withColumn("tree", F.lit(0)))
    root = upper_tiers[-1].select(
        "tree", F.array().cast(from_arrow_type(_PROOF_TYPE)), "digest", "digest"
    )
    groups = _explode_members(
        _propagate_proofs(
            upper_tiers, root.toDF("tree", "proof", "subroot", "root"), fan_out
        ),
        fan_out,
    )
    subroots = groups.select("member.id", "proof", "member.digest", "root").toDF(
        "tree", "proof", "subroot", "root"
    )
    return Manifest(
        materialize(_propagate_proofs(lower_tiers, materialize(subroots), fan_out)),
        fields,
        id_col,
        group_col,
        fan_out,
    )


def _build_tiers(nodes: DataFrame, fan_out: int, block_levels: int) -> list[DataFrame]:
    """Build the tiers of blocks bottom-up over each ``tree``'s nodes, ordered by ``id`` and ``digest``.

    Every block other than a tree's root block has full height, even if it has a single member.
    """

    def compute_block_roots(digests: pa.Array, heights: pa.Array) -> pa.Array:
        blocks = zip(digests.to_pylist(), heights.to_pylist())
        return pa.array(
            [_build_merkle_tree(*block, fan_out).digest for block in blocks],
            pa.string(),
        )

    nodes = with_running_values(
        materialize(nodes),
        ["id", "digest"],
        sums={"position": F.lit(1)},
        group=["tree"],
    )
    tiers = []
    n_partitions = get_shuffle_partitions(nodes.sparkSession)
    while not tiers or not nodes.isEmpty():
        nodes = nodes.withColumn(
            "block", F.floor(F.col("position") / fan_out**block_levels)
        )
        # Only a tree's first block can be its root block. Joining on the block too avoids skew on large trees.
        first_blocks = nodes.groupBy("tree").agg(
            F.min("block").alias("block"), (F.max("block") == 0).alias("is_top")
        )
        members = F.sort_array(
            F.collect_list(F.struct("position", "id", "digest"))
        ).alias("members")
        blocks = (
            nodes.repartition(n_partitions, "tree", "block")
            .groupBy("tree", "block")
            .agg(members)
        )
        blocks = blocks.join(first_blocks, ["tree", "block"], "left").fillna(
            {"is_top": False}
        )
        blocks = blocks.withColumn(
            "height", F.when(F.col("is_top"), 0).otherwise(block_levels)
        )
        block_root = map_texts(
            compute_block_roots,
            "string",
            F.array_join("members.digest", ""),
            F.col("height"),
        )
        tiers.append(materialize(blocks.withColumn("digest", block_root)))
        nodes = (
            tiers[-1]
            .where(~F.col("is_top"))
            .selectExpr("tree", "block AS position", "block AS id", "digest")
        )
    return tiers


def _propagate_proofs(
    tiers: list[DataFrame], tree_roots: DataFrame, fan_out: int
) -> DataFrame:
    """Propagate each tree's ``proof``, ``subroot`` and ``root`` down to its blocks, and return the lowest tier."""
    root_blocks = tiers[0].where("is_top").join(tree_roots, "tree")
    if len(tiers) == 1:
        return root_blocks
    block_proofs = _explode_members(
        _propagate_proofs(tiers[1:], tree_roots, fan_out), fan_out
    )
    block_proofs = block_proofs.select(
        "tree", F.col("member.id").alias("block"), "proof", "subroot", "root"
    )
    return root_blocks.unionByName(
        tiers[0].join(block_proofs.hint("merge"), ["tree", "block"])
    )


def _explode_members(
    blocks: DataFrame, fan_out: int, edits: Column | None = None
) -> DataFrame:
    """Explode blocks into one row per ``member``, with its full ``proof`` and the node ``copies`` for its edit."""

    def compute_paths(*columns: pa.Array) -> pa.Array:
        return pa.array(
            [
                _build_proof_paths(*block, fan_out)
                for block in zip(*(column.to_pylist() for column in columns))
            ],
            _PATHS_TYPE,
        )

    edits = (
        F.lit(None).cast("array<struct<place: int, new_leaf: string>>")
        if edits is None
        else edits
    )
    inputs = F.array_join("members.digest", ""), F.col("height"), edits
    paths = map_texts(
        compute_paths,
        from_arrow_type(_PATHS_TYPE).simpleString(),
        *inputs,
        slice_bytes=_DIGEST_BYTES_PER_SLICE
    )
    member_and_path = F.inline(F.arrays_zip("members", "paths")).alias("member", "path")
    members = blocks.withColumn("paths", paths).select(
        "tree", "subroot", "root", "proof", member_and_path
    )
    proof_columns = {
        "upper_proof": F.col("proof"),
        "proof": F.concat("path.proof", "proof"),
        "copies": F.col("path.copies"),
    }
    return members.withColumns(proof_columns).drop("path")


class Node(NamedTuple):
    """An immutable subtree within a block."""

    digest: str
    height: int = 0
    children: tuple["Node", ...] = ()

    @classmethod
    def over(cls, children: Sequence["Node"]) -> "Node":
        """Create the parent node of ``children``."""
        digest = hashlib.sha256(
            "".join(child.digest for child in children).encode()
        ).hexdigest()
        return cls(digest, children[0].height + 1, tuple(children))

    def with_leaf(self, path: Sequence[int], digest: str) -> "Node":
        """Return a new version with the leaf at ``path`` replaced. All nodes outside that path are shared."""
        if not path:
            return Node(digest)
        index, children = path[0], self.children
        return Node.over(
            (
                *children[:index],
                children[index].with_leaf(path[1:], digest),
                *children[index + 1 :],
            )
        )

    def along(self, path: Sequence[int]) -> list["Node"]:
        """Return the nodes along a ``path`` of child indices, starting with this node."""
        nodes = [self]
        for index in path:
            nodes.append(nodes[-1].children[index])
        return nodes

    def proofs(self) -> list[list[dict]]:
        """Return the Merkle proof of each leaf in this subtree: the sibling digests from the leaf up to this node."""
        digests = [child.digest for child in self.children]
        proofs = []
        for index, child in enumerate(self.children):
            step = {
                "before": "".join(digests[:index]),
                "after": "".join(digests[index + 1 :]),
            }
            proofs += [[*proof, step] for proof in child.proofs()]
        return proofs or [[]]


def _build_merkle_tree(digests: str, min_height: int, fan_out: int) -> Node:
    nodes = [
        Node(digests[start : start + _DIGEST_LENGTH])
        for start in range(0, len(digests), _DIGEST_LENGTH)
    ]
    while len(nodes) > 1 or nodes[0].height < min_height:
        nodes = [
            Node.over(nodes[start : start + fan_out])
            for start in range(0, len(nodes), fan_out)
        ]
    return nodes[0]


def _build_proof_paths(
    digests: str, min_height: int, edits: list[dict] | None, fan_out: int
) -> list[dict]:
    root = _build_merkle_tree(digests, min_height, fan_out)
    paths = [{"proof": proof, "copies": []} for proof in root.proofs()]
    for edit in edits or ():
        leaf_path = [
            edit["place"] // fan_out**level % fan_out
            for level in reversed(range(root.height))
        ]
        new_root = root.with_leaf(leaf_path, edit["new_leaf"])
        paths[edit["place"]]["copies"] = [
            node.digest for node in reversed(new_root.along(leaf_path))
        ]
    return paths
