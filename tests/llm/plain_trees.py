"""Naive in-memory reference implementations of the conversation trie and the Merkle tree."""

import hashlib
from collections import defaultdict


def sha256_hex(*parts: str) -> str:
    """Return the SHA-256 hex digest of the concatenated strings."""
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def group_ordered_turns(
    turns: list[tuple], tiebreaker=lambda role, text: sha256_hex(sha256_hex(role), text)
) -> dict[int, list[tuple]]:
    """Group (ID, turn, role, text) rows into an ordered list of (role, text) messages per conversation."""
    normalized_turns = [
        (conv_id, turn is not None, turn or 0, (role or "", text or ""))
        for conv_id, turn, role, text in turns
    ]
    conversations = defaultdict(list)
    for conv_id, *_, message in sorted(
        (*row[:3], tiebreaker(*row[3]), row[3])
        for row in normalized_turns
        if row[0] is not None
    ):
        conversations[conv_id].append(message)
    return dict(conversations)


def build_trie_rows(conversations: dict[int, list[tuple]]) -> list[tuple]:
    """Build one trie node row per distinct conversation prefix."""
    members = defaultdict(list)
    child_counts = defaultdict(int)
    subtree = defaultdict(list)
    for conv_id, messages in sorted(conversations.items()):
        for depth in range(len(messages) + 1):
            members[tuple(messages[:depth])].append(conv_id)
    for node in members:
        child_counts[node[:-1]] += bool(node)
        for depth in range(len(node) + 1):
            subtree[node[:depth]].append(node)
    return [
        (
            conv_ids[0],
            len(node),
            members[node[:-1]][0] if node else None,
            len(conv_ids),
            child_counts[node],
            sum(not child_counts[descendant] for descendant in subtree[node]),
            sum(
                (len(members[descendant]) - 1) * len(descendant[-1][1].encode())
                for descendant in subtree[node]
                if descendant
            ),
            sha256_hex(
                ",".join(
                    str(conv_id)
                    for conv_id in conv_ids
                    if len(conversations[conv_id]) == len(node)
                )
            ),
        )
        for node, conv_ids in members.items()
    ]


def compute_leaf_hash(row: tuple) -> str:
    """Compute the Merkle leaf hash of an (ID, source, language, length, text) row."""
    return sha256_hex(
        *(
            "-" if value is None else f"{len(str(value).encode())}:{value}"
            for value in row
        )
    )


def _compute_root_and_proof(
    nodes: list[str], index: int, fan_out: int
) -> tuple[str, list[tuple]]:
    proof = []
    while len(nodes) > 1:
        start = index - index % fan_out
        proof.append(
            ("".join(nodes[start:index]), "".join(nodes[index + 1 : start + fan_out]))
        )
        nodes, index = [
            sha256_hex(*nodes[n : n + fan_out]) for n in range(0, len(nodes), fan_out)
        ], index // fan_out
    return nodes[0], proof


def build_manifest_rows(rows: list[tuple], modify_row, fan_out: int = 3) -> list[tuple]:
    """Return each row's ID, leaf hash, subroot, root and proof, plus the root of a tree rebuilt with only that row modified."""
    groups = defaultdict(list)
    for row in sorted(
        rows, key=lambda row: (row[0] is not None, row[0] or 0, compute_leaf_hash(row))
    ):
        groups[row[1] is not None, (row[1] or "").encode()].append(row)
    groups = [groups[source_key] for source_key in sorted(groups)]
    leaves_by_group = [[compute_leaf_hash(row) for row in group] for group in groups]
    subroots = [
        _compute_root_and_proof(leaves, 0, fan_out)[0] for leaves in leaves_by_group
    ]
    result = []
    for group_index, (group, leaves) in enumerate(zip(groups, leaves_by_group)):
        root, upper_proof = _compute_root_and_proof(subroots, group_index, fan_out)
        for index, row in enumerate(group):
            subroot, proof = _compute_root_and_proof(
                [
                    *leaves[:index],
                    compute_leaf_hash(modify_row(row)),
                    *leaves[index + 1 :],
                ],
                index,
                fan_out,
            )
            new_root, _ = _compute_root_and_proof(
                [*subroots[:group_index], subroot, *subroots[group_index + 1 :]],
                0,
                fan_out,
            )
            result.append(
                (
                    row[0],
                    leaves[index],
                    subroots[group_index],
                    root,
                    proof + upper_proof,
                    new_root,
                    new_root == root,
                )
            )
    return result
