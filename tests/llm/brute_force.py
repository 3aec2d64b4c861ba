"""Brute-force reference implementations that compute the operators' expected results."""

import hashlib
import re
from collections import Counter
from fractions import Fraction
from itertools import combinations


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def windows(words: list[str], width: int) -> list[tuple]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def shingles(words: list[str], width: int) -> frozenset:
    return frozenset(windows(words, min(width, len(words))) if words else ())


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def compute_contamination(
    texts: list[str | None], items: list[tuple], width: int
) -> list[tuple[int, set[int], list[str]]]:
    """Return each text's word count, matched word positions and matching benchmark item IDs."""
    item_ids_by_window = {}
    for item_id, text in items:
        for window in shingles(tokenize_words(text), width):
            item_ids_by_window.setdefault(window, set()).add(item_id)
    lengths = {len(window) for window in item_ids_by_window}
    results = []
    for text in texts:
        words = tokenize_words(text)
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for start, window in enumerate(windows(words, length)):
                if window in item_ids_by_window:
                    hit_positions.update(range(start, start + length))
                    item_ids.update(item_ids_by_window[window])
        results.append((len(words), hit_positions, sorted(map(str, item_ids - {None}))))
    return results


def remove_repeated_windows(texts: list[str | None], width: int) -> list[list[str]]:
    """Return the words of each text that are not covered by a repeated n-gram."""
    counts = Counter(window for text in texts for window in windows(split(text), width))
    results = []
    for words in map(split, texts):
        starts = [
            start
            for start, window in enumerate(windows(words, width))
            if counts[window] > 1
        ]
        covered_positions = {
            start + offset for start in starts for offset in range(width)
        }
        results.append(
            [
                word
                for position, word in enumerate(words)
                if position not in covered_positions
            ]
        )
    return results


def links(sets: list[frozenset], threshold: Fraction) -> list[tuple[int, int]]:
    """Return the index pairs of sets whose Jaccard similarity meets the threshold."""

    def is_similar(a: frozenset, b: frozenset) -> bool:
        overlap = len(a & b) if 2 * min(len(a), len(b)) > max(len(a), len(b)) else 0
        return overlap > 0 and Fraction(overlap, len(a) + len(b) - overlap) >= threshold

    return [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if is_similar(sets[a], sets[b])
    ]


def find_connected_groups(
    num_nodes: int, edges: list[tuple[int, int]]
) -> list[frozenset]:
    """Return the connected component of each node."""
    components = [frozenset([node]) for node in range(num_nodes)]
    for a, b in edges:
        if b not in components[a]:
            merged = components[a] | components[b]
            for node in merged:
                components[node] = merged
    return components


def find_near_duplicate_components(
    rows: list[tuple], width: int, threshold: Fraction
) -> list[tuple]:
    """Return (ID, shingle count, smallest ID in the connected component) for each (ID, text) row."""
    shingle_sets = [shingles(split(ascii_lower(text)), width) for _, text in rows]
    return [
        (
            doc_id,
            len(shingle_set),
            min(
                (rows[index][0] for index in component if rows[index][0] is not None),
                default=None,
            ),
        )
        for (doc_id, _), shingle_set, component in zip(
            rows,
            shingle_sets,
            find_connected_groups(len(rows), links(shingle_sets, threshold)),
        )
    ]
