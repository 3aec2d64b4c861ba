"""An Aho-Corasick automaton over integer symbols, stored in flat arrays using 16 bytes per state.

States are numbered breadth-first, ordered by (parent, symbol). A single sorted array of those pairs
therefore encodes the whole trie: the index of each pair is its target state.
"""

from dataclasses import dataclass

import numpy as np

UNKNOWN = NO_PATTERN = -1
_ROOT_STATE = 0
_SYMBOLS_PER_LANE = 96


@dataclass(frozen=True)
class Automaton:
    """Lookup tables for Aho-Corasick pattern matching.

    Attributes:
        edge: Incoming edge of each state, as a packed (parent, symbol) pair.
        fallback: Failure link of each state.
        longest: ID of the longest pattern ending at each state.
        from_root: Transition from the root state for each symbol.
        width: Length of each pattern.
        shorter: For each pattern, the ID of the longest pattern that is a proper suffix of it.
    """

    edge: np.ndarray
    fallback: np.ndarray
    longest: np.ndarray
    from_root: np.ndarray
    width: np.ndarray
    shorter: np.ndarray

    def scan(self, symbols: np.ndarray) -> np.ndarray:
        """Return the ID of the longest pattern ending at each position. ``UNKNOWN`` symbols never match.

        A state depends only on a window as long as the longest pattern, so the input is split into lanes
        for a vectorised scan. Each lane overlaps the previous one to catch matches that span a boundary.
        """
        overlap = int(self.width.max(initial=1)) - 1
        lane_length = max(_SYMBOLS_PER_LANE, 4 * overlap)
        num_lanes = len(symbols) // lane_length + 1
        padded = np.pad(
            symbols,
            (overlap, num_lanes * lane_length - len(symbols)),
            constant_values=UNKNOWN,
        )
        states = np.full(num_lanes, _ROOT_STATE)
        state_history = []
        for step in range(overlap + lane_length):
            states = _advance_states(
                states,
                padded[step::lane_length][:num_lanes],
                self.edge,
                self.fallback,
                self.from_root,
            )
            state_history.append(states)
        return self.longest[
            np.column_stack(state_history[overlap:]).ravel()[: len(symbols)]
        ]


def build_automaton(
    symbols: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> tuple[Automaton, np.ndarray]:
    """Build an automaton from the spans of ``symbols`` given by ``starts`` and positive ``lengths``.

    Return the automaton and the pattern ID of each span.
    """
    edges = np.empty(lengths.sum() + 1, np.int64)
    failure_links = np.zeros(lengths.sum() + 1, np.int32)
    # The extra last entry maps UNKNOWN (index -1) to the root state.
    root_transitions = np.full(symbols.max(initial=0) + 2, _ROOT_STATE)
    edges[_ROOT_STATE], span_states, levels, num_states = (
        -1,
        np.full(len(starts), _ROOT_STATE),
        [],
        1,
    )
    for depth in range(lengths.max(initial=0)):
        active = np.flatnonzero(lengths > depth)
        new_edges, inverse = np.unique(
            span_states[active] << 32 | symbols[starts[active] + depth],
            return_inverse=True,
        )
        level, span_states[active] = (
            slice(num_states, num_states + len(new_edges)),
            num_states + inverse,
        )
        if depth:
            failure_links[level] = _advance_states(
                failure_links[new_edges >> 32],
                new_edges & 0xFFFFFFFF,
                edges[:num_states],
                failure_links,
                root_transitions,
            )
        else:
            root_transitions[new_edges] = np.arange(level.start, level.stop)
        edges[level], num_states = new_edges, level.stop
        levels.append(level)

    final_states, first_span_indices, pattern_ids = np.unique(
        span_states, return_index=True, return_inverse=True
    )
    longest_match = np.full(num_states, NO_PATTERN, np.int32)
    longest_match[final_states] = np.arange(len(final_states))
    for level in levels:
        longest_match[level] = np.where(
            longest_match[level] == NO_PATTERN,
            longest_match[failure_links[level]],
            longest_match[level],
        )
    output_links = longest_match[failure_links[final_states]]
    return (
        Automaton(
            edges[:num_states],
            failure_links[:num_states],
            longest_match,
            root_transitions,
            lengths[first_span_indices],
            output_links,
        ),
        pattern_ids,
    )


def _advance_states(
    states: np.ndarray,
    symbols: np.ndarray,
    edges: np.ndarray,
    failure_links: np.ndarray,
    root_transitions: np.ndarray,
) -> np.ndarray:
    """Advance each state by its symbol, following failure links until an edge matches or the root is reached."""
    next_states = root_transitions[symbols]
    pending = np.flatnonzero((states != _ROOT_STATE) & (symbols != UNKNOWN))
    states = states[pending]
    while len(pending):
        edge_keys = states.astype(np.int64) << 32 | symbols[pending]
        edge_indices = np.searchsorted(edges, edge_keys, "right") - 1
        has_edge = edges[edge_indices] == edge_keys
        states = failure_links[states]
        next_states[pending[has_edge]] = edge_indices[has_edge]
        should_retry = ~has_edge & (states != _ROOT_STATE)
        pending = pending[should_retry]
        states = states[should_retry]
    return next_states
