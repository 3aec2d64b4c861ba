"""Task-local shortest-path search between gates (boundary nodes) over the shortcuts of neighbouring regions."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from campusworks.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Labels are compared lexicographically on these four fields.
_COMPARISON_COLUMNS = ("cost", "hops", "last_edge", "rank")
_INTEGER_COLUMNS = (*_COMPARISON_COLUMNS[1:], "previous", "length", "region")
_MAX_CELLS_PER_BATCH = 1 << 20


class _ShortcutMatrices:
    """Adjacency matrices of one region's shortcuts, indexed by source gate (row) and target gate (column)."""

    def __init__(self, region: int, rows: pa.Table, all_gates: np.ndarray) -> None:
        self.region = region
        self.gates = rows["gate"].to_numpy()
        self.places = np.searchsorted(all_gates, self.gates)
        shape = (len(rows), len(rows))
        self.cost, (self.hops, self.last_edge, self.rank) = np.full(
            shape, np.inf
        ), np.zeros((3, *shape), np.int64)
        previous, *fields = (
            field.to_numpy() for field in pc.list_flatten(rows["shortcuts"]).flatten()
        )
        cells = (
            np.searchsorted(self.gates, previous),
            pc.list_parent_indices(rows["shortcuts"]).to_numpy(),
        )
        for matrix, values in zip(
            (self.cost, self.hops, self.last_edge, self.rank), fields
        ):
            matrix[cells] = values
        np.fill_diagonal(self.cost, np.inf)

    def improve(
        self, labels: dict[str, np.ndarray], frontier: np.ndarray, limits: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Relax the shortcuts leaving ``frontier``, update ``labels`` in place and return the updated indices.

        All inputs have one row per search. ``frontier`` has a column per region gate, the others per district gate.
        """
        search, src = np.nonzero(frontier)
        active, starts, inverse = np.unique(
            search, return_index=True, return_inverse=True
        )
        costs = labels["cost"][search, self.places[src], None] + self.cost[src]
        cells = np.ix_(active, self.places)
        bounds = np.minimum(
            np.minimum.reduceat(costs, starts),
            np.minimum(limits[cells], labels["cost"][cells]),
        )
        rows, dst = np.nonzero(costs <= bounds[inverse])
        search = search[rows]
        src = src[rows]
        gate_idx = self.places[dst]
        candidates = {
            "cost": costs[rows, dst],
            "hops": labels["hops"][search, self.places[src]] + self.hops[src, dst],
            "last_edge": self.last_edge[src, dst],
            "rank": self.rank[src, dst],
            "previous": self.gates[src],
            "length": self.hops[src, dst],
            "region": np.full(len(dst), self.region),
        }
        target_keys = search * len(self.gates) + dst
        order = np.lexsort([candidates["rank"], candidates["hops"], target_keys])
        best = order[np.diff(target_keys[order], prepend=-1) > 0]
        is_better = np.zeros(len(best), bool)
        for name in reversed(_COMPARISON_COLUMNS):
            candidate = candidates[name][best]
            current = labels[name][search[best], gate_idx[best]]
            is_better = np.where(candidate == current, is_better, candidate < current)
        best = best[is_better]
        for name, values in candidates.items():
            labels[name][search[best], gate_idx[best]] = values[best]
        return search[best], gate_idx[best]


def cross_district(overlay: pa.Table, orders: pa.Table) -> Iterator[dict]:
    """Yield the converged labels reachable from each search's ``entries`` within its cost ``limit``.

    Pruning uses the landmark (ALT) lower bound: the distance from a gate to the destination is at least
    the difference between their distances to any landmark.
    """
    overlay = overlay.sort_by("gate")
    gates, rows = np.unique(overlay["gate"].to_numpy(), return_index=True)
    landmarks = (
        pc.list_flatten(overlay["landmarks"])
        .to_numpy()
        .reshape(len(overlay), -1)[rows]
        .T.copy()
    )
    region_ids = pc.unique(overlay["own_region"]).to_pylist()
    regions = [
        _ShortcutMatrices(rid, overlay.filter(pc.field("own_region") == rid), gates)
        for rid in region_ids
    ]

    batch_size = max(
        _MAX_CELLS_PER_BATCH
        // sum(region.cost.size + len(gates) for region in regions),
        1,
    )
    for batch in orders.combine_chunks().to_batches(batch_size):
        yield _run_search_batch(
            regions, gates, batch, _compute_cost_limits(batch, landmarks)
        )


def _compute_cost_limits(orders: pa.RecordBatch, landmarks: np.ndarray) -> np.ndarray:
    """Return the maximum cost at which each search may reach each gate."""
    has_landmarks = (
        pc.list_value_length(orders["landmarks"]).fill_null(0).to_numpy() > 0
    )
    targets = (
        orders["landmarks"]
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(has_landmarks.sum(), len(landmarks), 1)
    )
    lower_bounds = np.zeros((len(orders), landmarks.shape[1]))
    lower_bounds[has_landmarks] = np.abs(landmarks - targets).max(axis=1, initial=0)
    return (
        np.minimum(orders["limit"].to_numpy(), np.finfo(float).max)[:, None]
        - lower_bounds
    )


def _run_search_batch(
    regions: list[_ShortcutMatrices],
    gates: np.ndarray,
    orders: pa.RecordBatch,
    limits: np.ndarray,
) -> dict:
    """Run a batch of searches, storing labels as search-by-gate matrices to vectorize each step."""
    shape = limits.shape
    labels = {"cost": np.full(shape, np.inf)} | {
        name: np.zeros(shape, int) for name in _INTEGER_COLUMNS
    }
    entry_gates, *fields = (
        field.to_numpy() for field in orders["entries"].flatten().flatten()
    )
    entry_cells = pc.list_parent_indices(orders["entries"]).to_numpy(), np.searchsorted(
        gates, entry_gates
    )
    for name, entry_values in zip(_COMPARISON_COLUMNS, fields):
        labels[name][entry_cells] = entry_values

    pending = np.zeros((len(regions), *shape), bool)
    pending[:, *entry_cells] = True
    while pending.any():
        for region_idx, region in enumerate(regions):
            if (frontier := pending[region_idx][:, region.places]).any():
                pending[:, *region.improve(labels, frontier, limits)] = True
            pending[region_idx] = False
    search, gate_idx = np.nonzero(labels["region"])
    search_keys = {name: orders[name].to_numpy()[search] for name in ("origin", "aim")}
    return (
        search_keys
        | {"gate": gates[gate_idx]}
        | {name: values[search, gate_idx] for name, values in labels.items()}
    )
