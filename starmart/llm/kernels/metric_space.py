"""Pivot-based partitioning and cosine similarity joins for vectors.

For unit vectors, cosine similarity >= t is equivalent to Euclidean distance <= sqrt(2 - 2t), so metric bounds apply.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.kernels.arrays import list_array, union_components

# Slack added to distance bounds so that rounding error never prunes a true match.
_DISTANCE_TOLERANCE = 1e-6

# Maximum number of cosine similarities held in memory at once.
_CHUNK_ELEMENTS = 1 << 21


def chord_distance(cosine: np.ndarray | float) -> np.ndarray:
    """Return the Euclidean distance between two unit vectors with the given cosine similarity."""
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as float64, scaling each exactly by a power of two so products cannot overflow."""
    matrix = np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


class PivotCells:
    """Voronoi cells around pivots, built separately per vector dimension. A dimension without pivots has one cell."""

    def __init__(self, pivots: pa.Array, threshold: float) -> None:
        dims = pc.list_value_length(pivots).to_numpy()
        self.radius = chord_distance(threshold) + _DISTANCE_TOLERANCE
        self.pivots = {
            dim: _normalize_rows(as_matrix(pivots.filter(dims == dim)))
            for dim in set(dims.tolist())
        }

    def cells_of(self, vectors: pa.Array) -> pa.Array:
        """Return each vector's primary cell, followed by the neighboring cells it must probe."""
        dims = pc.list_value_length(vectors).to_numpy().astype(np.int64)
        primary_cells = dims << 32
        rows = [np.arange(len(vectors))]
        cells = [primary_cells]
        for dim, pivots in self.pivots.items():
            dim_rows = np.flatnonzero(dims == dim)
            chunk_size = max(_CHUNK_ELEMENTS // max(len(pivots), dim), 1)
            pivot_dists = chord_distance(pivots @ pivots.T)
            for start in range(0, len(dim_rows), chunk_size):
                chunk = dim_rows[start : start + chunk_size]
                nearest, probe_rows, probe_cells = self._place(
                    _normalize_rows(as_matrix(vectors.take(chunk))) @ pivots.T,
                    pivot_dists,
                )
                primary_cells[chunk] += nearest
                rows.append(chunk[probe_rows])
                cells.append((dim << 32) + probe_cells)
        rows = np.concatenate(rows)
        cells = np.concatenate(cells)
        order = np.argsort(rows, kind="stable")
        return list_array(
            cells[order], np.searchsorted(rows[order], np.arange(len(vectors) + 1))
        )

    def _place(
        self, cosines: np.ndarray, pivot_dists: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Assign each vector to its nearest pivot and select the other cells to probe for matches.

        If x has nearest pivot p, and a match y within radius r has nearest pivot q, the triangle inequality gives
        d(x, q) <= d(y, q) + r <= d(y, p) + r <= d(x, p) + 2r. Also, x is within r of the bisector of p and q.
        """
        nearest = cosines.argmax(axis=1)
        distances = chord_distance(cosines)
        rows, cells = np.nonzero(
            distances <= distances.min(axis=1, keepdims=True) + 2 * self.radius
        )
        primary = nearest[rows]
        near_bisector = (
            cosines[rows, primary] - cosines[rows, cells]
            <= self.radius * pivot_dists[primary, cells] + _DISTANCE_TOLERANCE
        )
        # Probe each pair of cells in one direction only, chosen by parity to balance the load.
        should_probe = (cells != primary) & (
            (primary < cells) == ((primary + cells) % 2 == 0)
        )
        return (
            nearest,
            rows[near_bisector & should_probe],
            cells[near_bisector & should_probe],
        )


def link_vectors(threshold: float, left: pa.Table, right: pa.Table) -> pa.Table:
    """Run a cosine similarity join, or self-join, on tables with ``node``, ``copies`` and ``vector`` columns.

    Returns one row per matched ``node`` rather than the pairs: ``links`` is its match count, weighted by copies, and
    ``root`` identifies its connected component within these tables.
    """
    combined = left if left is right else pa.concat_tables([left, right])
    nodes = combined["node"].to_numpy()
    copies = combined["copies"].to_numpy()
    degrees = np.zeros(len(combined), np.int64)
    roots = np.arange(len(combined))
    matrix64 = as_matrix(combined["vector"])
    matrix32 = _normalize_rows(matrix64).astype(np.float32)
    sq_norms = np.square(matrix64).sum(axis=1)
    tolerance = np.finfo(np.float32).eps * (matrix64.shape[1] + 2)

    chunk_size = max(_CHUNK_ELEMENTS // max(len(right), 1), 1)
    for start in range(0, len(left), chunk_size):
        end = min(start + chunk_size, len(left))
        right_start = start if left is right else len(left)
        # Find candidate rows and columns in single precision, then verify them in double precision.
        is_candidate = (
            matrix32[start:end] @ matrix32[right_start:].T >= threshold - tolerance
        )
        if left is right:
            is_candidate[:, : end - start] &= ~np.tri(end - start, dtype=bool)
        rows = np.flatnonzero(is_candidate.any(axis=1)) + start
        cols = np.flatnonzero(is_candidate.any(axis=0)) + right_start
        cosines = (
            matrix64[rows]
            @ matrix64[cols].T
            / np.sqrt(np.outer(sq_norms[rows], sq_norms[cols]))
        )
        is_match = (cosines >= threshold) & (rows[:, None] < cols)
        degrees[rows] += is_match @ copies[cols]
        degrees[cols] += copies[rows] @ is_match
        src, dst = np.nonzero(is_match)
        union_components(roots, rows[src], cols[dst])
    return pa.table({"node": nodes, "links": degrees, "root": nodes[roots]}).filter(
        degrees > 0
    )
