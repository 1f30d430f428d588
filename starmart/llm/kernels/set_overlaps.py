"""Compute pairwise set intersection sizes between the two sides of a tile using an inverted index."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starmart.llm.kernels.arrays import concat_ranges, union_components

# Above this many pairs, an element is cheaper to count by matrix multiplication than by scanning its posting list.
_DENSE_PAIRS = 64
_DENSE_COLUMNS = 2048


def link_sets(threshold: Fraction, left: pa.Table, right: pa.Table) -> pa.Table:
    """Return edges ``(a, b)`` with the same connected components as a Jaccard similarity join of the two tables."""
    overlaps = _count_overlaps(
        left["shared"].combine_chunks(), right["shared"].combine_chunks()
    )
    union_sizes = (
        np.add.outer(left["n_shingles"].to_numpy(), right["n_shingles"].to_numpy())
        - overlaps
    )
    src, dst = np.nonzero(
        overlaps * threshold.denominator >= union_sizes * threshold.numerator
    )

    nodes = np.concatenate([left["node"].to_numpy(), right["node"].to_numpy()])
    roots = np.arange(len(nodes))
    union_components(roots, src, dst if left is right else dst + len(left))
    return pa.table({"a": nodes, "b": nodes[roots]}).filter(nodes != nodes[roots])


def _count_overlaps(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    elements, codes = np.unique(
        np.concatenate([left.flatten(), right.flatten()]), return_inverse=True
    )
    left_codes, right_codes = np.split(codes, [len(left.flatten())])
    left_ids, right_ids = (
        pc.list_parent_indices(side).to_numpy() for side in (left, right)
    )
    left_counts, right_counts = (
        np.bincount(side, minlength=len(elements)) for side in (left_codes, right_codes)
    )
    is_dense = left_counts * right_counts > _DENSE_PAIRS

    postings = right_ids[np.argsort(right_codes)]
    posting_starts = np.cumsum(right_counts) - right_counts
    lengths = np.where(is_dense, 0, right_counts)[left_codes]
    pairs = (
        np.repeat(left_ids * len(right), lengths)
        + postings[concat_ranges(posting_starts[left_codes], lengths)]
    )
    overlaps = np.bincount(pairs, minlength=len(left) * len(right)).reshape(
        len(left), len(right)
    )

    chunk_ids, column_ids = np.divmod(
        np.where(is_dense, np.cumsum(is_dense) - 1, -1), _DENSE_COLUMNS
    )

    def build_incidence_matrix(
        chunk_id: int, num_sets: int, set_ids: np.ndarray, element_codes: np.ndarray
    ) -> np.ndarray:
        matrix = np.zeros((num_sets, _DENSE_COLUMNS), np.float32)
        in_chunk = chunk_ids[element_codes] == chunk_id
        matrix[set_ids[in_chunk], column_ids[element_codes[in_chunk]]] = 1
        return matrix

    for chunk_id in range(chunk_ids.max(initial=-1) + 1):
        left_matrix = build_incidence_matrix(chunk_id, len(left), left_ids, left_codes)
        product = (
            left_matrix
            @ build_incidence_matrix(chunk_id, len(right), right_ids, right_codes).T
        )
        overlaps += product.astype(np.int64)
    return overlaps
