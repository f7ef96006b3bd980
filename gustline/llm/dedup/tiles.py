"""Exact similarity verification within a tile, a bounded set of texts processed by one task."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gustline.session import register_pickle_by_value

register_pickle_by_value(__name__)


def link_tile(tile: pa.Table, cutoff: float) -> pa.Table:
    """Find connected components of texts that share an LSH bucket and meet the similarity cutoff.

    Texts with the same ``known`` label are already connected and are not compared. A component's
    ``root`` is a text with ``leads`` set, if it has one. The result has one row per non-root
    ``node``, so it is never larger than the tile.
    """
    tile = tile.sort_by([("leads", "descending"), ("node", "ascending")])
    nodes = tile["node"].to_numpy()
    buckets = (
        pc.list_flatten(tile["buckets"]).to_numpy().reshape(len(nodes), -1).T.copy()
    )
    _, first_indices, labels = np.unique(
        tile["known"].to_numpy(), return_index=True, return_inverse=True
    )
    roots = first_indices[labels]

    # Skip the largest component: every edge between components has an endpoint outside it.
    probe_ids = np.flatnonzero(roots != np.bincount(roots).argmax())
    deviation_index = _DeviationIndex(tile) if len(probe_ids) else None
    for text_id in probe_ids:
        candidates = (roots != roots[text_id]) & (buckets == buckets[:, [text_id]]).any(
            axis=0
        )
        if candidates.any():
            matches = candidates & (deviation_index.similarities(text_id) >= cutoff)
            roots_to_merge = np.append(roots[matches], roots[text_id])
            roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
    is_non_root = nodes != nodes[roots]
    return pa.table({"node": nodes[is_non_root], "root": nodes[roots][is_non_root]})


class _DeviationIndex:
    """An inverted index of each text's deviations from the tile's median vector.

    Subtracting the same vector from every text preserves distances. Near-duplicates reduce to
    sparse vectors of their edits, so comparing one with all others scans few entries.
    """

    def __init__(self, tile: pa.Table) -> None:
        shingles = np.frombuffer(b"".join(tile["shingles"].to_pylist()), np.uint64)
        weights = np.frombuffer(
            b"".join(tile["weights"].to_pylist()), np.float32
        ).astype(float)
        text_ids = np.repeat(np.arange(tile.num_rows), tile["size"].to_numpy())
        private_weights = tile["private"].to_numpy()
        self._totals = private_weights + np.bincount(text_ids, weights, tile.num_rows)

        text_ids, columns, deviations = _subtract_medians(
            text_ids, shingles, weights, tile.num_rows
        )
        features = 2 * columns + (deviations > 0)
        magnitudes = np.abs(deviations)
        self._norms = private_weights + np.bincount(text_ids, magnitudes, tile.num_rows)

        by_feature = np.argsort(features)
        self._holders = text_ids[by_feature]
        self._amounts = magnitudes[by_feature]
        list_sizes = np.bincount(features)
        self._list_sizes = list_sizes[features[by_feature]]
        self._list_ends = np.cumsum(list_sizes)[features[by_feature]]
        text_ends = np.cumsum(np.bincount(text_ids, minlength=tile.num_rows))
        self._entries = np.split(np.argsort(self._holders), text_ends[:-1])

    def similarities(self, text_id: int) -> np.ndarray:
        """Compute the exact weighted Jaccard similarity of one text to every other text."""
        entries = self._entries[text_id]
        list_sizes = self._list_sizes[entries]
        postings = np.arange(list_sizes.sum()) + np.repeat(
            self._list_ends[entries] - np.cumsum(list_sizes), list_sizes
        )
        minima = np.minimum(
            self._amounts[postings], np.repeat(self._amounts[entries], list_sizes)
        )
        overlaps = np.bincount(self._holders[postings], minima, len(self._totals))
        distances = self._norms + self._norms[text_id] - 2 * overlaps
        weight_sums = self._totals + self._totals[text_id]
        return (weight_sums - distances) / (weight_sums + distances)


def _subtract_medians(
    text_ids: np.ndarray, shingles: np.ndarray, weights: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Subtract each shingle's median weight and return nonzero entries as (text, column, value)."""
    _, columns, doc_freqs = np.unique(shingles, return_inverse=True, return_counts=True)
    majority_columns = np.flatnonzero(2 * doc_freqs > num_texts)
    is_majority = (2 * doc_freqs > num_texts)[columns]
    dense = np.zeros((num_texts, len(majority_columns)))
    dense[
        text_ids[is_majority], majority_columns.searchsorted(columns[is_majority])
    ] = weights[is_majority]
    dense -= np.sort(dense, axis=0)[num_texts // 2]
    rows, dense_columns = np.nonzero(dense)
    return (
        np.append(text_ids[~is_majority], rows),
        np.append(columns[~is_majority], majority_columns[dense_columns]),
        np.append(weights[~is_majority], dense[rows, dense_columns]),
    )
