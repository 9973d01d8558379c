"""BM25 term weights and an inverted index with block-max WAND threshold search."""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from parcelloom.llm.arrays import slice_by_cost, run_indices, ranges, run_starts
from parcelloom.operators.joins import with_group_totals

_BOUNDS_PER_BATCH = 1 << 16
_ROUNDING_TOLERANCE = 1e-9

Matches = tuple[np.ndarray, np.ndarray, np.ndarray]


def bm25_weights(
    terms_df: DataFrame,
    entry_keys: Sequence[str],
    num_entries: int,
    mean_length: float,
    k1: float = 1.2,
    b: float = 0.75,
) -> DataFrame:
    """Compute the normalized BM25 `weight` of each `term` in each index entry.

    `terms_df` has one row per term occurrence, and entries are expected to be short. A weight is
    the term's BM25 score divided by the entry's score against itself. Each entry's weights
    therefore sum to 1, so one threshold works regardless of entry length or term rarity.
    """
    counts_df = terms_df.groupBy(*entry_keys, "term").count()
    counts_df = with_group_totals(counts_df, "term", F.count("*").alias("holders"))
    window = Window.partitionBy(*entry_keys)
    tf = F.col("count")
    doc_freq = F.col("holders")
    idf = F.log1p((num_entries - doc_freq + 0.5) / (doc_freq + 0.5))
    length_norm = k1 * (1 - b + b * F.sum(tf).over(window) / mean_length)
    scored_df = counts_df.withColumn("score", idf * tf * (k1 + 1) / (tf + length_norm))
    weight = F.col("score") / F.sum("score").over(window)
    return scored_df.select(*entry_keys, "term", weight.alias("weight"))


class BlockMaxIndex:
    """Inverted index storing each term's maximum weight per `block_size` consecutive entries.

    All posting lists share the same block boundaries. Block maxima can therefore be summed for many
    queries at once to find the few blocks that can reach the threshold, and WAND scans only those
    (Dimopoulos et al., "A Candidate Filtering Mechanism for Fast Top-k Query Processing", 2013).
    """

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        weights: np.ndarray,
        block_size: int = 8,
    ):
        self.terms, term_ids = np.unique(terms, return_inverse=True)
        self._block_count = int(entries.max()) // block_size + 1
        postings = term_ids * self._block_count * block_size + entries
        order = np.argsort(postings)
        self._postings = postings[order]
        self._entries = entries[order]
        self._weights = weights[order]
        starts = run_starts(self._postings // block_size)
        self._block_bounds = np.append(starts, len(order))
        self._block_numbers = self._entries[starts] // block_size
        self._block_maxima = np.maximum.reduceat(self._weights, starts)
        self._first_block = run_starts(term_ids[order][starts])
        self._list_blocks = np.diff(self._first_block, append=len(starts))
        self._list_maxima = np.maximum.reduceat(self._block_maxima, self._first_block)

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> Iterator[Matches]:
        """Yield batches of (query, entry, score) for all pairs scoring at least `threshold`.

        `queries` and `terms` are parallel arrays of query IDs and indices into `self.terms`. The
        pairs must be distinct and sorted by ascending query ID.
        """
        threshold -= _ROUNDING_TOLERANCE
        is_candidate = (np.bincount(queries, self._list_maxima[terms]) >= threshold)[
            queries
        ]
        queries = queries[is_candidate]
        terms = terms[is_candidate]
        starts = run_starts(queries)
        bounds = np.append(starts, len(queries))
        costs = np.add.reduceat(self._list_blocks[terms], starts) + self._block_count
        for batch in slice_by_cost(costs, _BOUNDS_PER_BATCH):
            offsets = bounds[batch.start : batch.stop + 1]
            cells, blocks = self._live_blocks(
                np.diff(offsets), terms[offsets[0] : offsets[-1]], threshold
            )
            for cell, entry, score in self._wand(cells, blocks, threshold):
                yield queries[offsets[cell // self._block_count]], entry, score

    def _live_blocks(
        self, query_sizes: np.ndarray, terms: np.ndarray, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the cells whose summed block maxima reach `threshold`, with their posting blocks.

        A cell encodes a (query, block number) pair.
        """
        sizes = self._list_blocks[terms]
        blocks = ranges(self._first_block[terms], sizes)
        cells = np.repeat(run_indices(query_sizes) * self._block_count, sizes)
        cells += self._block_numbers[blocks]
        live = np.flatnonzero(
            (np.bincount(cells, self._block_maxima[blocks]) >= threshold)[cells]
        )
        return cells[live], blocks[live]

    def _wand(
        self, cells: np.ndarray, blocks: np.ndarray, threshold: float
    ) -> Iterator[Matches]:
        """Run WAND with one cursor per posting block, vectorized across all cells."""
        cursors = self._block_bounds[blocks]
        while len(cursors):
            order = np.lexsort((self._entries[cursors], cells))
            cells = cells[order]
            blocks = blocks[order]
            cursors = cursors[order]
            entries = self._entries[cursors]
            starts = run_starts(cells)
            cell_idx = run_indices(np.diff(starts, append=len(cells)))

            # The pivot is the first entry at which the cumulative block maxima reach the threshold.
            # Capping large maxima leaves the pivot unchanged and keeps the cumulative sum precise.
            maxima = np.minimum(self._block_maxima[blocks], 2 * abs(threshold))
            cumulative = np.cumsum(maxima)
            eligible = cumulative - (cumulative - maxima)[starts][cell_idx] >= threshold
            pivots = np.minimum.reduceat(
                np.where(eligible, entries, entries.max()), starts
            )
            active = np.logical_or.reduceat(eligible, starts)[cell_idx]

            # Earlier entries cannot reach the threshold, so skip to the pivot and score it.
            targets = self._postings[cursors] + pivots[cell_idx] - entries
            cursors = np.maximum(cursors, np.searchsorted(self._postings, targets))
            on_pivot = active & (self._postings.take(cursors, mode="clip") == targets)
            scores = np.bincount(
                cell_idx[on_pivot], self._weights[cursors[on_pivot]], len(starts)
            )
            is_match = scores >= threshold
            yield cells[starts][is_match], pivots[is_match], scores[is_match]

            cursors += on_pivot
            active &= cursors < self._block_bounds[blocks + 1]
            cells = cells[active]
            blocks = blocks[active]
            cursors = cursors[active]
