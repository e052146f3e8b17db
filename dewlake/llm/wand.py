"""Threshold search over an inverted index using block-max WAND (Ding and Suel, 2011).

Blocks are fixed ranges of entry ids, as in Dimopoulos, Nepomnyachiy and Suel (2013). The block maxima for a whole
batch of queries can then be summed at once to find the few live blocks, and the WAND cursors scan only those. The
search is exact: it returns precisely the entries whose score reaches their threshold.
"""

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pandas as pd

from dewlake.llm.arrays import (
    sizes_to_offsets,
    distinct,
    sizes_to_segment_ids,
    concat_ranges,
    run_starts,
)

_BLOCK_ENTRIES = 4
_MAXIMA_AT_ONCE = 1 << 20
_QUANTIZATION_STEPS = 1 << 12
_ROUNDING_TOLERANCE = 1e-9


class BlockMaxIndex:
    """An inverted index of `(term, entry, impact)` postings. A score sums the impacts of the distinct matching terms.

    Entry ids start at 0, and each entry's impacts sum to at most 1. `threshold` is a scalar or one value per entry.
    """

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        impacts: np.ndarray,
        threshold: float | np.ndarray,
    ) -> None:
        order = np.lexsort((entries, terms))
        terms = terms[order]
        self.entries = entries[order]
        self.impacts = impacts[order]
        self.thresholds = (
            np.broadcast_to(threshold, self.entries.max(initial=-1) + 1)
            - _ROUNDING_TOLERANCE
        )
        self.block_thresholds = np.minimum.reduceat(
            self.thresholds, np.arange(0, len(self.thresholds), _BLOCK_ENTRIES)
        )
        self.vocabulary = pd.Index(terms[run_starts(terms)])
        self.list_bounds = np.append(run_starts(terms), len(terms))
        self.blocks = int(self.entries.max(initial=0)) // _BLOCK_ENTRIES + 1

        term_block_keys = (
            sizes_to_segment_ids(np.diff(self.list_bounds)) * self.blocks
            + self.entries // _BLOCK_ENTRIES
        )
        group_starts = run_starts(term_block_keys)
        self.block_maxima = np.maximum.reduceat(self.impacts, group_starts).repeat(
            np.diff(group_starts, append=len(term_block_keys))
        )
        term_ids, block_ids = np.divmod(term_block_keys[group_starts], self.blocks)
        self.block_terms = term_ids[np.argsort(block_ids)].astype(np.int32)
        self.block_bounds = sizes_to_offsets(np.bincount(block_ids))

        # Common terms occur in every block but have low impact. Block pruning assumes that each entry's lowest-impact
        # terms match without checking them, so the cost scales with the number of rare matches, not the index size.
        self.taken_as_present = self.block_thresholds / 3
        is_high_impact = (
            self._lighter_impacts()
            > self.taken_as_present[self.entries // _BLOCK_ENTRIES]
        )
        group_starts = run_starts(term_block_keys[is_high_impact])
        high_impact_terms, self.screen_blocks = np.divmod(
            term_block_keys[is_high_impact][group_starts], self.blocks
        )
        self.screen_maxima = np.ceil(
            np.maximum.reduceat(self.impacts[is_high_impact], group_starts)
            * _QUANTIZATION_STEPS
        ).astype(np.int64)
        self.screen_bounds = sizes_to_offsets(
            np.bincount(high_impact_terms, minlength=len(self.vocabulary))
        )

    def term_numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Map term hashes to term ids, with -1 for out-of-vocabulary terms."""
        return self.vocabulary.get_indexer(hashes)

    def search(
        self, queries: np.ndarray, terms: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield each `(query, entry, score)` at or above the threshold, given parallel arrays of query and term ids."""
        queries, terms = np.divmod(distinct(queries << 32 | terms), 1 << 32)
        block_counts = np.diff(self.screen_bounds)[terms]
        query_starts = run_starts(queries)
        batch_starts = query_starts[
            run_starts(sizes_to_offsets(block_counts)[query_starts] // _MAXIMA_AT_ONCE)
        ].tolist()
        for batch in map(slice, batch_starts, [*batch_starts[1:], len(queries)]):
            for query, live_pairs in groupby(
                self._live_blocks(queries[batch], terms[batch], block_counts[batch]),
                itemgetter(0),
            ):
                query_terms = set(
                    terms[slice(*np.searchsorted(queries, (query, query + 1)))].tolist()
                )
                for _, block in live_pairs:
                    block_terms = self.block_terms[
                        self.block_bounds[block] : self.block_bounds[block + 1]
                    ].tolist()
                    yield from (
                        (query, entry, score)
                        for entry, score in self._walk(
                            query_terms.intersection(block_terms), block
                        )
                    )

    def _lighter_impacts(self) -> np.ndarray:
        """Return each posting's cumulative impact within its entry, summed in ascending impact order."""
        order = np.lexsort((self.impacts, self.entries))
        cumulative_impacts = np.empty(len(order))
        cumulative_impacts[order] = (
            pd.Series(self.impacts[order]).groupby(self.entries[order]).cumsum()
        )
        return cumulative_impacts

    def _live_blocks(
        self, queries: np.ndarray, terms: np.ndarray, block_counts: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return the `(query, block)` pairs whose summed block maxima, rounded up, could reach the threshold."""
        indices = concat_ranges(self.screen_bounds[terms], block_counts)
        query_block_keys = (queries * self.blocks).repeat(
            block_counts
        ) + self.screen_blocks[indices]
        packed = np.sort(query_block_keys << 16 | self.screen_maxima[indices])
        group_starts = run_starts(packed >> 16)
        block_ids = (packed[group_starts] >> 16) % self.blocks
        min_scores = self.block_thresholds[block_ids] - self.taken_as_present[block_ids]
        is_live = (
            np.add.reduceat(packed & 0xFFFF, group_starts)
            >= min_scores * _QUANTIZATION_STEPS
        )
        return (
            divmod(key, self.blocks)
            for key in (packed[group_starts[is_live]] >> 16).tolist()
        )

    def _walk(self, terms: set[int], block: int) -> Iterator[tuple[int, float]]:
        """Run WAND on one block. The pivot is the first entry where the cumulative block maxima reach the threshold."""
        entries = memoryview(self.entries)
        offsets = memoryview(self.list_bounds)
        impacts = memoryview(self.impacts)
        maxima = memoryview(self.block_maxima)
        target, block_end = block * _BLOCK_ENTRIES, (block + 1) * _BLOCK_ENTRIES
        cursors = [(-1, offsets[term], offsets[term + 1]) for term in terms]
        while True:
            advanced = (
                (bisect_left(entries, target, pos, end), end) for _, pos, end in cursors
            )
            cursors = sorted(
                (entries[pos], pos, end)
                for pos, end in advanced
                if pos < end and entries[pos] < block_end
            )
            pivot = bisect_left(
                list(accumulate(maxima[pos] for _, pos, _ in cursors)),
                self.block_thresholds[block],
            )
            if pivot == len(cursors):
                return
            target = cursors[pivot][0]
            if cursors[0][0] == target:
                score = sum(
                    impacts[pos] for entry, pos, _ in cursors if entry == target
                )
                if score >= self.thresholds[target]:
                    yield target, score
                target += 1
