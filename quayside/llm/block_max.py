"""Exact nearest-neighbour search on sparse vectors with a block-max index (Ding and Suel, 2011).

Posting lists are split at shared boundaries into blocks of vectors, and each block stores its
maximum weight. These maxima give an upper bound on a query's similarity to any vector in a block,
so blocks that cannot improve the current top k are skipped.

Only the longest lists are worth splitting. The others are scanned in full and add exact products
to both the bounds and the similarities, so the index grows with the postings, not the vocabulary.

Decoding a block costs far more than scoring one query against it. Queries likely to read the same
blocks are therefore batched together, and passing more queries per call lowers the cost per query.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from quayside.llm.arrays import Ragged, SparseRows, lengths_to_offsets, is_run_start

BLOCK_SIZE = 64
_LONG_POSTING_LISTS = 768
_QUERY_BATCH_SIZE = 128
_MAX_ROW_ID = 2**32 - 1


def _filter_entries(vectors: SparseRows, wanted: np.ndarray) -> SparseRows:
    return SparseRows(vectors.columns.where(wanted), vectors.weights[wanted])


def _iter_query_batches(queries: SparseRows, order: np.ndarray) -> Iterator[SparseRows]:
    return map(queries.take, np.array_split(order, 1 + len(order) // _QUERY_BATCH_SIZE))


def _concat_runs(values: np.ndarray, runs: list[slice]) -> np.ndarray:
    """Concatenate slices of `values`. Copying contiguous memory is faster than fancy indexing."""
    buffer = memoryview(values)
    return np.frombuffer(b"".join([buffer[run] for run in runs]), values.dtype)


def _merge_top_k(
    top_k: np.ndarray, query_ids: np.ndarray, candidates: np.ndarray
) -> np.ndarray:
    """Merge candidates into each query's top k, returning the values in ascending order."""
    num_queries, k = top_k.shape
    merged = np.append(top_k, candidates)
    query_ids = np.append(np.arange(num_queries).repeat(k), query_ids)
    order = np.argsort(merged)
    order = order[
        np.argsort(
            query_ids[order].astype(np.min_scalar_type(num_queries)), kind="stable"
        )
    ]
    return merged[order[np.bincount(query_ids).cumsum()[:, None] + np.arange(-k, 0)]]


@dataclass(frozen=True)
class _QueryBatch:
    """Query weights for the long posting lists, and partial dot products over the short ones.

    `bounds` holds each query's score upper bound per block. `rows` selects the queries to score.
    """

    weights: np.ndarray
    products: np.ndarray
    bounds: np.ndarray
    rows: np.ndarray


@dataclass(frozen=True)
class BlockMaxIndex:
    """An inverted index that stores per-block maximum weights for its long posting lists.

    Each row of `tiles` holds one block of the long lists, with `BLOCK_SIZE` columns per list.
    `places` maps each term to its long-list index, or to -1 if its list is stored in `postings`.
    """

    places: np.ndarray
    tiles: SparseRows
    maxima: np.ndarray
    postings: SparseRows

    @classmethod
    def of(cls, vectors: SparseRows, num_terms: int) -> "BlockMaxIndex":
        """Index vectors with positive weights. Bounds are tighter if similar vectors are adjacent.

        Entries are written to preallocated arrays, so peak memory is little more than the index.
        """
        lengths = np.zeros(num_terms, np.int64)
        np.add.at(lengths, vectors.columns.values, 1)
        long_terms = np.argsort(-lengths, kind="stable")[:_LONG_POSTING_LISTS]
        term_to_list = np.full(num_terms, -1, np.int32)
        term_to_list[long_terms] = np.arange(len(long_terms))
        weights = vectors.columns.holding(vectors.weights)
        maxima = np.zeros((len(long_terms), -(-len(vectors) // BLOCK_SIZE)), np.float32)

        def allocate_matrix(sizes: np.ndarray, width: int) -> SparseRows:
            columns = Ragged(
                np.empty(sizes.sum(), np.min_scalar_type(width)),
                lengths_to_offsets(sizes),
            )
            return SparseRows(columns, np.empty(sizes.sum(), vectors.weights.dtype))

        tile_sizes = np.zeros(maxima.shape[1], np.int64)
        for row in range(len(vectors)):
            tile_sizes[row // BLOCK_SIZE] += np.count_nonzero(
                term_to_list[vectors.columns.row(row)] >= 0
            )
        tiles = allocate_matrix(tile_sizes, _LONG_POSTING_LISTS * BLOCK_SIZE)
        tile_offset = 0
        postings = allocate_matrix(lengths * (term_to_list < 0), len(vectors))
        write_offsets = postings.columns.offsets.copy()
        for row in range(len(vectors)):
            terms, (block, slot) = vectors.columns.row(row), divmod(row, BLOCK_SIZE)
            is_long = term_to_list[terms] >= 0
            list_ids = term_to_list[terms[is_long]]
            short_terms = terms[~is_long]
            long_weights = weights.row(row)[is_long]
            postings.columns.values[write_offsets[short_terms]] = row
            postings.weights[write_offsets[short_terms]] = weights.row(row)[~is_long]
            write_offsets[short_terms] += 1
            entries = slice(tile_offset, tile_offset + len(list_ids))
            tile_offset = tile_offset + len(list_ids)
            tiles.columns.values[entries], tiles.weights[entries] = (
                list_ids * BLOCK_SIZE + slot,
                long_weights,
            )
            maxima[list_ids, block] = np.maximum(maxima[list_ids, block], long_weights)
        return cls(term_to_list, tiles, maxima, postings)

    def _tile(self, block: int) -> np.ndarray:
        columns = self.tiles.columns
        weights = self.tiles.columns.holding(self.tiles.weights)
        tile = np.bincount(
            columns.row(block), weights.row(block), len(self.maxima) * BLOCK_SIZE
        )
        return tile.reshape(-1, BLOCK_SIZE)

    def _long_weights(self, queries: SparseRows) -> np.ndarray:
        long_entries = _filter_entries(
            queries, self.places[queries.columns.values] >= 0
        )
        weights = np.zeros((len(queries), len(self.maxima)))
        weights[
            long_entries.columns.owners, self.places[long_entries.columns.values]
        ] = long_entries.weights
        return weights

    def _search_order(self, queries: SparseRows) -> np.ndarray:
        """Return query indices, sorted by the block with each query's highest long-list bound."""
        query_ids = np.arange(len(queries))
        if not len(self.tiles):
            return query_ids
        bounds = (
            self._long_weights(batch) @ self.maxima
            for batch in _iter_query_batches(queries, query_ids)
        )
        return np.argsort(
            np.concatenate([batch.argmax(axis=1) for batch in bounds]), kind="stable"
        )

    def _prepare(self, queries: SparseRows) -> _QueryBatch:
        weights = self._long_weights(queries)
        posting_lists = self.postings.columns
        short_entries = _filter_entries(
            queries, self.places[queries.columns.values] < 0
        )
        short_weights = short_entries.columns.holding(
            short_entries.weights.astype(np.float64)
        )
        products = np.empty((len(queries), len(self.tiles), BLOCK_SIZE))
        bounds = weights @ self.maxima
        block_starts = np.arange(len(self.tiles)) * BLOCK_SIZE
        for row in range(len(queries)):
            terms = short_entries.columns.row(row)
            totals = products[row].ravel()
            starts = posting_lists.offsets[terms]
            ends = posting_lists.offsets[terms + 1]
            runs = list(map(slice, starts.tolist(), ends.tolist()))
            contributions = np.repeat(short_weights.row(row), ends - starts)
            contributions *= _concat_runs(self.postings.weights, runs)
            totals.fill(0)
            np.add.at(
                totals,
                _concat_runs(posting_lists.values, runs).astype(np.intp),
                contributions,
            )
            bounds[row] += np.maximum.reduceat(totals, block_starts)
        return _QueryBatch(
            weights, products, bounds.astype(np.float32), np.arange(len(queries))
        )

    def _similarities(self, queries: _QueryBatch, blocks: np.ndarray) -> np.ndarray:
        """Compute the dot products of each query with all vectors in its corresponding block."""
        products = queries.products[queries.rows, blocks]
        order = np.argsort(blocks, kind="stable")
        for group in np.split(order, np.flatnonzero(is_run_start(blocks[order])))[1:]:
            products[group] += queries.weights[queries.rows[group]] @ self._tile(
                blocks[group[0]]
            )
        return products

    def nearest(self, queries: SparseRows, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row IDs and dot products of each query's top `k` vectors, highest first.

        If fewer than `k` vectors share a term with the query, results are padded with row ID -1 and
        product 0. Tie-breaking depends only on the index and the query, never on other queries.
        """
        order = self._search_order(queries)
        results = (
            self._search(self._prepare(batch), k)
            for batch in _iter_query_batches(queries, order)
        )
        row_ids, products = map(np.concatenate, zip(*results))
        inverse_order = np.argsort(order)
        return row_ids[inverse_order], products[inverse_order]

    def _search(self, queries: _QueryBatch, k: int) -> tuple[np.ndarray, np.ndarray]:
        block_order = np.argsort(-queries.bounds, axis=1, kind="stable")
        bounds = np.take_along_axis(queries.bounds, block_order, axis=1).view(np.int32)
        # Positive floats sort like their bit patterns, so a packed int orders by product, then row.
        top_k = np.zeros((len(bounds), k), np.int64)
        start = 0
        while start < block_order.shape[1]:
            window = slice(start, 8 * start + 1)
            thresholds = (top_k[:, :1] >> 32).astype(np.int32)
            can_improve = bounds[:, window] > thresholds
            if not can_improve.any():
                break
            query_ids = np.nonzero(can_improve)[0]
            blocks = block_order[:, window][can_improve]
            products = self._similarities(replace(queries, rows=query_ids), blocks)
            product_bits = products.astype(np.float32).view(np.int32)
            pairs, slots = np.divmod(
                np.flatnonzero(product_bits >= thresholds[query_ids]), BLOCK_SIZE
            )
            row_ids = blocks[pairs] * BLOCK_SIZE + slots
            candidates = (
                product_bits[pairs, slots].astype(np.int64) << 32
                | _MAX_ROW_ID - row_ids
            )
            top_k = _merge_top_k(top_k, query_ids[pairs], candidates)
            start = window.stop
        top_k = top_k[:, ::-1]
        products = (top_k >> 32).astype(np.int32).view(np.float32).astype(np.float64)
        return np.where(products > 0, _MAX_ROW_ID - (top_k & _MAX_ROW_ID), -1), products
