"""NumPy building blocks for the work inside a task: ragged rows, sparse rows and key lookups."""

from dataclasses import dataclass

import numpy as np

# 2^64 divided by the golden ratio. It is odd, so multiplying by it loses no information.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(keys: np.ndarray) -> np.ndarray:
    """Scramble unsigned 64-bit keys one to one, with the finaliser of SplitMix64."""
    keys = keys ^ (keys >> 30)
    keys *= 0xBF58476D1CE4E5B9
    keys ^= keys >> 27
    keys *= 0x94D049BB133111EB
    keys ^= keys >> 31
    return keys


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each row starts when rows of these lengths are laid end to end, then the total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its length, laid end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    opens = np.ones(len(values), bool)
    opens[1:] = values[1:] != values[:-1]
    return opens


def argsort_keys(keys: np.ndarray) -> np.ndarray:
    """The order of 64-bit keys that are not negative.

    Short keys leave room for their own index, and sorting numbers is faster than sorting indices.
    """
    bits = len(keys).bit_length()
    if int(keys.max(initial=0)) >> 63 - bits:
        return np.argsort(keys)
    numbered = keys.view(np.int64) << bits
    numbered |= np.arange(len(keys))
    numbered.sort()
    numbered &= 2**bits - 1
    return numbered


def interval_mask(size: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Whether each position below `size` lies in any of the half-open intervals."""
    steps = np.zeros(size + 1, np.int32)
    np.add.at(steps, starts, np.int32(1))
    np.add.at(steps, ends, np.int32(-1))
    return np.cumsum(steps[:-1], dtype=np.int32) > 0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """The logistic function, in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class Ragged:
    """Rows of any length: row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def row(self, index: int) -> np.ndarray:
        """A view of one row."""
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def holding(self, values: np.ndarray) -> "Ragged":
        """Rows of the same lengths with other values."""
        return Ragged(values, self.offsets)

    def take(self, rows: np.ndarray) -> "Ragged":
        """The given rows, in that order."""
        lengths = self.offsets[rows + 1] - self.offsets[rows]
        return Ragged(
            self.values[concat_ranges(self.offsets[rows], lengths)],
            lengths_to_offsets(lengths),
        )

    def where(self, wanted: np.ndarray) -> "Ragged":
        """All rows, each with only its `wanted` values."""
        positions = np.flatnonzero(wanted)
        return Ragged(self.values[positions], np.searchsorted(positions, self.offsets))

    def sums(self) -> np.ndarray:
        """The total of each row; booleans are counted."""
        totals = np.zeros(
            len(self), np.int64 if self.values.dtype == bool else self.values.dtype
        )
        filled = np.flatnonzero(self.lengths)
        totals[filled] = np.add.reduceat(
            self.values, self.offsets[filled], dtype=totals.dtype
        )
        return totals

    def as_sets(self) -> "Ragged":
        """Each row's distinct values, ascending."""
        ordered = self.holding(self.values.copy())
        for index in range(len(self)):
            ordered.row(index).sort()
        first = is_run_start(ordered.values)
        first[self.offsets[:-1][self.lengths > 0]] = True
        return ordered.where(first)


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix, stored as each row's column numbers and their weights."""

    columns: Ragged
    weights: np.ndarray

    @classmethod
    def counting(cls, columns: Ragged) -> "SparseRows":
        """How often each row holds each column number, which must be below 2^31."""
        keys, counts = np.unique(
            columns.owners << 32 | columns.values, return_counts=True
        )
        offsets = np.searchsorted(keys, np.arange(len(columns) + 1) << 32)
        return cls(Ragged(keys.astype(np.int32), offsets), counts.astype(np.float32))

    @classmethod
    def stacked(cls, parts: list["SparseRows"]) -> "SparseRows":
        """The rows of one or more matrices, in that order."""
        arrays = (
            (part.columns.values, part.columns.lengths, part.weights) for part in parts
        )
        columns, lengths, weights = map(np.concatenate, zip(*arrays))
        return cls(Ragged(columns, lengths_to_offsets(lengths)), weights)

    def __len__(self) -> int:
        return len(self.columns)

    def take(self, rows: np.ndarray) -> "SparseRows":
        """The given rows, in that order."""
        weights = self.columns.holding(self.weights).take(rows).values
        return SparseRows(self.columns.take(rows), weights)

    def normalised(self) -> "SparseRows":
        """Every row scaled to length one. Weights must not be zero."""
        norms = np.sqrt(self.columns.holding(self.weights**2).sums())
        return SparseRows(
            self.columns, self.weights / np.repeat(norms, self.columns.lengths)
        )

    def transposed(self, width: int) -> "SparseRows":
        """The transpose of this matrix, which has `width` columns."""
        order = np.argsort(self.columns.values, kind="stable")
        offsets = lengths_to_offsets(np.bincount(self.columns.values, minlength=width))
        return SparseRows(
            Ragged(self.columns.owners[order], offsets), self.weights[order]
        )

    def dot(self, vector: np.ndarray) -> np.ndarray:
        """The product with a vector."""
        return self.columns.holding(
            vector.take(self.columns.values) * self.weights
        ).sums()

    def times(self, dense: np.ndarray) -> np.ndarray:
        """The product with a dense matrix.

        Rows of similar length go together, few enough to stay in the processor's cache, and each
        step adds one entry of every row that still has one.
        """
        lengths = self.columns.lengths
        product = np.empty((len(self), dense.shape[1]), dense.dtype)
        order = np.argsort(-lengths, kind="stable")
        for rows in (order[first : first + 512] for first in range(0, len(order), 512)):
            starts = self.columns.offsets[rows]
            remaining = -lengths[rows]
            totals = np.zeros((len(rows), dense.shape[1]), dense.dtype)
            for step, live in enumerate(
                np.searchsorted(remaining, -np.arange(-remaining[0]))
            ):
                entries = starts[:live] + step
                terms = dense.take(self.columns.values[entries], axis=0)
                terms *= self.weights[entries, None]
                totals[:live] += terms
            product[rows] = totals
        return product


@dataclass(frozen=True)
class KeyTable:
    """A read-only map from unsigned 64-bit keys to numbers, for whole arrays of keys at once.

    Keys are scrambled and sorted. Their leading bits address a directory that points at or just
    before their place.
    """

    keys: np.ndarray
    values: np.ndarray
    directory: np.ndarray
    shift: int

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray, default: float) -> "KeyTable":
        """A table of distinct `keys` that gives `default` for any other key."""
        scrambled = keys * GOLDEN_GAMMA
        order = np.argsort(scrambled)
        shift = 63 - len(keys).bit_length()
        slots = np.bincount(
            (scrambled >> shift).view(np.int64), minlength=1 << (64 - shift)
        )
        return cls(
            np.append(scrambled[order], np.uint64(2**64 - 1)),
            np.append(values[order], values.dtype.type(default)),
            lengths_to_offsets(slots).astype(np.int32),
            shift,
        )

    def get(self, keys: np.ndarray) -> np.ndarray:
        """The value of each key."""
        wanted = keys * GOLDEN_GAMMA
        places = self.directory.take((wanted >> self.shift).view(np.int64)).astype(
            np.int64
        )
        pending = np.flatnonzero(self.keys.take(places) != wanted)
        while len(pending):
            found = self.keys[places[pending]]
            sought = wanted[pending]
            places[pending[found > sought]] = -1
            pending = pending[found < sought]
            places[pending] += 1
        return self.values.take(places)
