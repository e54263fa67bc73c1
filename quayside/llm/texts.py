"""Vectorised tokenisation and hashing for batches of texts stored as byte arrays.

Words, lines and n-grams are identified by 64-bit hashes. The collision probability for any given
pair is about one in 10^19.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.arrays import (
    GOLDEN_GAMMA,
    Ragged,
    mix64,
    lengths_to_offsets,
    concat_ranges,
)

WHITE_SPACE = b" \t\n\v\f\r"
_PUNCTUATION = string.punctuation.encode()
_LOWERCASE_TABLE = bytes(range(256)).lower()
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Spans:
    """Half-open byte ranges of a batch, grouped by text like the values of a `Ragged`."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def text_bytes(texts: pa.Array) -> Ragged:
    """Return the bytes of each string or binary value, treating nulls as empty."""
    binary = pc.fill_null(texts.cast(pa.large_binary()), b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return Ragged(values, offsets - offsets[0])


def lower_ascii(texts: Ragged) -> Ragged:
    """Lowercase the ASCII letters in each text."""
    return texts.holding(
        np.frombuffer(texts.values.tobytes().translate(_LOWERCASE_TABLE), np.uint8)
    )


def is_any_of(texts: Ragged, byte_set: bytes) -> np.ndarray:
    """Return a mask of the bytes that are in `byte_set`."""
    lookup_table = bytes(byte in byte_set for byte in range(256))
    return np.frombuffer(texts.values.tobytes().translate(lookup_table), bool)


def is_char_start(texts: Ragged) -> np.ndarray:
    """Return a mask of the bytes that start a UTF-8 character."""
    return texts.values & 0xC0 != 0x80


def find_true_runs(mask: Ragged) -> Spans:
    """Find the maximal runs of true values within each row."""
    continues_run = np.zeros(len(mask.values) + 1, bool)
    continues_run[1:-1] = mask.values[1:] & mask.values[:-1]
    continues_run[mask.offsets] = False
    starts = np.flatnonzero(mask.values & ~continues_run[:-1])
    ends = np.flatnonzero(mask.values & ~continues_run[1:]) + 1
    return Spans(starts, ends, np.searchsorted(starts, mask.offsets))


def split(texts: Ragged, separators: bytes = WHITE_SPACE) -> Spans:
    """Split texts on `separators` (whitespace by default) and return the non-empty spans."""
    return find_true_runs(texts.holding(~is_any_of(texts, separators)))


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each position as a little-endian uint64, zero-padded past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def span_hashes(texts: Ragged, spans: Spans) -> Ragged:
    """Hash the full contents of each non-empty span."""
    blocks = uint64_windows(texts.values)
    lengths = spans.ends - spans.starts
    hashes = mix64(
        blocks[spans.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    long_span_idx = np.flatnonzero(lengths > 8)
    tail_counts = (lengths[long_span_idx] - 1) // 8
    span_idx = np.repeat(long_span_idx, tail_counts)
    tail_offsets = 8 * concat_ranges(1, tail_counts)
    tail = (
        blocks[spans.starts[span_idx] + tail_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[span_idx] - tail_offsets, 8)]
    )
    tail = mix64(mix64(tail) + tail_offsets.view(np.uint64) * GOLDEN_GAMMA)
    hashes[long_span_idx] += Ragged(tail, lengths_to_offsets(tail_counts)).sums()
    return Ragged(mix64(hashes), spans.offsets)


def word_hashes(texts: Ragged) -> Ragged:
    """Hash each whitespace-delimited word."""
    return span_hashes(texts, split(texts))


def term_hashes(texts: pa.Array) -> Ragged:
    """Hash each term delimited by whitespace or punctuation, after Unicode lowercasing."""
    lowercased = text_bytes(pc.utf8_lower(texts))
    data = lowercased.values
    in_term = ~is_any_of(lowercased, WHITE_SPACE + _PUNCTUATION)
    # Typographic spaces, dashes and quotes are the three-byte characters that begin with E2 80.
    punctuation_starts = np.flatnonzero((data[:-2] == 0xE2) & (data[1:-1] == 0x80))
    in_term[punctuation_starts[:, None] + np.arange(3)] = False
    return span_hashes(lowercased, find_true_runs(lowercased.holding(in_term)))


def char_codes(texts: Ragged) -> Ragged:
    """Pack each character's UTF-8 bytes into one integer."""
    starts = np.flatnonzero(is_char_start(texts))
    widths = np.minimum(np.diff(starts, append=len(texts.values)), 8)
    codes = uint64_windows(texts.values)[starts] & _LOW_BYTE_MASKS[widths]
    return Ragged(codes, np.searchsorted(starts, texts.offsets))


def ngram_hashes(tokens: Ragged, size: int) -> Ragged:
    """Hash every n-gram of `size` consecutive tokens within each row, in order."""
    counts = np.maximum(tokens.lengths - size + 1, 0)
    hashes = tokens.values
    for step in range(1, size):
        hashes = hashes[:-1] * GOLDEN_GAMMA + tokens.values[step:]
    return Ragged(
        mix64(hashes[concat_ranges(tokens.offsets[:-1], counts)]),
        lengths_to_offsets(counts),
    )


def hashes_to_buckets(hashes: Ragged, bits: int) -> Ragged:
    """Map hashes to bucket indices in [0, 2^bits)."""
    return hashes.holding((hashes.values >> (64 - bits)).view(np.int64))
