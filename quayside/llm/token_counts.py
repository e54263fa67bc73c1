"""Exact token counts for byte-level BPE vocabularies, by rank-synchronous array merging.

The distinct pre-tokens of a batch lie end to end in one array of symbols. In each step, every
sequence merges all occurrences of its own lowest-ranked pair, and sequences without a known pair
leave the array. What survives of a sequence is its token count.
"""

import json
import sys
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from quayside.llm.arrays import KeyTable, Ragged, lengths_to_offsets, is_run_start
from quayside.llm.batches import Columns, with_kernel_columns, iter_slices
from quayside.llm.texts import text_bytes

# The pre-tokenization pattern that byte-level vocabularies are trained with.
PRE_TOKEN_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_NO_MERGE = np.iinfo(np.int32).max
# Larger slices deduplicate better: each distinct pre-token is merged only once per slice.
_SLICE_BYTES = 4 * 2**20


def _bytes_to_unicode() -> list[str]:
    """Map bytes to vocabulary characters: visible bytes to themselves, the rest to U+0100 and up."""
    remapped = [
        byte for byte in range(256) if byte == 0x20 or not chr(byte).isprintable()
    ]
    return [
        chr(256 + remapped.index(byte) if byte in remapped else byte)
        for byte in range(256)
    ]


def _newer_unicode_alnum() -> frozenset[str]:
    """Return the letters and numbers that are newer than the tokenizer library's Unicode tables."""
    # Import lazily, because this module is shipped to executors that may lack the library.
    from tokenizers import Regex
    from tokenizers.normalizers import Replace

    pattern = r"[\p{L}\p{N}]+"
    alnum_chars = "".join(
        regex.findall(pattern, "".join(map(chr, range(sys.maxunicode + 1))))
    )
    return frozenset(Replace(Regex(pattern), "").normalize_str(alnum_chars))


def _is_plain_byte_bpe(spec: dict) -> bool:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    bpe_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model.get("type"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (spec.get("normalizer") or pre_tokenizer.get("add_prefix_space"))
        and not any(model.get(option) for option in bpe_options)
        and not any(
            token.get(option)
            for token in spec["added_tokens"]
            for option in token_options
        )
    )


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 32 | right).view(np.uint64)


@dataclass(frozen=True)
class Vocabulary:
    """The merge rules of a byte-level BPE tokenizer."""

    byte_symbols: np.ndarray
    ranks: KeyTable
    merged_symbols: np.ndarray
    special_tokens: tuple[str, ...]
    recent_letters: frozenset[str]

    @classmethod
    def load(cls, path: str) -> "Vocabulary":
        """Load a tokenizer JSON file. Reject unsupported tokenizers to avoid incorrect counts."""
        spec = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_bpe(spec):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        ids = spec["model"]["vocab"]
        pairs = (
            m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"]
        )
        rules = np.array(
            [(ids[a], ids[b], ids[a + b]) for a, b in pairs], np.int32
        ).reshape(-1, 3)
        ranks = np.arange(len(rules), dtype=np.int32)
        special_tokens = (token["content"] for token in spec["added_tokens"])
        return cls(
            np.array([ids[char] for char in _bytes_to_unicode()], np.int32),
            KeyTable.of(_pair_keys(rules[:, 0], rules[:, 1]), ranks, _NO_MERGE),
            rules[:, 2].copy(),
            tuple(sorted(special_tokens, key=len, reverse=True)),
            _newer_unicode_alnum(),
        )

    def pre_tokens(self, text: str) -> list[str]:
        """Split `text` into pre-tokens, treating letters unknown to the tokenizer as symbols."""
        if text.isascii() or self.recent_letters.isdisjoint(text):
            return PRE_TOKEN_PATTERN.findall(text)
        masked = "".join("#" if char in self.recent_letters else char for char in text)
        return [
            text[match.start() : match.end()]
            for match in PRE_TOKEN_PATTERN.finditer(masked)
        ]

    def merged_lengths(self, sequences: Ragged) -> np.ndarray:
        """Return the number of tokens in each non-empty byte sequence."""
        result = np.zeros(len(sequences), np.int64)
        active = np.arange(len(sequences))
        lengths = sequences.lengths
        symbols = self.byte_symbols[sequences.values]
        # ranks[i] is the merge rank of the pair starting at symbol i.
        ranks = self.ranks.get(_pair_keys(symbols, np.roll(symbols, -1)))
        while len(active):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE
            min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
            can_merge = min_ranks != _NO_MERGE
            result[active[~can_merge]] = lengths[~can_merge]

            merge_idx = np.flatnonzero(
                ranks == np.repeat(np.where(can_merge, min_ranks, -1), lengths)
            )
            # Where pairs overlap, as in "aaaa", merge every other pair, starting from the left.
            counter = np.arange(len(merge_idx))
            run_start = np.maximum.accumulate(
                counter * is_run_start(merge_idx - counter)
            )
            merge_idx = merge_idx[(counter - run_start) % 2 == 0]
            symbols[merge_idx] = self.merged_symbols[ranks[merge_idx]]

            keep_mask = np.repeat(can_merge, lengths)
            keep_mask[merge_idx + 1] = False
            ranks[merge_idx] = -1
            symbols = symbols[keep_mask]
            ranks = ranks[keep_mask]
            new_symbol_idx = np.flatnonzero(ranks < 0)
            stale_idx = np.concatenate([new_symbol_idx - 1, new_symbol_idx])
            next_symbols = symbols.take(stale_idx + 1, mode="wrap")
            ranks[stale_idx] = self.ranks.get(
                _pair_keys(symbols[stale_idx], next_symbols)
            )
            lengths = (lengths - np.diff(np.searchsorted(merge_idx, offsets)))[
                can_merge
            ]
            active = active[can_merge]
        return result

    def count(self, texts: pa.Array) -> Columns:
        """Return the byte count and token count of each text."""
        special_pattern = regex.compile(
            "|".join(map(regex.escape, self.special_tokens)) or "(?!)"
        )
        chunks = []
        pre_token_counts = []
        special_counts = []
        for batch_slice in iter_slices(texts):
            pre_tokens: list[str] = []
            for text in texts[batch_slice].to_pylist():
                segments = special_pattern.split(text or "")
                start = len(pre_tokens)
                for segment in segments:
                    pre_tokens += self.pre_tokens(segment)
                pre_token_counts.append(len(pre_tokens) - start)
                special_counts.append(len(segments) - 1)
            chunks.append(pa.array(pre_tokens, pa.large_string()))
        encoded = pa.concat_arrays(chunks).dictionary_encode()
        lengths = self.merged_lengths(text_bytes(encoded.dictionary))[
            encoded.indices.to_numpy()
        ]
        return {
            "n_bytes": text_bytes(texts).lengths,
            "n_tokens": Ragged(lengths, lengths_to_offsets(pre_token_counts)).sums()
            + special_counts,
        }


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add `n_bytes` and `n_tokens`, the UTF-8 byte count and token count of the full `text`.

    No BOS or EOS token is added, and a special token's string counts as one token. A null or empty
    text has size 0. Rows are processed independently, so duplicate rows and null ids pass through,
    and empty input produces empty output.
    """
    return with_kernel_columns(
        docs, "text", vocabulary.count, "n_bytes long, n_tokens long", _SLICE_BYTES
    )
