"""Extract the main text of web pages by sequence labelling their blocks (Leonhardt et al., 2020).

Each leaf block is encoded as a hashed feature vector of its tag path, shape and words. A
bidirectional LSTM then labels each block using the whole page as context.
"""

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quayside.llm import batches
from quayside.llm.arrays import Ragged, SparseRows, lengths_to_offsets, concat_ranges
from quayside.llm.html_blocks import Block, read_blocks
from quayside.llm.html_examples import (
    BOILERPLATE_PHRASES,
    LayoutGenerator,
    label_by_markup,
    informative_paths,
    with_roles,
)
from quayside.llm.lstm import BiLstm, Sequences
from quayside.llm.sampling import sample_texts
from quayside.llm.texts import hashes_to_buckets, term_hashes

_WORD_BITS = 9
_SELECTOR_BUCKETS = 4093
_NUM_FEATURES = 2**_WORD_BITS + _SELECTOR_BUCKETS
_EMBEDDING_SIZE = 24
_STATE_SIZE = 16
_BATCH_PAGES = 16
_LEARNING_RATE = 0.02


def _shape_features(block: Block, previous: Block) -> tuple[str, ...]:
    return (
        f"in {block.tag}",
        f"length {len(block.text).bit_length()}",
        f"linked {min(4 * block.linked // len(block.text), 4)}",
        f"sentence {block.text[-1] in '.!?'}",
        f"sibling {block.parent == previous.parent}",
    )


def _encode_pages(pages: list[list[Block]]) -> Sequences:
    """Encode each block as layout features with weight 1 and word features that sum to 1."""

    @cache
    def hash_features(tokens: frozenset[str] | tuple[str, ...]) -> list[int]:
        return sorted(
            2**_WORD_BITS + zlib.crc32(token.encode()) % _SELECTOR_BUCKETS
            for token in tokens
        )

    cached_with_roles = cache(with_roles)
    layout_buckets = [
        hash_features(cached_with_roles(path))
        + hash_features(_shape_features(block, previous))
        for blocks in pages
        for block, path, previous in zip(
            blocks, informative_paths(blocks), blocks[:1] + blocks
        )
    ]
    layout_columns = batches.from_list_array(
        pa.array(layout_buckets, pa.list_(pa.int32()))
    )
    terms = term_hashes(
        pa.array([block.text for blocks in pages for block in blocks], pa.string())
    )
    word_counts = SparseRows.counting(hashes_to_buckets(terms, _WORD_BITS))

    offsets = layout_columns.offsets + word_counts.columns.offsets
    columns = np.empty(offsets[-1], np.int32)
    weights = np.ones(offsets[-1], np.float32)
    columns[concat_ranges(offsets[:-1], layout_columns.lengths)] = layout_columns.values
    word_idx = concat_ranges(
        offsets[:-1] + layout_columns.lengths, word_counts.columns.lengths
    )
    columns[word_idx] = word_counts.columns.values
    weights[word_idx] = word_counts.weights / terms.lengths[word_counts.columns.owners]
    features = SparseRows(Ragged(columns, offsets), weights)
    return Sequences(features, lengths_to_offsets([len(blocks) for blocks in pages]))


def _random_batches(
    sequences: Sequences, labels: np.ndarray, seed: int
) -> Iterator[tuple[Sequences, np.ndarray]]:
    """Yield shuffled batches indefinitely, bucketing pages by length to reduce LSTM time steps."""
    lengths = np.diff(sequences.offsets)
    rng = np.random.default_rng(seed)
    while True:
        order = np.argsort(lengths * rng.uniform(0.7, 1.3, len(lengths)))
        for start in rng.permutation(np.arange(0, len(order), _BATCH_PAGES)):
            page_idx = order[start : start + _BATCH_PAGES]
            rows = concat_ranges(sequences.offsets[page_idx], lengths[page_idx])
            yield Sequences(
                sequences.features.take(rows), lengths_to_offsets(lengths[page_idx])
            ), labels[rows]


@dataclass(frozen=True)
class BlockLabeller:
    """A trained network (under 1 MB) that classifies blocks as main text or boilerplate."""

    network: BiLstm

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        max_pages: int = 300,
        max_page_bytes: int = 2**17,
        seed: int = 0,
    ) -> "BlockLabeller":
        """Train on at most `max_pages` pages of up to `max_page_bytes` each, sampled by hash."""
        sample = sample_texts(pages, "page_id", "html", max_pages, max_page_bytes)
        return cls.from_html([row.html for row in sample.collect()], seed=seed)

    @classmethod
    def from_html(
        cls,
        pages: list[str],
        num_layouts: int = 1_500,
        num_steps: int = 400,
        seed: int = 0,
    ) -> "BlockLabeller":
        """Train for `num_steps` batches on `pages` and `num_layouts` synthetic layouts of their text."""
        examples = [
            (blocks, label_by_markup(blocks))
            for blocks in map(read_blocks, pages)
            if blocks
        ]
        paragraphs = [
            b.text for page in examples for b, label in zip(*page) if label != 0
        ]
        generator = LayoutGenerator(
            paragraphs or list(BOILERPLATE_PHRASES.values()), seed
        )
        examples += [generator.example() for _ in range(num_layouts)]

        sequences = _encode_pages([blocks for blocks, _ in examples])
        labels = np.array(
            [label for _, page_labels in examples for label in page_labels], np.float32
        )
        network = BiLstm.initial(_NUM_FEATURES, _EMBEDDING_SIZE, _STATE_SIZE, seed)
        learning_rates = np.linspace(_LEARNING_RATE, 0, num_steps)
        network.train(_random_batches(sequences, labels, seed), learning_rates)
        return cls(network)

    def extract(self, html: pa.Array) -> batches.Columns:
        """Extract the main text of each page."""
        pages = [read_blocks(page) for page in html.to_pylist()]
        is_main = iter((self.network.margins(_encode_pages(pages)) > 0).tolist())
        return {
            "text": [
                "\n".join(b.text for b in blocks if next(is_main)) for blocks in pages
            ]
        }


def extract_main_text(pages: DataFrame, labeller: BlockLabeller) -> DataFrame:
    """Add a `text` column with the article from each full `html` page, with boilerplate removed.

    Character references are decoded and whitespace within a block is collapsed. Blocks are output
    in document order, one per line; a `<br>` tag also ends a block.

    Null pages, empty pages and pages with no main text produce an empty string. Unclosed and stray
    tags are tolerated. Duplicate rows and null ids are preserved, and empty input returns an empty
    DataFrame.
    """
    return batches.with_kernel_columns(
        pages, "html", labeller.extract, "text string", 2**20
    )
