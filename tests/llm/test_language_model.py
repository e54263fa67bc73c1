import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quayside.llm import queries
from quayside.llm.language_model import score_documents
from tests.comparison import assert_same_rows, to_pandas
from tests.llm.corpora import (
    make_documents_df,
    odd_rows,
    generate_text,
    read_stored_rows,
    split_words,
)

BASE_COLUMNS = (
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
)


def is_held_out(doc_id):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1


def expected_base_rows(rows):
    def tokenize(text):
        return [*split_words(text, lower=True), None]

    counts = Counter(
        t for doc_id, text in rows if not is_held_out(doc_id) for t in tokenize(text)
    )
    total = counts.total()
    for doc_id, text in rows:
        freqs = [counts[token] for token in tokenize(text)]
        score = sum(
            math.log10((n + 0.5) / (total + 0.5 * (len(counts) + 1))) for n in freqs
        )
        yield doc_id, is_held_out(doc_id), len(freqs), sum(
            map(bool, freqs)
        ), total, score


class ReferenceLanguageModel:
    def __init__(self, texts, order):
        self.order = order
        self.following = defaultdict(Counter)
        for text in texts:
            for (context, symbol), count in self.events(text).items():
                for backoff in range(order + 1):
                    self.following[context[backoff:]][symbol] += count

    def events(self, text):
        normalized = "".join(
            f"{word} " for word in split_words(text, lower=True)
        ).encode()
        data = b"\xff" * self.order + normalized + b"\xff"
        positions = range(self.order, len(data))
        return Counter((data[i - self.order : i], data[i]) for i in positions)

    def probability(self, context, symbol):
        escape_prob, excluded = 1.0, set()
        for backoff in range(self.order + 1):
            counts = {
                s: n
                for s, n in self.following[context[backoff:]].items()
                if s not in excluded
            }
            if symbol in counts:
                return escape_prob * (counts[symbol] - 0.5) / sum(counts.values())
            if counts:
                escape_prob *= len(counts) / 2 / sum(counts.values())
            excluded.update(counts)
        return escape_prob / (256 - len(excluded))

    def score(self, text):
        events = self.events(text).items()
        return sum(
            count * math.log10(self.probability(*event)) for event, count in events
        )


def test_reference_model_probabilities_sum_to_one():
    model = ReferenceLanguageModel([generate_text(1, 300)], 3)
    for context in (b"ba ", b"xba", b"xyz", b"\xff\xff\xff"):
        assert sum(
            model.probability(context, byte) for byte in range(256)
        ) == pytest.approx(1)


@pytest.mark.parametrize("order, head_size", [(5, 1_000_000), (4, 40), (1, 0)])
def test_scores_match_reference_model_for_any_broadcast_size(spark, order, head_size):
    rows = [
        (doc_id, generate_text(doc_id, 40).title()) for doc_id in range(40)
    ] + odd_rows()
    rows += [
        (doc_id, "Unseen ✓ symbols")
        for doc_id in range(100, 120)
        if is_held_out(doc_id)
    ]
    model = ReferenceLanguageModel(
        [text for doc_id, text in rows if not is_held_out(doc_id)], order
    )
    expected = [
        (*base, model.score(text))
        for base, (_, text) in zip(expected_base_rows(rows), rows)
    ]
    scored_df = score_documents(
        make_documents_df(spark, rows), queries.in_fold(1), order, head_size
    )
    assert_same_rows(scored_df.select(*BASE_COLUMNS, "score"), expected)


def test_untrained_model_uses_eight_bits_per_byte(spark):
    scored_df = score_documents(make_documents_df(spark, [(1, "ab  c")]), F.lit(True))
    assert_same_rows(
        scored_df.select(*BASE_COLUMNS, "code_bits"), [(1, True, 3, 0, 0, 0.0, 48.0)]
    )
    assert score_documents(make_documents_df(spark, []), F.lit(False)).collect() == []


def test_query_matches_base_scores_and_compresses_held_out_text(spark, sample_dir):
    corpus = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    scored_df = queries.language_model_scores(spark, sample_dir)
    assert_same_rows(scored_df.select(*BASE_COLUMNS), list(expected_base_rows(corpus)))
    held_out_bytes = sum(
        len(text.encode()) for doc_id, text in corpus if is_held_out(doc_id)
    )
    assert to_pandas(scored_df.where("held_out")).code_bits.sum() / held_out_bytes < 2.6
