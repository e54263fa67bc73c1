import hashlib
import re
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import queries
from quayside.llm.repeated_spans import refine_buckets, remove_repeats
from quayside.llm.texts import text_bytes
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    odd_rows,
    generate_text,
    read_stored_rows,
)
from tests.settings import measured


def sliding_windows(data, length):
    return (data[start : start + length] for start in range(len(data) - length + 1))


def brute_force_repeated_spans(corpus, length):
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in corpus]
    counts = Counter(
        hash(window) for _, data in encoded for window in sliding_windows(data, length)
    )
    for doc_id, data in encoded:
        repeat_mask = bytearray(len(data))
        for start, window in enumerate(sliding_windows(data, length)):
            if counts[hash(window)] > 1:
                repeat_mask[start : start + length] = b"x" * length
        spans = [
            {"start": run.start(), "end": run.end()}
            for run in re.finditer(b"x+", repeat_mask)
        ]
        yield doc_id, len(data), spans, bytes(
            b for b, is_repeated in zip(data, repeat_mask) if not is_repeated
        )


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from([b"a" * 7, b"ab", b"\0", b"\xff"]))),
    st.integers(1, 40),
)
def test_refine_buckets_finds_exactly_the_suffixes_with_a_shared_prefix(
    fragment_lists, depth
):
    texts = [b"".join(fragments) for fragments in fragment_lists]
    data = text_bytes(pa.array(texts, pa.binary()))
    counts = Counter(
        window for text in texts for window in sliding_windows(text, depth)
    )
    expected = [
        offset + start
        for offset, text in zip(data.offsets, texts)
        for start, window in enumerate(sliding_windows(text, depth))
        if counts[window] > 1
    ]
    assert sorted(refine_buckets(data, depth)) == expected


@pytest.mark.parametrize(
    "length, bucket_size", [(200, 4096), (200, 3), (21, 10), (3, 50)]
)
def test_remove_repeats_matches_brute_force(spark, length, bucket_size):
    passage = generate_text(1, 90)
    ascii_text = generate_text(2, 200).encode("ascii", "ignore").decode()
    texts = [
        f"{generate_text(n, n % 50)} {passage[n % 9 :]} {generate_text(-n, 45)}"
        for n in range(10, 70)
    ]
    texts += [replace_random_words(generate_text(3, 400), seed, 6) for seed in range(8)]
    texts += [
        f"<{ascii_text[:length]}>",
        f"[{ascii_text[:length]}]",
        *[ascii_text[300 : 299 + length]] * 2,
    ]
    texts += [
        f"{ascii_text[600:850]}é",
        f"{ascii_text[600:850]}è",
        "q" * length,
        "w" * (length + 1),
    ]
    texts += ["ab" * 700 + "c" + "ab" * 90, generate_text(4, 50) * 2]
    corpus = [*enumerate(texts), *odd_rows(), (None, passage)]
    result_df = remove_repeats(make_documents_df(spark, corpus), length, bucket_size)
    assert_same_rows(
        result_df.drop("text"), list(brute_force_repeated_spans(corpus, length))
    )


def test_shuffle_size_is_bounded_when_all_documents_share_a_passage(spark):
    passage = generate_text(1, 400)
    corpus = [
        (n, f"{generate_text(n, 40)} {passage} {generate_text(n + 10**6, 40)}")
        for n in range(10, 1_010)
    ]
    docs_df = make_documents_df(spark, corpus).checkpoint()
    with measured(spark) as metrics:
        result = remove_repeats(docs_df, bucket_size=100).drop("text").toArrow()
    assert_same_rows(result, list(brute_force_repeated_spans(corpus, 200)))
    assert 0 < metrics["shuffled"] < 2 * sum(len(text) for _, text in corpus)


def test_handles_split_multibyte_characters_and_empty_input(spark):
    result_df = remove_repeats(
        make_documents_df(spark, [(1, "sharedé1"), (2, "sharedè2")]), 5
    )
    assert_same_rows(result_df.select("doc_id", "text"), [(1, "�1"), (2, "�2")])
    assert remove_repeats(make_documents_df(spark, [])).collect() == []


def test_query_computes_digest_for_every_document(spark, sample_dir):
    reference_rows = brute_force_repeated_spans(
        read_stored_rows(sample_dir, "documents", "doc_id", "text"), 200
    )
    expected = [
        (
            doc_id,
            size,
            size - len(deduplicated),
            len(spans),
            hashlib.sha256(deduplicated).hexdigest(),
        )
        for doc_id, size, spans, deduplicated in reference_rows
    ]
    assert_same_rows(queries.repeated_span_digests(spark, sample_dir), expected)
