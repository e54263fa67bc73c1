import os
import sys

import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quayside.llm import queries
from quayside.llm.token_counts import Vocabulary, count_tokens
from tests.comparison import assert_same_rows
from tests.llm.corpora import make_documents_df, odd_rows, read_stored_rows

TEXT_FRAGMENTS = [
    *"aab e \n\t0=.'é日😀\x1c\x85",
    "'s",
    "'ll",
    "the",
    "  ",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE)


@pytest.fixture(scope="module")
def vocabulary(path):
    return Vocabulary.load(path)


@pytest.fixture(scope="module")
def sizes(path):
    tokenizer = Tokenizer.from_file(path)

    def count_bytes_and_tokens(text):
        encoded = tokenizer.encode(text or "", add_special_tokens=False)
        return len((text or "").encode()), len(encoded.ids)

    return count_bytes_and_tokens


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=40).map("".join), min_size=1
    )
)
def test_bpe_token_counts_match_reference_tokenizer(vocabulary, sizes, texts):
    assert vocabulary.count(pa.array(texts))["n_tokens"].tolist() == [
        sizes(t)[1] for t in texts
    ]


def test_overlapping_pairs_merge_left_to_right(vocabulary, sizes):
    texts = [
        unit * repeats
        for unit in ("a", "=", "0", "ab", "\n")
        for repeats in range(1, 70)
    ]
    assert vocabulary.count(pa.array(texts))["n_tokens"].tolist() == [
        sizes(t)[1] for t in texts
    ]


def test_pretokenization_matches_reference_for_all_unicode_alphanumerics(
    vocabulary, sizes
):
    alphanumerics = regex.findall(
        r"[\p{L}\p{N}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    texts = [f"{character}'s" for character in alphanumerics]
    assert vocabulary.count(pa.array(texts))["n_tokens"].tolist() == [
        sizes(t)[1] for t in texts
    ]


def test_handles_edge_cases_and_empty_input(spark, vocabulary, sizes):
    counts_df = count_tokens(make_documents_df(spark, odd_rows()), vocabulary)
    expected = [(doc_id, *sizes(text), "extra") for doc_id, text in odd_rows()]
    assert_same_rows(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "kept"), expected
    )
    assert count_tokens(make_documents_df(spark, []), vocabulary).collect() == []


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, vocabulary, sizes):
    # Synthetic test data with a deliberately invalid UTF-8 byte.
    malformed_df = spark.range(1).select(F.lit(b"a\xff b").cast("string").alias("text"))
    assert count_tokens(malformed_df, vocabulary).first().n_tokens == sizes("a� b")[1]


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="byte-level BPE"):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_query_counts_tokens_for_every_document(spark, sample_dir, sizes):
    corpus = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, *(counts := sizes(text)), counts[1] > 512) for doc_id, text in corpus
    ]
    assert_same_rows(queries.token_counts(spark, sample_dir), expected)
