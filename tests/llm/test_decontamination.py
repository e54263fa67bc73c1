import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import queries
from quayside.llm.decontamination import (
    RetrievalConfig,
    lcs_lengths,
    flag_contamination,
)
from quayside.llm.latent import SPARSE_ROWS_SCHEMA, right_singular_vectors
from tests.comparison import collect_records
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    odd_rows,
    generate_text,
    read_stored_rows,
    table,
)

ITEMS_SCHEMA = "item_id long, text string"
WORDS = st.integers(0, 4)


def pairs(flagged):
    records = collect_records(flagged.select("doc_id", "matches"))
    return {
        (row["doc_id"], match["item_id"]) for row in records for match in row["matches"]
    }


def embed_passage(seed, passage):
    return f"{generate_text(seed, seed % 97)} {passage} {generate_text(seed + 10**6, seed % 41)}"


@settings(deadline=None)
@given(st.lists(WORDS, min_size=1), st.lists(WORDS, min_size=32, max_size=32))
def test_bit_parallel_lcs_matches_dynamic_programming(text, passage):
    lengths = np.zeros((len(text) + 1, 33), int)
    for i, j in np.ndindex(len(text), 32):
        extended = lengths[i, j] + (text[i] == passage[j])
        lengths[i + 1, j + 1] = max(extended, lengths[i, j + 1], lengths[i + 1, j])
    assert lcs_lengths(np.equal.outer(text, passage)[None]) == [lengths[-1, -1]]


def test_randomized_svd_matches_exact_svd(spark):
    rng = np.random.default_rng(0)
    dense = (rng.normal(size=(300, 4)) * [9, 7, 5, 3]) @ rng.normal(size=(4, 50))
    dense += rng.normal(size=dense.shape)
    matrix = table(
        spark, [(list(range(50)), row.tolist()) for row in dense], SPARSE_ROWS_SCHEMA
    )
    vectors = right_singular_vectors(matrix, 50, 4, power_steps=2)
    assert np.allclose(
        np.abs(np.linalg.svd(dense).Vh[:4] @ vectors), np.eye(4), atol=1e-3
    )


def test_flags_copies_excerpts_and_paraphrases_among_edge_case_rows(spark):
    items = [(n, generate_text(7000 + n, 30), None) for n in range(20)]
    items += [
        (20, generate_text(7020, 300), None),
        (21, generate_text(7021, 30), "Forty-two"),
        (22, None, None),
    ]
    items += [(23, "", ""), (24, "One", None), (25, items[0][1], None)]
    words = items[21][1].split()
    half_masked = " ".join(
        word if position % 2 else "x" for position, word in enumerate(words)
    )
    injected_rows = [
        (1, embed_passage(1, items[0][1])),
        (2, embed_passage(2, items[1][1].upper().replace(" ", " -\n"))),
        (3, embed_passage(3, replace_random_words(items[2][1], 3, 7))),
        (4, embed_passage(4, " ".join(items[20][1].split()[130:165]))),
        (5, embed_passage(5, f"{half_masked} The answer is forty two.")),
        (6, embed_passage(6, f"{half_masked} The answer is seven.")),
        (7, f"{generate_text(7, 50_000)} {items[3][1]}"),
        (None, items[4][1]),
    ]
    docs = make_documents_df(
        spark,
        injected_rows
        + odd_rows()
        + [(n, generate_text(n, 200)) for n in range(100, 300)],
    )
    benchmark = table(spark, items + items[:2], f"{ITEMS_SCHEMA}, answer string")
    expected = {(1, 0), (1, 25), (2, 1), (3, 2), (4, 20), (5, 21), (7, 3), (None, 4)}
    flagged = flag_contamination(docs, benchmark, RetrievalConfig(block_bytes=4_000))
    assert pairs(flagged) == expected
    assert flagged.selectExpr("count(*)", "sum(size(matches))").first() == (
        docs.count(),
        8,
    )


def test_short_question_requires_exact_match_and_answer(spark):
    # These questions are synthetic test data.
    items = [
        (1, "Which river flows through Vienna?", "Danube"),
        (2, "Is tin or lead denser?", "lead"),
    ]
    passages = [
        "Which river flows through Vienna? The Danube.",
        "Which river flows through Vienna? Guess.",
        "The Danube, which as a river flows right through Vienna.",
        "Is tin or lead denser?",
        "Is tin or lead denser? Lead.",
    ]
    corpus = [(n, embed_passage(50 + n, text)) for n, text in enumerate(passages)]
    docs = make_documents_df(
        spark, corpus + [(n, generate_text(n, 200)) for n in range(100, 300)]
    )
    benchmark = table(spark, items, f"{ITEMS_SCHEMA}, answer string")
    assert pairs(flag_contamination(docs, benchmark)) == {(0, 1), (4, 2)}


def test_retrieval_has_high_recall_against_brute_force(spark):
    rng = random.Random(0)
    items = [(n, generate_text(7000 + n, rng.randint(15, 60))) for n in range(250)]
    corpus = [
        (n, embed_passage(n, replace_random_words(items[n][1], n, n % 8)))
        for n in range(150)
    ]
    docs = make_documents_df(spark, corpus)
    benchmark = table(spark, items, ITEMS_SCHEMA)
    all_matches = pairs(
        flag_contamination(docs, benchmark, RetrievalConfig(min_cosine=-np.inf))
    )
    retrieved = pairs(flag_contamination(docs, benchmark))
    assert len(all_matches) > 140 and all(
        doc_id == item_id for doc_id, item_id in all_matches
    )
    assert retrieved <= all_matches and len(retrieved) >= 0.98 * len(all_matches)


@pytest.mark.parametrize("edits", [0, 3])
def test_flags_short_item_with_high_document_frequency(spark, edits):
    items = [(n, generate_text(7000 + n, 15)) for n in range(200)]
    quote = replace_random_words(items[0][1], 1, edits)
    docs = make_documents_df(
        spark, [(n, embed_passage(n, "" if n % 3 else quote)) for n in range(1_500)]
    )
    matches = pairs(flag_contamination(docs, table(spark, items, ITEMS_SCHEMA)))
    assert matches == {(n, 0) for n in range(0, 1_500, 3)}


def test_exact_matches_bypass_cosine_threshold(spark):
    items = [
        (n, generate_text(7000 + n, n), "Forty-two") for n in (3, 7, 8, 15, 33, 90)
    ]
    quotes = dict(enumerate(items * 20))
    corpus = [
        (n, embed_passage(n, f"{text} {answer}"))
        for n, (_, text, answer) in quotes.items()
    ]
    benchmark = table(spark, items, f"{ITEMS_SCHEMA}, answer string")
    flagged = flag_contamination(
        make_documents_df(spark, corpus), benchmark, RetrievalConfig(min_cosine=np.inf)
    )
    assert pairs(flagged) == {(n, item[0]) for n, item in quotes.items()}


def test_flags_any_13_gram_of_long_item(spark):
    words = [f"term{n}" for n in range(100)]
    excerpts = [words[n : n + 13] for n in range(88)]
    too_short = [words[n : n + 12] for n in range(80)]
    with_gap = [[*words[n : n + 9], "gap", *words[n + 9 : n + 13]] for n in range(80)]
    corpus = [
        (n, embed_passage(n, " ".join(ngram)))
        for n, ngram in enumerate(excerpts + too_short + with_gap)
    ]
    benchmark = table(spark, [(1, " ".join(words))], ITEMS_SCHEMA)
    matches = pairs(flag_contamination(make_documents_df(spark, corpus), benchmark))
    assert matches == {(n, 1) for n in range(len(excerpts))}


def test_latent_space_uses_all_documents_regardless_of_id_or_length(spark):
    items = [(n, generate_text(7000 + n, 30)) for n in range(200)]
    benchmark = table(spark, items, ITEMS_SCHEMA)
    texts = [embed_passage(n, items[n][1] if n < 20 else "") for n in range(600)]

    def compute_cosines(first_id, long_text):
        docs = make_documents_df(spark, list(enumerate([*texts, long_text], first_id)))
        matches = flag_contamination(docs, benchmark).selectExpr("inline(matches)")
        return [
            row["cosine"]
            for row in sorted(collect_records(matches), key=lambda row: row["item_id"])
        ]

    # Both long texts have the same words and length, so only the SVD can distinguish them.
    words = [f"{word} and" for word in generate_text(1, 12_000).split()]
    baseline = compute_cosines(0, " ".join(words))
    assert len(baseline) == 20
    assert compute_cosines(10_000, " ".join(words)) == pytest.approx(baseline, abs=1e-3)
    assert compute_cosines(0, " ".join(sorted(words))) != pytest.approx(
        baseline, abs=1e-3
    )


def test_empty_inputs_produce_no_matches(spark):
    assert not pairs(
        flag_contamination(
            make_documents_df(spark, odd_rows()), table(spark, [], ITEMS_SCHEMA)
        )
    )
    benchmark = table(spark, [(1, generate_text(1, 20))], ITEMS_SCHEMA)
    assert flag_contamination(make_documents_df(spark, []), benchmark).collect() == []


def test_contamination_query_finds_exactly_the_quoted_items(spark, sample_dir):
    items = read_stored_rows(sample_dir, "benchmark", "item_id", "text")
    expected = {
        (doc_id, item_id)
        for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text")
        for item_id, item_text in items
        if item_text[:50] in text or item_text[-50:] in text
    }
    assert (
        expected
        and pairs(queries.benchmark_contamination(spark, sample_dir)) == expected
    )
