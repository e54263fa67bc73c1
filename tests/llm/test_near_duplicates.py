import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from quayside.llm import near_duplicates, queries
from quayside.llm.components import connected_components
from quayside.llm.near_duplicates import MinHash, group_near_duplicates
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    odd_rows,
    generate_text,
    read_stored_rows,
    table,
    split_words,
)


def shingles(text, size):
    words = split_words(text, lower=True)
    return {
        tuple(words[i : i + size])
        for i in range(max(len(words) - size + 1, bool(words)))
    }


def reference_connected_components(nodes, edges):
    labels = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(labels[endpoint] for endpoint in edge)
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def brute_force_near_duplicates(corpus, shingle_size):
    doc_shingles = [(doc_id, shingles(text, shingle_size)) for doc_id, text in corpus]
    candidates = [
        (doc_id, shingle_set)
        for doc_id, shingle_set in doc_shingles
        if shingle_set and doc_id is not None
    ]
    edges = [
        (a, b)
        for (a, left), (b, right) in combinations(candidates, 2)
        if 0.79 < len(left) / len(right) < 1.26
        and 100 * len(left & right) >= 80 * len(left | right)
    ]
    labels = reference_connected_components(
        [doc_id for doc_id, _ in doc_shingles], edges
    )
    return [
        (doc_id, len(shingle_set), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id, shingle_set in doc_shingles
    ]


@pytest.mark.parametrize("size, tile_bytes", [(2, 20_000), (5, 2**20)])
def test_groups_match_brute_force(spark, size, tile_bytes):
    # Cover a cluster near the similarity threshold, a transitive chain with dissimilar ends, and shared boilerplate.
    texts = [
        replace_random_words(generate_text(1, 200), seed, 2 + seed % (24 // size))
        for seed in range(120)
    ]
    texts.append(generate_text(2, 300))
    for seed in range(40):
        texts.append(replace_random_words(texts[-1], seed, 24 // size))
    texts += [
        f"{generate_text(3, 60)} {generate_text(seed, 5 + seed % 30)}"
        for seed in range(100, 160)
    ]
    texts += [generate_text(4, 30)] * 100 + [
        "ONE",
        "one",
        "É",
        "é",
        "a b",
        "A\nb",
        "b a",
        "",
        None,
    ]
    texts += ["a b c d e", "a b c d e f", "p q r s t u v w", "p q r s t u v w x"]
    random.Random(0).shuffle(texts)
    corpus = [*enumerate(texts), *odd_rows(), (None, generate_text(4, 30))]
    groups_df = group_near_duplicates(
        make_documents_df(spark, corpus), MinHash(size), tile_bytes
    )
    assert_same_rows(groups_df, brute_force_near_duplicates(corpus, size))


def test_skips_pairwise_comparison_for_documents_sharing_only_boilerplate(
    spark, monkeypatch
):
    tiled_ids = []
    original_tiles = near_duplicates._tiles

    def spy_tiles(members_df, tile_bytes):
        tiled_ids.extend(row.doc_id for row in members_df.collect())
        return original_tiles(members_df, tile_bytes)

    monkeypatch.setattr(near_duplicates, "_tiles", spy_tiles)
    corpus = [
        (n, f"{generate_text(0, 100)} {generate_text(n, 35)}") for n in range(1, 400)
    ]
    corpus.append((400, f"{corpus[-1][1]} again"))
    groups_df = group_near_duplicates(make_documents_df(spark, corpus))
    assert_same_rows(
        groups_df.where("not kept").select("doc_id", "component_id"), [(400, 399)]
    )
    assert set(tiled_ids) <= {399, 400}


def test_densified_signatures_estimate_similarity_without_bias():
    minhash = MinHash(shingle_words=1)
    for n_words in (3, 30, 600):
        starts = (
            1000 * pair + shift for pair in range(200) for shift in (0, n_words // 3)
        )
        word_ranges = [range(start, start + n_words) for start in starts]
        shingle_sets = minhash.shingle_sets(
            pa.array([" ".join(map(str, words)) for words in word_ranges])
        )
        signatures = minhash.signatures(shingle_sets)
        assert all(
            np.isin(signatures[index], shingle_sets.row(index)).all()
            for index in range(len(shingle_sets))
        )
        assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(
            0.5, abs=0.015
        )


def test_connected_components_handles_long_chains_and_hubs(spark):
    nodes = random.Random(0).sample(range(-300, 300), 600)
    edges = [
        *zip(nodes[:200], nodes[1:200]),
        *((nodes[200], node) for node in nodes[200:500]),
    ]
    labels = reference_connected_components(nodes, edges)
    components_df = connected_components(
        table(spark, [*edges, *edges, (None, 1)], "a long, b long")
    )
    assert_same_rows(
        components_df,
        [(node, label) for node, label in labels.items() if node != label],
    )


def test_empty_input_returns_no_groups(spark):
    assert group_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_query_matches_brute_force(spark, sample_dir):
    expected = brute_force_near_duplicates(
        read_stored_rows(sample_dir, "documents", "doc_id", "text"), 2
    )
    assert_same_rows(queries.near_duplicate_groups(spark, sample_dir), expected)
