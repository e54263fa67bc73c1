import numpy as np
import pytest

from quayside.llm import queries
from quayside.llm.mixing import expand_copies, plan_mix
from tests.comparison import assert_same_rows, to_pandas
from tests.llm.corpora import (
    make_documents_df,
    odd_rows,
    generate_text,
    read_stored_rows,
    table,
    split_words,
)

WEIGHTS_SCHEMA = "source string, weight double"
TARGET_COLUMNS = ("doc_id", "size", "source_size", "target")


def compute_capped_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    targets, budget = {}, 1.5 * sum(source_sizes.values())
    while True:
        allocations = {
            source: budget * w / sum(weights.values()) for source, w in weights.items()
        }
        over_cap = [
            source
            for source in allocations
            if allocations[source] > 2 * source_sizes[source]
        ]
        if not over_cap:
            return targets | allocations
        for source in over_cap:
            targets[source] = 2.0 * source_sizes[source]
            budget -= targets[source]
            del weights[source]


def expected_rows(corpus):
    source_sizes = dict.fromkeys((source for *_, source in corpus), 0)
    for _, text, source in corpus:
        source_sizes[source] += len(split_words(text))
    targets = compute_capped_targets(source_sizes)
    return [
        (doc_id, len(split_words(text)), source_sizes[source], targets[source])
        for doc_id, text, source in corpus
    ]


def test_query_meets_source_targets_with_exponentially_tilted_rates(spark, sample_dir):
    corpus = read_stored_rows(sample_dir, "documents", "doc_id", "text", "source")
    result_df = queries.source_mix(spark, sample_dir)
    assert_same_rows(result_df.select(*TARGET_COLUMNS), expected_rows(corpus))
    mix_pdf = to_pandas(result_df)
    assert (mix_pdf.taken == mix_pdf.copies * mix_pdf["size"]).all()
    assert (
        (mix_pdf.copies - mix_pdf.rate).abs() < 1
    ).all() and mix_pdf.copies.max() == 2
    for _, group in mix_pdf.groupby(
        mix_pdf.doc_id.map({doc_id: source for doc_id, _, source in corpus})
    ):
        assert (group.rate * group["size"]).sum() == pytest.approx(
            group.target.max(), rel=2e-4
        )
        assert group.taken.sum() == pytest.approx(group.target.max(), rel=0.02)
        tilts = (np.log(group.rate) / group["size"])[group.rate < 2]
        assert np.allclose(tilts, tilts.mean())


def test_plan_handles_edge_cases_and_is_deterministic(spark):
    sources = ["b", None, "B", "é", "", "b", "b"]
    corpus = [
        (doc_id, generate_text(doc_id, 5 + 37 * doc_id % 900)) for doc_id in range(200)
    ] + odd_rows()
    corpus = [(*row, sources[(row[0] or 0) % 7]) for row in corpus] + [
        (500, None, "wordless")
    ]
    docs_df = make_documents_df(spark, corpus, ", source string")
    plan_df = plan_mix(docs_df, queries.source_weights(docs_df), 1.5)
    assert_same_rows(plan_df.select(*TARGET_COLUMNS), expected_rows(corpus))
    assert not plan_df.where(
        "size = 0 and copies > 0 or copies > 2 or kept != 'extra'"
    ).count()
    assert_same_rows(
        plan_mix(docs_df.repartition(5), queries.source_weights(docs_df), 1.5), plan_df
    )


def test_excess_budget_caps_copies_and_excludes_unweighted_sources(spark):
    docs_df = make_documents_df(
        spark, [(1, "a b", "x"), (2, "c", "y"), (3, "d", "z")], ", source string"
    )
    weights_df = table(
        spark, [("x", 1.0), ("y", float("nan")), ("absent", 9.0)], WEIGHTS_SCHEMA
    )
    mix_df = expand_copies(plan_mix(docs_df, weights_df, total_share=9, max_copies=3))
    assert_same_rows(mix_df.select("doc_id", "copy"), [(1, 1), (1, 2), (1, 3)])
    assert (
        plan_mix(docs_df.limit(0), queries.source_weights(docs_df.limit(0))).collect()
        == []
    )


def test_short_documents_fill_remaining_budget_when_first_candidate_is_too_long(spark):
    corpus = [
        (doc_id, generate_text(doc_id, 5 if doc_id else 950), "x")
        for doc_id in range(11)
    ]
    docs_df = make_documents_df(spark, corpus, ", source string")
    weights_df = table(spark, [("x", 1.0)], WEIGHTS_SCHEMA)
    assert (
        to_pandas(plan_mix(docs_df, weights_df, total_share=1.03)).taken.sum() == 1030
    )
