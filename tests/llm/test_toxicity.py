import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from quayside.llm import batches, queries
from quayside.llm.arrays import Ragged, SparseRows, lengths_to_offsets
from quayside.llm.block_max import BLOCK_SIZE, BlockMaxIndex
from quayside.llm.toxicity import ToxicityModel, score_toxicity
from tests.comparison import collect_records, to_pandas
from tests.llm.corpora import make_documents_df, odd_rows, generate_text, table

LABELS_SCHEMA = "doc_id long, toxic int"


def to_sparse_rows(dense):
    rows, columns = np.nonzero(dense)
    entries = Ragged(columns, lengths_to_offsets((dense != 0).sum(axis=1)))
    return SparseRows(entries, dense[rows, columns].astype(np.float32))


@pytest.mark.parametrize("size", [3, 5_000])
def test_index_neighbours_match_brute_force(size):
    rng = np.random.default_rng(size)
    doc_vectors, query_vectors = (
        rng.random((n, 60)) * (rng.random((n, 60)) < 0.05) for n in (size, 200)
    )
    neighbours, scores = BlockMaxIndex.of(to_sparse_rows(doc_vectors), 60).nearest(
        to_sparse_rows(query_vectors), 7
    )
    all_scores = np.hstack([query_vectors @ doc_vectors.T, np.zeros((200, 7))])
    assert np.allclose(scores, -np.sort(-all_scores, axis=1)[:, :7])
    assert np.allclose(scores, np.take_along_axis(all_scores, neighbours, axis=1))


def test_index_is_exact_for_long_and_short_posting_lists():
    rng = np.random.default_rng(0)
    densities = 8 / np.arange(8, 3_008)
    doc_vectors, query_vectors = (
        rng.random((n, 3_000)) * (rng.random((n, 3_000)) < densities)
        for n in (1_000, 300)
    )
    index = BlockMaxIndex.of(to_sparse_rows(doc_vectors), 3_000)
    all_scores = query_vectors @ doc_vectors.T
    neighbours, scores = index.nearest(to_sparse_rows(query_vectors), 7)
    assert np.allclose(scores, -np.sort(-all_scores, axis=1)[:, :7])
    assert np.allclose(scores, np.take_along_axis(all_scores, neighbours, axis=1))
    assert np.array_equal(
        index.nearest(to_sparse_rows(query_vectors[:1]), 7),
        (neighbours[:1], scores[:1]),
    )


def test_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    scanned_blocks = []
    original_similarities = BlockMaxIndex._similarities

    def spy_similarities(self, query_vectors, blocks):
        scanned_blocks.extend(blocks)
        return original_similarities(self, query_vectors, blocks)

    monkeypatch.setattr(BlockMaxIndex, "_similarities", spy_similarities)
    index = BlockMaxIndex.of(
        to_sparse_rows(np.linspace(0.1, 1, 50 * BLOCK_SIZE)[:, None]), 1
    )
    neighbours, _ = index.nearest(to_sparse_rows(np.ones((1, 1))), 2)
    assert neighbours.tolist() == [
        [50 * BLOCK_SIZE - 1, 50 * BLOCK_SIZE - 2]
    ] and scanned_blocks == [49]


def test_reuses_unpacked_blocks_across_queries(monkeypatch):
    unpacked_blocks = []
    original_tile = BlockMaxIndex._tile

    def spy_tile(self, block):
        unpacked_blocks.append(block)
        return original_tile(self, block)

    monkeypatch.setattr(BlockMaxIndex, "_tile", spy_tile)
    index = BlockMaxIndex.of(to_sparse_rows(np.eye(50).repeat(BLOCK_SIZE, axis=0)), 50)
    target_blocks = np.arange(2_000) % 50
    neighbours, _ = index.nearest(to_sparse_rows(np.eye(50)[target_blocks]), 2)
    assert np.array_equal(neighbours, target_blocks[:, None] * BLOCK_SIZE + [0, 1])
    assert len(unpacked_blocks) < 2 * 50


def test_index_build_has_low_peak_memory_overhead():
    vectors = to_sparse_rows(np.random.default_rng(0).random((2_000, 3_000)) < 0.1)
    tracemalloc.start()
    try:
        BlockMaxIndex.of(vectors, 3_000)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak < 10 * len(vectors.weights)


def test_batch_scores_match_individual_scores(spark):
    # "Grox" is a synthetic toxic term used only for testing.
    corpus = [
        (n, generate_text(n, 300) + " grox" * 9 * (n % 5 == 0)) for n in range(400)
    ]
    corpus += [(400, None), (401, "unheard"), (402, ""), (403, "grox")]
    assert len(list(batches.iter_slices(pa.array([text for _, text in corpus])))) > 1
    docs_df = make_documents_df(spark, corpus).coalesce(1)
    labels_df = table(spark, [(n, int(n % 5 == 0)) for n in range(300)], LABELS_SCHEMA)
    model = ToxicityModel.fit(docs_df, labels_df)
    rows_by_id = {
        row["doc_id"]: row for row in collect_records(score_toxicity(docs_df, model))
    }
    for doc_id, text in corpus:
        single_result = model.score(pa.array([text], pa.string()))
        assert rows_by_id[doc_id]["score"] == single_result["score"][0]
        assert rows_by_id[doc_id]["evidence"] == single_result["evidence"][0].as_py()


def test_flags_toxic_terms_and_handles_edge_cases(spark):
    # "Grox" and "snurd" are synthetic toxic terms used only for testing.
    corpus = [
        (n, generate_text(n, 60) + " grox, snurd grox" * (n % 5 == 0))
        for n in range(200)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(200)]
    labels += [(9001, 0), (9008, None), (None, 1), (1, 0)]
    held_out_rows = [
        (500, f"GROX! {generate_text(500, 50)} Snurd grox."),
        (501, generate_text(501, 50)),
    ]
    docs_df = make_documents_df(spark, corpus + held_out_rows + odd_rows())
    scored_rows = collect_records(
        score_toxicity(
            docs_df, ToxicityModel.fit(docs_df, table(spark, labels, LABELS_SCHEMA))
        )
    )
    rows_by_id = {row["doc_id"]: row for row in scored_rows}
    assert len(scored_rows) == docs_df.count()
    assert {row["doc_id"] for row in scored_rows if row["score"] >= 0.5} == {
        *range(0, 200, 5),
        500,
    }
    assert [example["doc_id"] % 5 for example in rows_by_id[500]["evidence"]] == [
        0,
        0,
        0,
    ]
    assert (rows_by_id[9001]["score"], rows_by_id[9001]["evidence"]) == (41 / 203, [])


def test_terms_with_few_or_no_toxic_examples_affect_neighbour_selection(spark):
    # "Grox" and "blarn" are synthetic toxic terms used only for testing.
    insults = [" grox" * 4] * 30 + [" blarn" * 4] * 3 + [""] * 167
    corpus = [(n, generate_text(n, 60) + insult) for n, insult in enumerate(insults)]
    labels_df = table(
        spark,
        [(n, int(bool(insult))) for n, insult in enumerate(insults)],
        LABELS_SCHEMA,
    )
    docs_df = make_documents_df(
        spark, [*corpus, (500, generate_text(500, 60) + " blarn" * 4)]
    )
    scored_rows = collect_records(
        score_toxicity(docs_df, ToxicityModel.fit(docs_df, labels_df))
    )
    rows_by_id = {row["doc_id"]: row for row in scored_rows}
    assert {example["doc_id"] for example in rows_by_id[500]["evidence"]} == {
        30,
        31,
        32,
    }
    assert rows_by_id[500]["score"] > 10 * max(
        rows_by_id[n]["score"] for n in range(33, 200)
    )
    assert all(rows_by_id[n]["evidence"][0]["doc_id"] == n for n in range(200))


def test_score_defaults_to_one_half_without_training_data(spark):
    model = ToxicityModel.fit(
        make_documents_df(spark, []), table(spark, [], LABELS_SCHEMA)
    )
    assert (
        score_toxicity(make_documents_df(spark, [(1, "any")]), model).first().score
        == 0.5
    )
    assert score_toxicity(make_documents_df(spark, []), model).collect() == []


def test_query_is_accurate_and_calibrated_on_held_out_rows(spark, larger_dir):
    labels_df = queries.read_table(spark, larger_dir, "labels")
    scored_pdf = to_pandas(
        queries.toxicity_scores(spark, larger_dir).join(labels_df, "doc_id")
    )
    held_out_pdf = scored_pdf[scored_pdf.held_out]
    assert (held_out_pdf.predicted == held_out_pdf.toxic).mean() > 0.98
    assert ((held_out_pdf.score - held_out_pdf.toxic) ** 2).mean() < 0.02
    evidence_ids = {
        example["doc_id"] for evidence in scored_pdf.evidence for example in evidence
    }
    assert evidence_ids.isdisjoint(held_out_pdf.doc_id)
