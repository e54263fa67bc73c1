from collections import Counter

import numpy as np
import pyarrow as pa

from quayside.llm import quality, queries
from quayside.llm.learning import Calibration, log_loss, minimise
from quayside.llm.quality import QualityModel, score_quality
from quayside.llm.sampling import labelled_sample
from quayside.llm.texts import text_bytes, word_hashes
from tests.comparison import assert_same_rows, rows, to_pandas
from tests.llm.corpora import (
    make_documents_df,
    odd_rows,
    generate_text,
    read_stored_rows,
    table,
    split_words,
)

LABELS_SCHEMA = "doc_id long, quality int"
METRIC_COLUMNS = (
    "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed".split()
)


def expected_quality_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(5)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def test_metrics_match_reference_on_edge_cases(spark):
    repeated_phrase = "a b c d e a b c d e "
    corpus = odd_rows() + [
        (1, "a\n \n \na\nA\na \na\r\n\n<a|b>"),
        (2, "x x x x x x"),
        (3, repeated_phrase + generate_text(3, 40)),
        (4, repeated_phrase + generate_text(4, 39)),
    ]
    docs_df = make_documents_df(spark, corpus)
    labels = [
        (9001, 0),
        (9008, 1),
        (9008, 0),
        (9009, None),
        (None, 1),
        (5, 1),
        (3, 7),
        (4, 1),
    ]
    scored_df = score_quality(
        docs_df, QualityModel.fit(docs_df, table(spark, labels, LABELS_SCHEMA))
    )
    assert_same_rows(
        scored_df.select(*METRIC_COLUMNS),
        [expected_quality_metrics(*row) for row in corpus],
    )
    assert not scored_df.where(
        "kept and base_failed or not quality between 0 and 1"
    ).count()


def test_falls_back_to_heuristic_rules_without_labels(spark):
    model = QualityModel.fit(
        make_documents_df(spark, []), table(spark, [], LABELS_SCHEMA)
    )
    scored_df = score_quality(
        make_documents_df(spark, [(1, generate_text(1, 10)), (2, generate_text(2, 9))]),
        model,
    )
    assert_same_rows(
        scored_df.select("doc_id", "quality", "kept"), [(1, 0.5, True), (2, 0.5, False)]
    )
    assert score_quality(make_documents_df(spark, []), model).collect() == []


def test_sample_is_bounded_deterministic_and_deduplicated(spark):
    docs_df = make_documents_df(
        spark, [(doc_id, f"{doc_id % 40:010}") for doc_id in range(120)]
    )
    labels_df = table(
        spark, [(doc_id, doc_id % 2) for doc_id in range(120)], LABELS_SCHEMA
    )
    sample = rows(labelled_sample(docs_df, labels_df, "quality", 25, 10**6))
    assert len({text for _, text, _ in sample}) == len(sample) == 25
    smaller_sample = rows(
        labelled_sample(docs_df.repartition(7), labels_df, "quality", 25, 95)
    )
    assert len(smaller_sample) == 9 and set(smaller_sample) < set(sample)


def fit_in_memory(texts, targets):
    data = text_bytes(pa.array(texts))
    feature_groups = quality._extract_features(data, word_hashes(data))
    row_indices = np.concatenate([group.columns.owners for group in feature_groups])
    col_indices = np.concatenate(
        [group.columns.values + n * 2**16 for n, group in enumerate(feature_groups)]
    )
    weights = np.concatenate([group.weights for group in feature_groups])
    train_mask = np.arange(len(texts)) % 5 != 4

    def compute_margins(params):
        return (
            np.bincount(row_indices, weights * params[col_indices], len(texts))
            + params[-1]
        )

    def objective(params):
        errors = np.zeros(len(texts))
        loss, errors[train_mask] = log_loss(
            compute_margins(params)[train_mask], targets[train_mask]
        )
        gradient = np.append(
            np.bincount(col_indices, weights * errors[row_indices], 2**18), errors.sum()
        )
        return loss + params @ params / 2, gradient + params

    params = minimise(objective, 2**18 + 1)
    return params, Calibration.fit(
        compute_margins(params)[~train_mask], targets[~train_mask]
    )


def test_distributed_fit_matches_in_memory_fit_on_all_labelled_texts(spark):
    texts = ["", "é", "ab" * 70_000, *(generate_text(n, 80) for n in range(6000))]
    corpus = [(n, text.upper() if n % 4 == 0 else text) for n, text in enumerate(texts)]
    labels = {n: int(n % 4 != 0 and n % 23 != 0) for n, _ in corpus}
    docs_pdf = to_pandas(
        make_documents_df(spark, corpus).selectExpr("*", "xxhash64(text) as digest")
    )
    docs_pdf = docs_pdf.sort_values("digest")
    targets = docs_pdf.doc_id.map(labels).to_numpy(float)
    expected_params, expected_calibration = fit_in_memory(list(docs_pdf.text), targets)

    docs_df = make_documents_df(spark, corpus + corpus[:50]).repartition(7)
    model = QualityModel.fit(docs_df, table(spark, list(labels.items()), LABELS_SCHEMA))
    np.testing.assert_allclose(model.parameters, expected_params, atol=1e-7)
    scores = np.linspace(-5, 5, 11)
    np.testing.assert_allclose(
        model.calibration(scores), expected_calibration(scores), atol=1e-7
    )


def test_classifier_is_accurate_and_calibrated_on_held_out_rows(spark, sample_dir):
    docs_df, labels_df = (
        queries.read_table(spark, sample_dir, n) for n in ("documents", "labels")
    )
    model = QualityModel.fit(docs_df, labels_df.where(~queries.in_fold(0)))
    ground_truth_df = labels_df.where(queries.in_fold(0)).selectExpr(
        "doc_id", "quality as good"
    )
    held_out_pdf = to_pandas(
        score_quality(docs_df, model).join(ground_truth_df, "doc_id")
    )
    assert ((held_out_pdf.quality >= 0.5) == held_out_pdf.good).mean() > 0.95
    assert ((held_out_pdf.quality - held_out_pdf.good) ** 2).mean() < 0.04


def test_query_computes_metrics_for_every_document(spark, sample_dir):
    expected = [
        expected_quality_metrics(*row)
        for row in read_stored_rows(sample_dir, "documents", "doc_id", "text")
    ]
    assert_same_rows(
        queries.quality_scores(spark, sample_dir).select(*METRIC_COLUMNS), expected
    )
