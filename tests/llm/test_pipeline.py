import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from quayside.llm import decontamination
from tests.comparison import collect_records, to_pandas
from tests.llm.corpora import (
    make_documents_df,
    replace_random_words,
    odd_rows,
    generate_text,
    read_stored_rows,
)

EXTRA_COLUMNS_DDL = ", lang string, source string, n_chars long"
BENCHMARK_ITEM = generate_text(7000, 30)
# The email address is synthetic test data.
INJECTED_DOCS = [
    (101, "spam " * 80),
    (102, generate_text(1, 300)),
    (103, replace_random_words(generate_text(2, 300), 0, 2)),
    (104, f"{generate_text(104, 100)} {BENCHMARK_ITEM}"),
    (105, f"{generate_text(105, 100)} jo@example.org"),
]
CORPUS = [(n, generate_text(n, 300)) for n in range(30)] + INJECTED_DOCS + odd_rows()
REMOVED_IDS_BY_STAGE = {
    "quality": [101, 9001, 9002, 9003, 9004, 9005, 9007, None],
    "near_duplicates": [102, 103, 9008, 9009],
    "decontamination": [104],
    "pii": [],
}


@pytest.fixture(scope="module")
def side_tables(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("side")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        data_dir / "benchmark.parquet",
    )
    labels = {"doc_id": [*range(20), 101], "quality": [1] * 20 + [0]}
    pq.write_table(pa.table(labels), data_dir / "labels.parquet")
    return str(data_dir)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_and_empty_input(spark, side_tables, name, stage):
    input_rows = [
        (doc_id, text, None, ["a", None][(doc_id or 0) % 2], None)
        for doc_id, text in CORPUS
    ]
    result_df = stage(
        spark, make_documents_df(spark, input_rows, EXTRA_COLUMNS_DDL), side_tables
    )
    output_rows = collect_records(result_df)
    assert result_df.columns == [
        *corpus_pipeline.DOCUMENT_COLUMNS,
        *["copy"] * (name == "mixing"),
    ]
    if name == "mixing":
        assert {row["copy"] for row in output_rows} == {1, 2} and all(
            row["text"] for row in output_rows
        )
    else:
        ids = [row["doc_id"] for row in output_rows] + REMOVED_IDS_BY_STAGE[name]
        assert sorted(ids, key=str) == sorted((doc_id for doc_id, _ in CORPUS), key=str)
        assert any("jo@example.org" in (row["text"] or "") for row in output_rows) == (
            name != "pii"
        )
    assert (
        stage(
            spark, make_documents_df(spark, [], EXTRA_COLUMNS_DDL), side_tables
        ).collect()
        == []
    )


def test_quality_stage_trains_on_all_labels(spark, tmp_path):
    good_df = make_documents_df(
        spark, [(n, generate_text(n, 12)) for n in range(6000)], EXTRA_COLUMNS_DDL
    )
    # The spam is synthetic test data. It sorts last by hash, so sampling would exclude it.
    spam_template = "WIN $$$ NOW !!! CLICK >>> FREE ### PRIZE *** {}"
    spam_df = make_documents_df(
        spark,
        [(n, spam_template.format(n)) for n in range(6000, 8000)],
        EXTRA_COLUMNS_DDL,
    )
    spam_df = spam_df.where("xxhash64(text) > 0.8 * pow(2, 63)")
    labels = {"doc_id": list(range(8000)), "quality": [1] * 6000 + [0] * 2000}
    pq.write_table(pa.table(labels), tmp_path / "labels.parquet")
    output_rows = collect_records(
        corpus_pipeline.keep_good_quality(spark, good_df.union(spam_df), str(tmp_path))
    )
    assert spam_df.count() > 100
    assert sorted(row["doc_id"] for row in output_rows) == list(range(6000))


def test_decontamination_stage_trains_on_all_documents(spark, side_tables, monkeypatch):
    original_svd = decontamination.right_singular_vectors
    training_texts = []

    def spy_svd(matrix, *args, **kwargs):
        training_texts.extend(row.get("text") for row in collect_records(matrix))
        return original_svd(matrix, *args, **kwargs)

    monkeypatch.setattr(decontamination, "right_singular_vectors", spy_svd)
    texts = [
        *(generate_text(n, 20) for n in range(600)),
        generate_text(600, 20_000),
        f"{generate_text(601, 50)} {BENCHMARK_ITEM}",
    ]
    docs_df = make_documents_df(spark, list(enumerate(texts)), EXTRA_COLUMNS_DDL)
    output_rows = collect_records(
        corpus_pipeline.keep_uncontaminated(spark, docs_df, side_tables)
    )
    assert sorted(row["doc_id"] for row in output_rows) == list(range(601))
    assert len(training_texts) == 603 and set(training_texts) == {
        *texts,
        BENCHMARK_ITEM,
    }


def test_end_to_end_pipeline_produces_clean_mix(spark, sample_dir):
    mix_pdf = to_pandas(corpus_pipeline.run_pipeline(spark, sample_dir))
    first_copy_pdf = mix_pdf[mix_pdf["copy"] == 1]
    assert (
        len(first_copy_pdf) > 500
        and first_copy_pdf.doc_id.is_unique
        and first_copy_pdf.text.is_unique
    )
    assert (mix_pdf.n_chars == mix_pdf.text.str.len()).all() and mix_pdf[
        "copy"
    ].max() == 2
    combined_text = "\n".join(first_copy_pdf.text)
    benchmark_items = [
        item for (item,) in read_stored_rows(sample_dir, "benchmark", "text")
    ]
    assert not any(
        forbidden in combined_text for forbidden in [*benchmark_items, "example.com"]
    )
    # The classifier trains on only 400 labels here, so a few mixed-quality texts may pass.
    junk_pattern = re.compile(r"%%%|!!| \| ")
    input_junk_count = sum(
        bool(junk_pattern.search(t))
        for (t,) in read_stored_rows(sample_dir, "documents", "text")
    )
    assert (
        first_copy_pdf.text.str.contains(junk_pattern).sum() <= 0.02 * input_junk_count
    )
