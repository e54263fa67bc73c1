import subprocess
import sys

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from quayside.llm import batches, queries, texts
from quayside.llm.arrays import KeyTable, Ragged, SparseRows, lengths_to_offsets
from quayside.llm.learning import Calibration
from tests.llm.corpora import split_words

KEYS = st.integers(0, 2**64 - 1)


@settings(deadline=None)
@given(st.dictionaries(KEYS, st.integers(0, 99)), st.lists(KEYS))
def test_key_table_lookup_matches_dict(entries, extra_keys):
    table = KeyTable.of(
        np.array([*entries], np.uint64), np.array([*entries.values()], int), -1
    )
    keys = [*entries, *extra_keys]
    assert table.get(np.array(keys, np.uint64)).tolist() == [
        entries.get(k, -1) for k in keys
    ]


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aab\x00é \n", max_size=60)))
def test_word_hashes_are_equal_iff_words_are_equal(batch):
    hashes = texts.word_hashes(
        texts.text_bytes(pa.array(["skipped", *batch], pa.string())[1:])
    )
    assert hashes.lengths.tolist() == [len(split_words(text)) for text in batch]
    words = [word for text in batch for word in split_words(text)]
    assert len({*zip(words, hashes.values)}) == len({*words}) == len({*hashes.values})


def test_term_hashes_ignore_case_and_punctuation():
    terms = texts.term_hashes(pa.array(["“Été”—so, СЛОВО!", "été so слово"]))
    assert terms.row(0).tolist() == terms.row(1).tolist()


def test_sparse_products_match_dense_products():
    rng = np.random.default_rng(0)
    lengths = rng.integers(0, 12, 1200)
    columns = Ragged(rng.integers(0, 30, lengths.sum()), lengths_to_offsets(lengths))
    sparse = SparseRows.counting(columns)
    dense = np.zeros((1200, 30))
    np.add.at(dense, (columns.owners, columns.values), 1)
    right = rng.normal(size=(30, 5))
    left = rng.normal(size=(1200, 5))
    assert np.allclose(sparse.times(right), dense @ right)
    assert np.allclose(sparse.dot(right[:, 0]), dense @ right[:, 0])
    assert np.allclose(sparse.transposed(30).times(left), dense.T @ left)


def test_rebatch_by_key_does_not_split_groups():
    keys = np.repeat(np.arange(9), [1, 30, 2, 2, 1, 4, 20, 1, 3])
    input_batches = (
        pa.record_batch({"key": keys[start : start + 10]}) for start in range(0, 64, 10)
    )
    rebatched = [
        batch["key"].to_pylist()
        for batch in batches.rebatch_by_key(input_batches, "key", 4)
    ]
    assert sum(rebatched, []) == keys.tolist()
    assert len(rebatched) > 3 and sum(len(set(batch)) for batch in rebatched) == 9


def test_calibration_recovers_sigmoid_parameters():
    rng = np.random.default_rng(0)
    scores = rng.normal(size=20_000)
    labels = (rng.random(20_000) < 1 / (1 + np.exp(1 - 3 * scores))).astype(float)
    fitted = Calibration.fit(scores, labels)
    assert np.allclose([fitted.slope, fitted.intercept], [3, -1], atol=0.1)


def test_task_code_unpickles_without_package_installed(tmp_path):
    command = [
        sys.executable,
        "-I",
        "-c",
        "import pickle, sys; pickle.load(sys.stdin.buffer)",
    ]
    subprocess.run(command, input=cloudpickle.dumps(queries), cwd=tmp_path, check=True)
