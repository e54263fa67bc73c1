import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from quayside import schemas
from quayside.sources import files, scratch, topics
from quayside.sources.keyed import KeyedTable
from quayside.sources.tables import Table, empty_df
from tests.builders import at, make_df
from tests.comparison import assert_same_rows, rows

KEY_VALUE_SCHEMA = "key string, value int"


@pytest.mark.parametrize("table_format", ["parquet", "orc", "json"])
def test_replace_and_append_return_row_counts(spark, tmp_path, table_format):
    table = Table(
        str(tmp_path / "table"), KEY_VALUE_SCHEMA, table_format, partition_by=("key",)
    )
    assert rows(table.read_or_empty(spark)) == []
    assert table.append(make_df(spark, KEY_VALUE_SCHEMA, [("old", 0)])) == 1
    assert table.replace(make_df(spark, KEY_VALUE_SCHEMA, [("a", 1), ("b", None)])) == 2
    assert table.append(make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)])) == 1
    assert_same_rows(table.read(spark), [("a", 1), ("a", 1), ("b", None)])
    assert table.replace(empty_df(spark, KEY_VALUE_SCHEMA)) == 0
    assert rows(table.read(spark)) == []


def test_replace_overwrites_schema(spark, tmp_path):
    table = Table(str(tmp_path / "table"))
    table.replace(make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    table.replace(make_df(spark, "other double", [(0.5,)]))
    assert table.read(spark).dtypes == [("other", "double")]


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(spark, tmp_path):
    table = KeyedTable(str(tmp_path), KEY_VALUE_SCHEMA, ("key",), snapshot_every=2)
    rng = random.Random(1)
    keys = ["a", "b", "c", "d", "", None]
    states = [{}]
    for step in range(5):
        *upserted_keys, deleted_key = rng.sample(keys, 4)
        upserts = dict.fromkeys(upserted_keys, step)
        table.upsert(
            make_df(spark, KEY_VALUE_SCHEMA, list(upserts.items())),
            make_df(spark, KEY_VALUE_SCHEMA, [(deleted_key, -1)]),
        )
        states.append(
            {k: v for k, v in (states[-1] | upserts).items() if k != deleted_key}
        )
    for version, state in enumerate(states):
        assert_same_rows(table.read(spark, version), list(state.items()))
    lookup_keys_df = make_df(spark, "key string", [("a",), (None,), (None,)])
    expected = [pair for pair in states[-1].items() if pair[0] in ("a", None)]
    assert_same_rows(table.read_matching(lookup_keys_df), expected)
    assert len({Path(path).parent for path in table.read(spark).inputFiles()}) <= 2


def test_sync_writes_only_changed_rows(spark, tmp_path):
    table = KeyedTable(str(tmp_path), KEY_VALUE_SCHEMA, ("key",))
    table.sync(
        make_df(spark, KEY_VALUE_SCHEMA, [("same", None), ("changed", 1), ("gone", 1)])
    )
    source_df = make_df(
        spark, KEY_VALUE_SCHEMA, [("same", None), ("changed", 2), ("new", 3)]
    )
    table.sync(source_df)
    expected_changes = [
        ("changed", 1, -1),
        ("changed", 2, 1),
        ("gone", 1, -1),
        ("new", 3, 1),
    ]
    assert_same_rows(table.last_changes(spark), expected_changes)
    table.sync(source_df)
    assert rows(table.last_changes(spark)) == []
    assert_same_rows(table.read(spark), source_df)


def test_failed_upsert_leaves_keyed_table_unchanged(spark, tmp_path):
    table = KeyedTable(str(tmp_path), KEY_VALUE_SCHEMA, ("key",))
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [("a", 1)]))
    failing_col = (
        F.when(F.col("id") < 3, 2).otherwise(F.raise_error("disk full")).alias("value")
    )
    with pytest.raises(Exception, match="disk full"):
        table.upsert(
            spark.range(4, numPartitions=4).select(F.lit("a").alias("key"), failing_col)
        )
    assert rows(table.read(spark)) == [("a", 1)]
    table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [("a", 3)]))
    assert (table.version(spark), rows(table.read(spark))) == (2, [("a", 3)])


def test_read_matching_on_non_key_column_excludes_stale_rows(spark, tmp_path):
    table = KeyedTable(str(tmp_path), KEY_VALUE_SCHEMA, ("key",))
    for batch in (
        [("a", 1), ("b", 2), ("c", 1)],
        [("a", 2), ("b", 1), ("d", 1)],
        [("d", 2)],
    ):
        table.upsert(make_df(spark, KEY_VALUE_SCHEMA, batch))
    assert rows(table.read_matching(make_df(spark, "value int", [(1,)]))) == [
        ("b", 1),
        ("c", 1),
    ]


def test_upsert_is_idempotent_per_version_and_rejects_out_of_order_versions(
    spark, tmp_path
):
    table = KeyedTable(str(tmp_path), KEY_VALUE_SCHEMA, ("key",))
    for value in (1, 2):
        table.upsert(make_df(spark, KEY_VALUE_SCHEMA, [("a", value)]), version=5)
    assert rows(table.read(spark)) == [("a", 1)]
    with pytest.raises(ValueError, match="version 5"):
        table.upsert(make_df(spark, KEY_VALUE_SCHEMA, []), version=1)


def test_create_does_not_overwrite_existing_directory(spark, tmp_path):
    (tmp_path / "precious.txt").write_text("keep")
    with pytest.raises(AnalysisException, match="already exists"):
        Table(str(tmp_path)).create(make_df(spark, KEY_VALUE_SCHEMA, []))
    assert (tmp_path / "precious.txt").exists()


def test_materialize_writes_to_checkpoint_dir_and_prevents_recomputation(spark):
    materialized_df = scratch.materialize(
        spark.range(3).withColumn("now", F.current_timestamp()), "test"
    )
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_SETTING)
    assert materialized_df.inputFiles() and all(
        checkpoint_dir in path for path in materialized_df.inputFiles()
    )
    assert rows(materialized_df) == rows(materialized_df)


def test_cached_unpersists_only_dataframes_it_persisted(spark):
    persisted_df = spark.range(11).persist()
    uncached_df = spark.range(12)
    with scratch.cached(persisted_df), scratch.cached(uncached_df):
        assert uncached_df.is_cached
    assert persisted_df.is_cached and not uncached_df.is_cached
    persisted_df.unpersist()


def test_create_scratch_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.create_scratch_folder(cluster_session, "test")


def test_kafka_records_round_trip(spark):
    kafka_schema = (
        "key binary, value binary, partition int, offset bigint, timestamp timestamp"
    )
    kafka_df = make_df(
        spark, kafka_schema, [(b"po1", "{é}".encode(), 2, 9, at("2026-01-01"))]
    )
    messages_df = topics.from_kafka_records(kafka_df)
    assert messages_df.dtypes == empty_df(spark, schemas.MESSAGES).dtypes
    assert rows(topics.to_kafka_records(messages_df)) == [("po1", "{é}")]


def test_concurrent_write_conflict_fails_one_writer_and_keeps_table_readable(
    spark, tmp_path
):
    table_path = str(tmp_path)

    def read_committed_rows():
        return rows(
            spark.read.parquet(files.list_committed_versions(spark, table_path)[1])
        )

    with pytest.raises(RuntimeError, match="another writer"):
        with files.new_version(spark, table_path, 1) as slow_writer_path:
            spark.range(1).write.parquet(slow_writer_path)
            with files.new_version(spark, table_path, 1) as fast_writer_path:
                spark.range(2).write.parquet(fast_writer_path)
            assert read_committed_rows() == [(0,), (1,)]
    assert read_committed_rows() == [(0,), (1,)]


def test_cleanup_keeps_latest_checkpoint_and_skips_non_temporary_directories(
    spark, tmp_path
):
    checkpoint = scratch.IterationCheckpoint("counting")
    state_df = spark.range(1)
    for _ in range(3):
        state_df = checkpoint.advance(state_df.selectExpr("id + 1 AS id"))
    assert rows(state_df) == [(3,)]
    assert (
        len(list(Path(spark.conf.get(scratch.CHECKPOINT_SETTING)).glob("*-counting-*")))
        == 1
    )
    files.remove_temporary_folder(spark, str(tmp_path))
    assert tmp_path.exists()


def test_list_committed_versions_filters_by_start_version(spark, tmp_path):
    versions = [0, 1, 9, 10, 19, 99, 100, 109, 110, 20_000]
    for version in versions:
        (tmp_path / f"v{version:08d}-attempt").mkdir()
        (tmp_path / f"v{version:08d}-attempt" / "_SUCCESS").touch()
    for since in (*versions, 2, 101, 20_001):
        actual = files.list_committed_versions(spark, str(tmp_path), since=since)
        assert list(actual) == [version for version in versions if version >= since]
