"""Upserts and deletes on plain Parquet, by appending change sets instead of rewriting rows."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.joins import (
    fetch_matching,
    semi_join,
    anti_join_with_hash_probe,
    split_duplicate_candidates,
    skew_tolerant_join,
)
from quayside.sources import files
from quayside.sources.scratch import materialize
from quayside.sources.tables import column_names, empty_df

SIGN_COLUMN = "change_sign"
_VERSION_COLUMN = "change_version"


def build_change_set(added: DataFrame, removed: DataFrame | None = None) -> DataFrame:
    """Build a change set with `change_sign` 1 for added rows and -1 for removed rows."""
    changes_df = added.withColumn(SIGN_COLUMN, F.lit(1))
    if removed is None:
        return changes_df
    return changes_df.unionByName(
        removed.withColumn(SIGN_COLUMN, F.lit(-1)), allowMissingColumns=True
    )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, using null-safe key comparison.

    Each write appends one versioned change set (see `build_change_set`). Writes are therefore
    atomic, scale with the rows written, and can be consumed incrementally by downstream tables.
    Writing an existing `version` is a no-op, which makes retries idempotent. Reads start from
    the latest `snapshot`, which is taken every `snapshot_every` writes unless that is None.
    History is never deleted. Use one writer at a time; if two write concurrently, one fails.
    Files are sorted by `cluster_by` to enable data skipping for filters on those columns.
    """

    path: str
    schema: str
    keys: tuple[str, ...]
    snapshot_every: int | None = 100
    cluster_by: tuple[str, ...] = ()

    def version(self, spark: SparkSession) -> int:
        """Return the latest committed version, or 0 if there is none."""
        snapshot_version = max(self._committed(spark, "snapshots"), default=0)
        return max(
            self._committed(spark, "changes", snapshot_version),
            default=snapshot_version,
        )

    def read(
        self,
        spark: SparkSession,
        version: int | None = None,
        row_filter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        """Read the rows that pass `row_filter`, as of `version` (the latest by default).

        The filter is pushed down to the base scan, before later changes are merged.
        """
        folders = self._folders(spark, version)
        df = row_filter(self._scan(spark, folders[:1]))
        if len(folders) > 1:
            changes_df = self._scan(spark, folders[1:])
            changed_keys_df = changes_df.select(*self.keys)
            unchanged_df = skew_tolerant_join(
                df, changed_keys_df, self.keys, "anti", nulls_match=True
            )
            df = unchanged_df.unionByName(row_filter(self._newest(changes_df)))
        return self._present(df)

    def read_resolved(self, spark: SparkSession) -> DataFrame:
        """Read the current rows, optimized for jobs that scan them several times.

        Later changes are resolved once into scratch tables, so subsequent scans need no shuffle.
        """
        folders = self._folders(spark, None)
        df = self._scan(spark, folders[:1])
        if len(folders) > 1:
            unique_df, duplicate_candidates_df = split_duplicate_candidates(
                self._scan(spark, folders[1:]), self.keys
            )
            changes_df = unique_df.unionByName(
                materialize(self._newest(duplicate_candidates_df), "newest")
            )
            unchanged_df = anti_join_with_hash_probe(
                df, changes_df.select(*self.keys), nulls_match=True
            )
            df = unchanged_df.unionByName(changes_df)
        return self._present(df)

    def read_part(
        self,
        spark: SparkSession,
        row_filter: Callable[[DataFrame], DataFrame],
        version: int | None = None,
    ) -> DataFrame:
        """Like `read`, but also push `row_filter` down to the scan of every change set.

        The filter must reference only key columns, unless the table is written only by
        `replace_rows`, whose change sets include every column of each removed row.
        """
        return self._present(
            self._newest(row_filter(self._scan(spark, self._folders(spark, version))))
        )

    def fetch(self, wanted: DataFrame) -> DataFrame:
        """Look up the rows matching `wanted` using `read_part`. Only matching rows are shuffled."""
        row_filter = partial(fetch_matching, wanted=wanted, nulls_match=True)
        return self.read_part(wanted.sparkSession, row_filter)

    def read_matching(self, wanted: DataFrame, version: int | None = None) -> DataFrame:
        """Read the rows matching `wanted`, using a null-safe semi join on all of its columns."""
        spark = wanted.sparkSession
        return self.read(
            spark, version, lambda df: semi_join(df, wanted, nulls_match=True)
        )

    def changes(self, spark: SparkSession, after: int, until: int) -> DataFrame:
        """Read the change sets from version `after` (exclusive) to `until` (inclusive)."""
        change_sets = self._committed(spark, "changes", max(after, 0))
        folders = [
            path for version, path in change_sets.items() if after < version <= until
        ]
        return self._scan(spark, folders).drop(_VERSION_COLUMN)

    def last_changes(self, spark: SparkSession) -> DataFrame:
        """Read the latest change set, including `change_sign`."""
        latest_version = self.version(spark)
        return self.changes(spark, latest_version - 1, latest_version)

    def upsert(
        self,
        df: DataFrame,
        removed: DataFrame | None = None,
        version: int | None = None,
    ) -> None:
        """Upsert `df` by key and delete the keys in `removed`.

        Existing rows are not read, so the change set does not record which rows were replaced.
        """
        self._commit(build_change_set(df, removed), version)

    def replace_rows(
        self, old_df: DataFrame, new_df: DataFrame, version: int | None = None
    ) -> None:
        """Replace the stored rows `old_df` with `new_df`, writing only the rows that differ."""
        changes_df = build_change_set(new_df)
        if self.version(new_df.sparkSession):
            net_sign = F.sum(SIGN_COLUMN).cast("int").alias(SIGN_COLUMN)
            changes_df = (
                build_change_set(new_df, old_df)
                .groupBy(*column_names(self.schema))
                .agg(net_sign)
            )
        self._commit(changes_df.where(F.col(SIGN_COLUMN) != 0), version)

    def sync(self, df: DataFrame) -> None:
        """Update the table to match `df` exactly, writing only the rows that differ."""
        self.replace_rows(self.read(df.sparkSession), df)

    def snapshot(self, spark: SparkSession) -> None:
        """Write a full snapshot of the current rows, so reads can skip existing change sets."""
        version = self.version(spark)
        if len(self._folders(spark, version)) > 1:
            self._store(
                build_change_set(self.read(spark, version)), "snapshots", version
            )

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        latest_row = F.max_by(
            F.struct(*changes_df.columns), F.struct(_VERSION_COLUMN, SIGN_COLUMN)
        )
        return (
            changes_df.groupBy(*self.keys).agg(latest_row.alias("row")).select("row.*")
        )

    def _present(self, df: DataFrame) -> DataFrame:
        return df.where(F.col(SIGN_COLUMN) > 0).select(*column_names(self.schema))

    def _committed(
        self, spark: SparkSession, subfolder: str, since: int = 0
    ) -> dict[int, str]:
        return files.list_committed_versions(
            spark, f"{self.path}/{subfolder}", since=since
        )

    def _commit(self, changes_df: DataFrame, version: int | None) -> None:
        spark = changes_df.sparkSession
        latest_version = self.version(spark)
        version = latest_version + 1 if version is None else version
        if version < latest_version:
            raise ValueError(
                f"{self.path} is at version {latest_version}, so {version} cannot be written"
            )
        if version > latest_version:
            self._store(changes_df, "changes", version)
        if (
            self.snapshot_every
            and len(self._folders(spark, version)) > self.snapshot_every
        ):
            self.snapshot(spark)

    def _store(self, changes_df: DataFrame, subfolder: str, version: int) -> None:
        version_column = F.lit(version).cast("bigint").alias(_VERSION_COLUMN)
        df = changes_df.select(*column_names(self.schema), SIGN_COLUMN, version_column)
        if self.cluster_by:
            df = df.orderBy(*self.cluster_by)
        with files.new_version(
            changes_df.sparkSession, f"{self.path}/{subfolder}", version
        ) as folder:
            df.write.options(**files.SUCCESS_MARKER_OPTIONS).parquet(folder)

    def _folders(self, spark: SparkSession, version: int | None) -> list[str]:
        """List the folders of the latest snapshot, if any, and later changes, up to `version`."""
        max_version = float("inf") if version is None else version
        snapshots = self._committed(spark, "snapshots")
        snapshot_version = max((v for v in snapshots if v <= max_version), default=0)
        change_sets = self._committed(spark, "changes", snapshot_version)
        change_folders = [
            path
            for v, path in change_sets.items()
            if snapshot_version < v <= max_version
        ]
        return (
            [snapshots[snapshot_version], *change_folders]
            if snapshot_version
            else change_folders
        )

    def _scan(self, spark: SparkSession, folders: list[str]) -> DataFrame:
        schema = f"{self.schema}, {SIGN_COLUMN} int, {_VERSION_COLUMN} bigint"
        return (
            spark.read.schema(schema).parquet(*folders)
            if folders
            else empty_df(spark, schema)
        )
