"""File-based tables that support full overwrites and appends."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from quayside.sources import files

# Approximate micro-batch size when processing a backlog, to limit the work lost on failure.
BATCH_BYTES = 256 * 2**30


@cache
def column_names(schema: str) -> tuple[str, ...]:
    """Return the column names of a DDL schema."""
    return tuple(StructType.fromDDL(schema).fieldNames())


def single_row_df(spark: SparkSession, schema: str, **values: Any) -> DataFrame:
    """Create a single-row DataFrame from `values`, which may be literals or column expressions."""
    fields = StructType.fromDDL(schema).fields
    columns = [F.lit(values[f.name]).cast(f.dataType).alias(f.name) for f in fields]
    return spark.range(1, numPartitions=1).select(*columns)


def empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_struct = F.lit(None).cast(f"struct<{schema}>").alias("row")
    return spark.range(1).limit(0).select(null_struct).select("row.*")


@dataclass(frozen=True)
class Table:
    """A table backed by a file or folder, in any format and file system the session supports."""

    path: str
    schema: str | None = None
    format: str = "parquet"
    partition_by: tuple[str, ...] = ()

    def exists(self, spark: SparkSession) -> bool:
        """Return whether the table's path exists."""
        return files.exists(spark, self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the table's current rows."""
        return self._conform(self._reader(spark.read).load(self.path))

    def read_checked(self, spark: SparkSession) -> DataFrame:
        """Read the table, raising on missing declared columns instead of reading them as nulls."""
        stored_columns = spark.read.format(self.format).load(self.path).columns
        if missing_columns := [
            name for name in column_names(self.schema) if name not in stored_columns
        ]:
            raise ValueError(
                f"{self.path} lacks the columns {', '.join(missing_columns)}"
            )
        return self.read(spark)

    def read_committed(self, spark: SparkSession) -> DataFrame:
        """Read the table, raising if a failed `replace` left it empty or partially written."""
        if self.format != "delta" and not files.is_committed(spark, self.path):
            raise RuntimeError(
                f"{self.path} is missing or incomplete; rebuild it first"
            )
        return self.read(spark)

    def read_or_empty(self, spark: SparkSession) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist."""
        return self.read(spark) if self.exists(spark) else empty_df(spark, self.schema)

    def read_stream(self, spark: SparkSession, **options: Any) -> DataFrame:
        """Read the table as a stream, starting from the earliest file."""
        if "maxFilesPerTrigger" not in options:
            options.setdefault("maxBytesPerTrigger", BATCH_BYTES)
        path = self.path
        if files.is_file(spark, path):
            # The file source only accepts directories and globs, so wrap the file name in a glob.
            folder, separator, file_name = path.rpartition("/")
            path = f"{folder}{separator}{{{file_name}}}"
        return self._conform(
            self._reader(spark.readStream).options(**options).load(path)
        )

    def create(self, rows: DataFrame) -> int:
        """Create the table and return the number of rows written. Fails if it already exists."""
        return self._write(rows, "errorifexists", {})["rows"]

    def replace(self, rows: DataFrame) -> int:
        """Overwrite the table's data and schema, and return the number of rows written."""
        return self._write(rows, "overwrite", {})["rows"]

    def replace_counting(
        self, rows: DataFrame, conditions: Mapping[str, Column]
    ) -> dict[str, int]:
        """Overwrite the table and count the rows matching each condition in the same pass."""
        counts = self._write(rows, "overwrite", conditions)
        return {name: counts[name] for name in conditions}

    def append(self, rows: DataFrame) -> int:
        """Append rows, creating the table if needed, and return the number of rows written."""
        if files.exists(rows.sparkSession, f"{self.path}/_spark_metadata"):
            raise RuntimeError(
                f"{self.path} is a stream's file sink, which would hide added rows"
            )
        return self._write(rows, "append", {})["rows"]

    def insert_missing(self, rows: DataFrame, keys: Sequence[str]) -> int:
        """Append rows with new `keys` and return their count. Keys must be unique on both sides."""
        existing_df = self.read_or_empty(rows.sparkSession)
        return self.append(rows.join(existing_df, list(keys), "anti"))

    def stream_writer(self, rows: DataFrame) -> DataStreamWriter:
        """Return a streaming writer that appends each row exactly once."""
        writer = (
            self._conform(rows)
            .writeStream.format(self.format)
            .option("path", self.path)
        )
        return writer.outputMode("append").partitionBy(*self.partition_by)

    def _reader(self, reader):
        reader = reader.format(self.format)
        # Delta tables store their own schema and reject a user-specified one.
        return (
            reader.schema(self.schema)
            if self.schema and self.format != "delta"
            else reader
        )

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.select(*column_names(self.schema)) if self.schema else rows

    def _write(
        self, rows: DataFrame, mode: str, conditions: Mapping[str, Column]
    ) -> dict[str, int]:
        # Count in the write stage so that upstream stage retries do not inflate the counts.
        conditions = {**conditions, "rows": F.lit(True)}
        observation = Observation()
        count_exprs = [
            F.count_if(condition).alias(name) for name, condition in conditions.items()
        ]
        writer = (
            self._conform(rows)
            .observe(observation, *count_exprs)
            .write.format(self.format)
        )
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        if mode == "overwrite":
            writer = writer.options(
                partitionOverwriteMode="static", overwriteSchema=True
            )
        writer.options(**files.SUCCESS_MARKER_OPTIONS).mode(mode).save(self.path)
        counts = observation.get
        return {name: counts.get(name, 0) for name in conditions}
