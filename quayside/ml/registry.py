"""Model registry that stores each version as a trees table (a row per tree) and supplier scores."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside import schemas
from quayside.functions.numbers import zero_if_null, safe_divide
from quayside.ml.dataset import FEATURES
from quayside.ml.scoring import DelayModel
from quayside.ml.trees import Ensemble, Node
from quayside.sources import files
from quayside.sources.tables import Table


def load_ensembles(trees_df: DataFrame) -> dict[int, Ensemble]:
    """Load all versions in ascending order. For many versions, use `iter_version_batches`."""
    trees_by_version: dict[int, list] = {}
    for row in trees_df.toArrow().sort_by("tree_id").to_pylist():
        tree = tuple(Node(**node) for node in row["nodes"])
        trees_by_version.setdefault(row["model_version"], []).append(tree)
    return {
        version: Ensemble(FEATURES, tuple(trees_by_version[version]))
        for version in sorted(trees_by_version)
    }


def iter_version_batches(
    trees_df: DataFrame, size: int = 8
) -> Iterator[dict[int, Ensemble]]:
    """Yield all model versions in `trees_df`, loading `size` versions per batch."""
    version_rows = trees_df.select("model_version").distinct().toLocalIterator()
    while batch := [version for (version,) in islice(version_rows, size)]:
        yield load_ensembles(trees_df.where(F.col("model_version").isin(batch)))


def load_latest_model(trees_df: DataFrame, supplier_scores_df: DataFrame) -> DelayModel:
    """Load the highest model version in `trees_df` with the given supplier scores."""
    latest_row = (
        trees_df.select("model_version").orderBy(F.desc("model_version")).first()
    )
    if latest_row is None:
        raise LookupError("no model is registered")
    (ensemble,) = load_ensembles(
        trees_df.where(F.col("model_version") == latest_row[0])
    ).values()
    return DelayModel(ensemble, supplier_scores_df)


def ensemble_to_df(
    spark: SparkSession, ensemble: Ensemble, version: int | None
) -> DataFrame:
    """Convert an ensemble to a DataFrame with one row per tree."""
    schema = StructType.fromDDL(schemas.MODEL_TREES)
    rows = [
        {
            "tree_id": tree_id,
            "model_version": version,
            "nodes": [node._asdict() for node in tree],
        }
        for tree_id, tree in enumerate(ensemble.trees, start=1)
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def compute_feature_importances(trees_df: DataFrame) -> DataFrame:
    """Compute split count, mean gain and importance (normalized gain) per feature and version."""

    def aggregate_split_stats(feature: str):
        splits_on_feature = F.col("feature") == feature
        return F.struct(
            F.lit(feature).alias("feature"),
            F.count_if(splits_on_feature).alias("split_count"),
            zero_if_null(F.avg(F.when(splits_on_feature, F.col("gain")))).alias(
                "mean_gain"
            ),
        )

    nodes_df = trees_df.select("model_version", F.inline_outer("nodes"))
    version_stats_df = nodes_df.groupBy("model_version").agg(
        F.array(*map(aggregate_split_stats, FEATURES)).alias("usage")
    )
    total_gain = F.aggregate(
        "usage.mean_gain", F.lit(0.0), lambda acc, gain: acc + gain
    )
    feature_stats_df = version_stats_df.select(
        "model_version", F.inline("usage"), total_gain.alias("all_gain")
    )
    return feature_stats_df.withColumn(
        "importance", safe_divide("mean_gain", "all_gain")
    ).drop("all_gain")


@dataclass(frozen=True)
class ModelRegistry:
    """Registry of numbered, immutable model versions and their training runs under `root`."""

    root: str

    @property
    def runs(self) -> Table:
        """The training runs table, with one row per run."""
        return Table(f"{self.root}/runs", schemas.TRAINING_RUNS)

    def versions(self, spark: SparkSession) -> list[int]:
        """List the committed versions in ascending order."""
        return list(self._folders(spark))

    def register(self, model: DelayModel, version: int | None = None) -> int:
        """Save a model as the given or next version. Writing the trees commits the version."""
        spark = model.supplier_scores.sparkSession
        if version is None:
            version = max(self.versions(spark), default=0) + 1
        with files.new_version(spark, f"{self.root}/versions", version) as version_dir:
            model.supplier_scores.select("supplier", "risk_score").write.parquet(
                f"{version_dir}/scores"
            )
            trees_df = ensemble_to_df(spark, model.ensemble, version)
            trees_df.write.options(**files.SUCCESS_MARKER_OPTIONS).parquet(
                f"{version_dir}/trees"
            )
        return version

    def adopt(self, trees_df: DataFrame, supplier_scores_df: DataFrame) -> None:
        """Register all models in `trees_df`, preserving their version numbers."""
        for batch in iter_version_batches(trees_df):
            for version, ensemble in batch.items():
                self.register(DelayModel(ensemble, supplier_scores_df), version)

    def load(self, spark: SparkSession, version: int | None = None) -> DelayModel:
        """Load a version (the latest by default) and the supplier scores it was trained with."""
        version_dirs = self._folders(spark)
        version = max(version_dirs, default=None) if version is None else version
        if version not in version_dirs:
            raise LookupError(f"{self.root} has no model version {version or 'yet'}")
        trees_df = Table(f"{version_dirs[version]}/trees", schemas.MODEL_TREES).read(
            spark
        )
        scores_df = Table(
            f"{version_dirs[version]}/scores", schemas.SUPPLIER_SCORES
        ).read(spark)
        return DelayModel(load_ensembles(trees_df)[version], scores_df)

    def trees(self, spark: SparkSession) -> DataFrame:
        """Read the trees of all committed versions."""
        paths = [
            f"{version_dir}/trees" for version_dir in self._folders(spark).values()
        ]
        return spark.read.schema(schemas.MODEL_TREES).parquet(*paths)

    def _folders(self, spark: SparkSession) -> dict[int, str]:
        return files.list_committed_versions(
            spark, f"{self.root}/versions", last_part="trees"
        )
