"""Training corpus pipeline: filter, deduplicate, decontaminate, pseudonymise and mix documents.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` holds the tables `labels` and `benchmark`.
All stages but the last return only `DOCUMENT_COLUMNS`, so any extra columns are dropped. Nulls in
`lang`, `source` and `n_chars` do not affect filtering, texts are never truncated, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.decontamination import flag_contamination
from quayside.llm.mixing import expand_copies, plan_mix
from quayside.llm.near_duplicates import drop_near_duplicates
from quayside.llm.pii import replace_pii
from quayside.llm.quality import QualityModel, score_quality
from quayside.llm.queries import (
    MIX_SIZE_RATIO,
    read_table,
    source_weights,
    get_pii_secret,
)
from quayside.sources.scratch import IterationCheckpoint

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules or classifier, including null and empty texts."""
    model = QualityModel.fit(docs, read_table(spark, sf_dir, "labels"))
    return score_quality(docs, model).where("kept").select(*DOCUMENT_COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    flagged_df = flag_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return flagged_df.where("not contaminated").select(*DOCUMENT_COLUMNS)


def pseudonymise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII in every row and recompute `n_chars` for the texts that changed."""
    n_chars = F.when(F.col("n_replaced") > 0, F.length("text")).otherwise(
        F.col("n_chars")
    )
    masked_df = replace_pii(docs, get_pii_secret(spark)).withColumn("n_chars", n_chars)
    return masked_df.select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights, numbering each document's rows in `copy`.

    A null source gets its own weight, and texts without words are never sampled.
    """
    plan_df = plan_mix(docs, source_weights(docs), MIX_SIZE_RATIO)
    return expand_copies(plan_df).select(*DOCUMENT_COLUMNS, "copy")


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("pii", pseudonymise),
    ("mixing", mix_sources),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing to Parquet after each stage."""
    docs = read_table(spark, sf_dir, "documents")
    checkpoint = IterationCheckpoint("corpus")
    for _, stage in STAGES:
        docs = checkpoint.advance(stage(spark, docs, sf_dir))
    return docs
