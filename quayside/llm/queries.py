"""Queries that run each operator with production settings on a directory of `NAME.parquet` tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.decontamination import flag_contamination
from quayside.llm.html_extraction import BlockLabeller, extract_main_text
from quayside.llm.language_model import score_documents
from quayside.llm.mixing import plan_mix
from quayside.llm.near_duplicates import MinHash, group_near_duplicates
from quayside.llm.pii import replace_pii
from quayside.llm.quality import QualityModel, score_quality
from quayside.llm.repeated_spans import remove_repeats
from quayside.llm.token_counts import Vocabulary, count_tokens
from quayside.llm.toxicity import ToxicityModel, score_toxicity
from quayside.operators.ranking import add_global_row_number

VOCABULARY_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
SOURCE_WEIGHTS = (5, 2, 1)
MIX_SIZE_RATIO = 1.5
# Spark redacts configs with "secret" in their name from its logs.
PII_SECRET_CONF = "spark.quayside.pii.secret"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `benchmark` or `pages` table."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int) -> Column:
    """Return a predicate for membership in `fold`, one of five. A null `doc_id` matches no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(fold)


def source_weights(docs: DataFrame) -> DataFrame:
    """Assign `SOURCE_WEIGHTS` round-robin to the sources in code point order, nulls last."""
    numbered = add_global_row_number(
        docs.select("source").distinct(), [F.asc_nulls_last("source")], "turn"
    )
    weight_idx = ((F.col("turn") - 1) % len(SOURCE_WEIGHTS)).cast("int")
    return numbered.select(
        "source", F.lit(list(SOURCE_WEIGHTS))[weight_idx].alias("weight")
    )


def get_pii_secret(spark: SparkSession) -> str:
    """Return the session's pseudonymisation key. The default is public, so use it only for testing."""
    return spark.conf.get(PII_SECRET_CONF, "public-trial-key")


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    vocabulary = Vocabulary.load(
        os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    over_limit = (F.col("n_tokens") > CONTEXT_TOKENS).alias("over_limit")
    return count_tokens(docs, vocabulary).select(
        "doc_id", "n_bytes", "n_tokens", over_limit
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's probability under a PPM model trained on 80% of the corpus."""
    return score_documents(read_table(spark, sf_dir, "documents"), held_out=in_fold(1))


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items and list the matches."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    flagged = flag_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return flagged.select("doc_id", "contaminated", "matches")


def main_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_table(spark, sf_dir, "pages").select("page_id", "url", "html")
    n_chars = F.length("text").cast("long").alias("n_chars")
    extracted = extract_main_text(pages, BlockLabeller.fit(pages))
    return extracted.select("page_id", "url", "text", n_chars)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group near-duplicate documents by word bigrams and flag the one to keep in each group."""
    return group_near_duplicates(
        read_table(spark, sf_dir, "documents"), MinHash(shingle_words=2)
    )


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute each document's quality metrics and whether it passes the rules and the classifier."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    model = QualityModel.fit(docs, read_table(spark, sf_dir, "labels"))
    metric_cols = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return score_quality(docs, model).select(
        "doc_id", *metric_cols, "base_failed", "kept", "quality"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Plan how many words to sample from each document for a weighted mix 1.5x the corpus size."""
    docs = read_table(spark, sf_dir, "documents")
    mix_plan = plan_mix(docs, source_weights(docs), MIX_SIZE_RATIO)
    return mix_plan.select(
        "doc_id", "size", "source_size", "target", "taken", "rate", "copies"
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on the labels of 80% of the documents."""
    docs = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    held_out = in_fold(0)
    model = ToxicityModel.fit(
        docs, read_table(spark, sf_dir, "labels").where(~held_out)
    )
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scored = score_toxicity(docs, model)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "evidence"
    )


def repeated_span_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings; return each document's removal counts and output hash."""
    return remove_repeats(read_table(spark, sf_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def pseudonymised_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replace the PII in each document's text with surrogate values."""
    pseudonymised = replace_pii(
        read_table(spark, sf_dir, "documents"), get_pii_secret(spark)
    )
    return pseudonymised.select("doc_id", "text", "n_replaced")
