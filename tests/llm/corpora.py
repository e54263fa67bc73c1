"""Small test corpora. All texts are synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ba de fi go hu ja ke li mo nu pa re si to vu wé zö".split()
# Extra columns whose names collide with the operators' output or intermediate columns.
COLLIDING_COLUMNS = "kept score size Copies key row n_tokens component data quality held_out bucket".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words with a skewed frequency distribution."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )
    return "".join(
        word + rng.choice([" "] * 9 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def split_words(text: str | None, lower: bool = False) -> list[str]:
    """Split text on ASCII whitespace, optionally lowercasing ASCII letters."""
    text = text or ""
    return re.findall(
        r"[^\x20\x09-\x0D]+", text.encode().lower().decode() if lower else text
    )


def odd_rows() -> list[tuple[int | None, str | None]]:
    """Return rows covering nulls, empty and very long texts, duplicate rows and duplicate ids."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, "One"),
        (9005, "Ünï çödé\x85 日本語 😀😀 \x00 nul\x1c İ"),
        (9006, generate_text(9006, 60_000)),
        (9007, "z" * 70_000),
        (9008, generate_text(9008, 80)),
        (9008, generate_text(9008, 80)),
        (9009, generate_text(9009, 70)),
        (9009, generate_text(9010, 70)),
        (None, generate_text(9011, 60)),
        (None, None),
        (-(2**63), generate_text(9012, 50)),
    ]


def table(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """Build a DataFrame with three partitions from the given rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    data = pa.Table.from_pylist(records, arrow_schema) if rows else []
    return spark.createDataFrame(data, schema).repartition(3)


def make_documents_df(
    spark: SparkSession, rows: list[tuple], extra_schema: str = ""
) -> DataFrame:
    """Build a DataFrame of id, text and any `extra_schema` columns, plus `COLLIDING_COLUMNS`."""
    df = table(spark, rows, f"doc_id long, text string{extra_schema}")
    return df.withColumns({name: F.lit("extra") for name in COLLIDING_COLUMNS})


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples."""
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(arrow_table[column].to_pylist() for column in columns)))
