"""Small test corpora and helpers. All texts, names and credentials in these tests are synthetic."""

import random
import struct

from pyspark.sql import DataFrame, SparkSession

from tests.support.session import get_sample_folder

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "  two  words\n\n\nand  \n more \n",
    "no break   x  y　 \u0085z \x1c\x1f a\x00b",
    "It's 42°: naïve ΟΔΟΣ İ é ́x 日本語 👩‍👩‍👧 #$% <a|b> we'll 'S",
    "a\n\n<|endoftext|>  <|endoftext|>b <|startoftext|> <|ENDOFTEXT|>",
    "same line\nsame line\n\n\nsame line\n same line\nsame line\r",
    "a" * 3000 + " " * 500 + "ab" * 700,
    "la " * 400,
]


def words(rng: random.Random, count: int, vocabulary: int = 50_000) -> list[str]:
    """Generate random words whose n-grams are unlikely to occur anywhere else."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def create_documents_df(
    spark: SparkSession, texts: list[str | None], num_partitions: int = 3
) -> DataFrame:
    """Create a repartitioned DataFrame of the texts, with sequential ids starting at 0."""
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return df.repartition(num_partitions)


def read_sample_table(
    spark: SparkSession, name: str, scale: str = "sf0.001"
) -> DataFrame:
    return spark.read.parquet(f"{get_sample_folder(scale)}/{name}.parquet")


def load_sample_texts(spark: SparkSession) -> list[str | None]:
    """Return the edge-case texts, the sample documents, and one text longer than a slice."""
    texts = [row.text for row in read_sample_table(spark, "documents").collect()]
    return [*EDGE_CASE_TEXTS, *texts, "\n".join(texts * 3)]


def collect_sorted(df: DataFrame, key: str = "doc_id") -> list:
    return sorted(df.collect(), key=lambda row: (row[key] is not None, row[key]))


def unpack(ids: bytes) -> list[int]:
    return list(struct.unpack(f"<{len(ids) // 4}I", ids))
