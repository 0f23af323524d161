"""Preprocessing pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the corpus directory.
All stages except the last preserve the document schema. Each result is written as Parquet to the
shared checkpoint directory and read back, so losing an executor recomputes at most one stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm import language, near_copies, packing, queries, repeats, secrets, tasks
from tiffin.session import Scratch, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language model on the labelled documents and drop texts that match no known language.

    Null texts and texts without letters are dropped. A missing label alone never drops a document.
    """
    return language.filter_by_language_score(docs, language.fit_language_model(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the document with the lowest id in each cluster."""
    return near_copies.drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages of 50 or more words, dropping documents this leaves blank."""
    row_col = tasks.temp_column_name()
    deduped_df = repeats.remove_repeats(
        docs.select(F.struct("*").alias(row_col), "doc_id", "text")
    )
    filtered_df = deduped_df.filter(
        (F.col("removed_words") == 0) | F.col("text").rlike(r"\S")
    )
    updated_df = filtered_df.select(
        F.col(row_col).withField("text", F.col("text")).alias(row_col)
    )
    return _with_char_count(updated_df.select(f"{row_col}.*"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a placeholder. No documents are dropped."""
    return _with_char_count(secrets.redact_secrets(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a sequence."""
    return queries.compute_piece_checksums(
        packing.pack_documents(docs, queries.load_training_encoder()), "ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = queries.read_table(spark, sf_dir, "documents")
    *cleaning_stages, (_, final_stage) = STAGES
    with Scratch() as scratch:
        for _, stage in cleaning_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return scratch.keep(final_stage(spark, docs, sf_dir))


def _with_char_count(docs: DataFrame) -> DataFrame:
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast("long"))
