"""Queries that run each corpus operator on a full table with production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tiffin.llm import (
    bpe,
    html_text,
    language,
    near_copies,
    neighbours,
    packing,
    quality,
    repeats,
    tasks,
    token_files,
)
from tiffin.llm.tokens import TOKEN_ID_DTYPE, DocumentEncoder, read_tokenizer
from tiffin.session import new_scratch_path


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet`` from a corpus folder."""
    return tasks.prepare_session(spark).read.parquet(
        f"{folder.rstrip('/')}/{table_name}.parquet"
    )


def load_training_encoder() -> DocumentEncoder:
    """Load the word-level BPE encoder for training data. Id 2 is the end-of-document token."""
    return DocumentEncoder(read_tokenizer("word_bpe_49k.json"), end_id=2, by_words=True)


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the ten nearest neighbours, excluding self, of embeddings with ids divisible by 100."""
    embeddings = read_table(spark, folder, "embeddings")
    index = neighbours.build_index(embeddings)
    return neighbours.search_index(
        index, embeddings.filter("vec_id % 100 = 0"), skip_own=True
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate each document's quality against language profiles fitted on the full corpus."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    return quality.evaluate_quality(docs, quality.fit_language_profiles(docs)).drop(
        "text", "lang"
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each piece."""
    docs = read_table(spark, folder, "documents")
    return compute_piece_checksums(
        packing.pack_documents(docs, load_training_encoder())
    )


def compute_piece_checksums(pieces: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each packed piece's position and token id checksum, followed by ``extra_cols``."""
    checksum = F.crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        *extra_cols,
    )


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of 50 or more words that already occur earlier in the corpus."""
    return repeats.remove_repeats(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )


def copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster exact and near-duplicate documents and flag each representative as ``kept``."""
    clusters = near_copies.cluster_near_duplicates(
        read_table(spark, folder, "documents")
    )
    return clusters.withColumn("kept", F.expr("doc_id <=> class_id"))


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language with a model trained without the 25% ``held_out`` split."""
    is_held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = read_table(spark, folder, "documents")
    docs = docs.select("doc_id", "text", "lang", is_held_out.alias("held_out"))
    model = language.fit_language_model(docs.filter("NOT held_out"))
    return language.identify_languages(docs, model).drop("text", "lang")


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Round-trip all documents through token files and return their token counts and checksums."""
    path = new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        read_table(spark, folder, "documents"), path, load_training_encoder()
    )
    tokens_df = token_files.read_token_files(spark, path)
    return tokens_df.select(
        "doc_id", "start", _token_count(), F.crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return SHA-256 digests of each document's byte-level BPE token ids and decoded text."""
    tokenizer_definition = read_tokenizer("byte_bpe_50k.json")
    return bpe.encode_and_decode(
        read_table(spark, folder, "documents"), tokenizer_definition
    ).select(
        "doc_id",
        _token_count(),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each web page."""
    tree = html_text.fit_block_tree(
        html_text.build_labelled_blocks(html_text.load_example_pages())
    )
    pages = html_text.extract_main_text(read_table(spark, folder, "pages"), tree)
    return pages.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def _token_count() -> Column:
    return F.expr(f"octet_length(ids) DIV {TOKEN_ID_DTYPE.itemsize}").alias("n_tokens")
