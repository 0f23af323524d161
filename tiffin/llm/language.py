"""Language identification using kernel ridge regression with a string kernel.

The blended-spectrum presence kernel counts the character n-grams (up to length four) shared by two
texts, normalized so that a text's similarity to itself is 1. N-grams are hashed into a fixed number
of features, so the model size is independent of the training data. The Nystrom approximation
represents each text by its kernel values against a small set of landmark texts, and a one-vs-rest
regression is fitted for each language.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.llm import tasks
from tiffin.llm.tasks import Columns
from tiffin.operators.lookup import lookup_join
from tiffin.operators.ranking import top_n_per_key
from tiffin.session import Scratch, materialize

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"
_MAX_NGRAM_LENGTH = 4
_FEATURE_HASH_BITS = 16
_TEXTS_PER_BATCH = 32
# Fibonacci hashing: an odd multiplier close to 2**32 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageModel:
    """The trained ``languages``, each with a row of ``weights`` over the hashed n-gram features.

    The weights are the landmark features multiplied by their regression coefficients. Precomputing
    this product gives the same scores as evaluating the kernel against every landmark, at a
    fraction of the cost.
    """

    languages: tuple[str, ...]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's predicted language and its share of the positive regression outputs."""
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letters = pc.match_substring_regex(texts, _LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        if self.languages and has_letters.any():
            feature_batches = _iter_ngram_features(
                texts.filter(has_letters).to_pylist()
            )
            outputs = np.concatenate(
                [features @ self.weights.T for features in feature_batches]
            )
            clipped = outputs.astype(np.float64).clip(min=1e-12)
            predictions[has_letters] = np.array(self.languages, object)[
                outputs.argmax(axis=1)
            ]
            scores[has_letters] = (clipped.max(axis=1) / clipped.sum(axis=1)).round(4)
        return predictions, scores


def fit_language_model(
    labelled_df: DataFrame,
    samples_per_language: int = 1000,
    landmarks: int = 256,
    ridge: float = 0.1,
) -> LanguageModel:
    """Train a model that predicts ``lang`` from ``text``.

    Samples up to ``samples_per_language`` distinct texts per language by hash, then selects up to
    ``landmarks`` of them, balanced across languages. Raises ValueError if there are more languages
    than landmarks. Rows with a null label or no letters are ignored, and duplicates count once.
    Kernel products are aggregated on the executors, so the driver only collects the landmarks and
    one matrix of roughly ``landmarks`` by ``landmarks`` values.
    """
    spark = tasks.prepare_session(labelled_df.sparkSession)
    with Scratch():
        sample_df = materialize(_sample_per_language(labelled_df, samples_per_language))
        language_rows = (
            sample_df.select("lang").distinct().limit(landmarks + 1).collect()
        )
        languages = tuple(sorted(row.lang for row in language_rows))
        if len(languages) > landmarks:
            raise ValueError(f"there are more languages than the {landmarks} landmarks")
        if not languages:
            return LanguageModel((), np.zeros((0, 1 << _FEATURE_HASH_BITS), np.float32))
        landmark_bits = _collect_landmark_bits(sample_df, landmarks)
        repartitioned_df = sample_df.repartition(
            spark.sparkContext.defaultParallelism, "draw"
        )
        products = _compute_kernel_products(repartitioned_df, landmark_bits, languages)

    basis = np.unpackbits(landmark_bits, axis=1).astype(np.float32)
    norms = np.sqrt(basis.sum(axis=1, dtype=np.float64))
    eigenvalues, eigenvectors = np.linalg.eigh(_cosine_kernel(basis, basis, norms))
    is_nonzero = eigenvalues > 1e-8
    whitening = eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero])
    gram = whitening.T @ products[:, : len(basis)] @ whitening + ridge * np.eye(
        is_nonzero.sum()
    )
    coefficients = whitening @ np.linalg.solve(
        gram, whitening.T @ products[:, len(basis) :]
    )
    return LanguageModel(languages, (coefficients.T / norms).astype(np.float32) @ basis)


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) columns, computed only from each row's full ``text``.

    Null texts and texts without letters get ``und`` with score 0, as does every text if the model
    has no languages. Ties go to the language that sorts first. Duplicate rows are preserved and
    empty input gives empty output. Other columns pass through, except that existing ``lang_pred``
    and ``score`` columns are overwritten.
    """

    def predict_batch(batch: pa.RecordBatch) -> Columns:
        return dict(
            zip(("lang_pred", "score"), model.predict(batch["text"]), strict=True)
        )

    return tasks.with_computed_columns(
        docs, predict_batch, "lang_pred string, score double", tasks.text_of()
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.4
) -> DataFrame:
    """Return the rows, unchanged, that score at least ``min_score`` for a trained language.

    A text split evenly between two trained languages scores just under 0.5 and is kept by default.
    Texts without letters are always dropped. If the model has no languages, all other rows are kept.
    """
    if not model.languages:
        return docs.filter(tasks.text_of().rlike(_LETTER_PATTERN))
    row_col = tasks.temp_column_name()
    scored_df = identify_languages(
        docs.select(F.struct("*").alias(row_col), "text"), model
    )
    is_accepted = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return scored_df.filter(is_accepted).select(f"{row_col}.*")


def _iter_ngram_features(texts: Sequence[str]) -> Iterator[np.ndarray]:
    """Yield a binary matrix of hashed n-gram features for each batch, with one row per text."""
    for batch in batched(texts, _TEXTS_PER_BATCH):
        features = np.zeros((len(batch), 1 << _FEATURE_HASH_BITS), np.float32)
        for row, text in zip(features, batch, strict=True):
            codepoints = np.frombuffer(
                f" {text.lower()} ".encode("utf-32-le"), np.uint32
            )
            # ASCII digits and punctuation carry no language signal, so treat them as spaces.
            is_separator = (codepoints < ord("a")) | (
                (codepoints > ord("z")) & (codepoints < 128)
            )
            codepoints = np.where(is_separator, np.uint32(ord(" ")), codepoints)
            hashes = np.zeros(len(codepoints) + 1, np.uint32)
            for offset in range(_MAX_NGRAM_LENGTH):
                hashes = (
                    hashes[:-1] ^ (hashes[:-1] >> np.uint32(15)) ^ codepoints[offset:]
                ) * _HASH_MULTIPLIER
                row[(hashes >> np.uint32(32 - _FEATURE_HASH_BITS)).astype(np.intp)] = 1
        yield features


def _cosine_kernel(
    features: np.ndarray, basis: np.ndarray, basis_norms: np.ndarray
) -> np.ndarray:
    norms = np.sqrt(features.sum(axis=1).astype(np.float64))
    return (features @ basis.T) / np.outer(norms, basis_norms)


def _sample_per_language(
    labelled_df: DataFrame, samples_per_language: int
) -> DataFrame:
    """Sample the lowest-hash distinct texts per language, prefiltering to keep the shuffle small."""
    valid_df = labelled_df.select(F.col("lang").cast("string"), tasks.text_of())
    valid_df = valid_df.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(_LETTER_PATTERN)
    )
    hashed_df = valid_df.withColumn("draw", F.xxhash64("text"))
    # This fraction of the hash range holds about twice as many distinct texts as the sample needs.
    fraction = 2 * samples_per_language / F.approx_count_distinct("draw")
    limits_df = materialize(
        hashed_df.groupBy("lang").agg((fraction - 0.5).alias("limit"))
    )
    candidates_df = lookup_join(hashed_df, limits_df, "lang").filter(
        F.col("draw") / 2.0**64 <= F.col("limit")
    )
    return top_n_per_key(
        candidates_df.drop("limit").distinct(),
        ["lang"],
        [F.asc("draw")],
        samples_per_language,
    )


def _collect_landmark_bits(sample_df: DataFrame, landmarks: int) -> np.ndarray:
    def pack_features(batch: pa.RecordBatch) -> Columns:
        feature_batches = _iter_ngram_features(batch["text"].to_pylist())
        return {
            "bits": [
                np.packbits(row > 0).tobytes()
                for features in feature_batches
                for row in features
            ]
        }

    landmarks_df = sample_df.orderBy("place", "lang").limit(landmarks).select("text")
    bitsets = sorted(
        row.bits
        for row in tasks.map_slices(
            landmarks_df, pack_features, "bits binary"
        ).collect()
    )
    return np.array([np.frombuffer(bits, np.uint8) for bits in bitsets])


def _compute_kernel_products(
    sample_df: DataFrame, landmark_bits: np.ndarray, languages: tuple
) -> np.ndarray:
    """Compute ``K' [K Y]`` for the text-by-landmark kernel matrix ``K`` and one-hot labels ``Y``."""

    def sum_partition_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        basis = total = None
        for batch in batches:
            if basis is None:
                basis = np.unpackbits(landmark_bits, axis=1).astype(np.float32)
                norms = np.sqrt(basis.sum(axis=1, dtype=np.float64))
                total = np.zeros((len(basis), len(basis) + len(languages)))
            feature_batches = _iter_ngram_features(batch["text"].to_pylist())
            kernel = np.concatenate(
                [_cosine_kernel(features, basis, norms) for features in feature_batches]
            )
            labels = pc.index_in(batch["lang"], pa.array(languages)).to_numpy()
            total += kernel.T @ np.hstack([kernel, np.eye(len(languages))[labels]])
        if total is not None:
            yield pa.record_batch(
                {"cell": np.arange(total.size), "value": total.ravel()}
            )

    partial_sums_df = sample_df.mapInArrow(
        sum_partition_products, "cell long, value double"
    )
    sums = (
        partial_sums_df.groupBy("cell")
        .agg(F.sum("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )
    return sums["value"].to_numpy().reshape(len(landmark_bits), -1)
