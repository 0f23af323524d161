"""Text quality filtering based on divergence from per-language reference distributions.

Each text is summarized by two histograms: one over character classes, and one over the language's
most common words plus a bin for all other words. Each is compared with the language profile by
Jensen-Shannon distance, which ranges from 0 for identical distributions to 1 for disjoint ones.
"""

import sys
import unicodedata
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm import tasks
from tiffin.llm.tasks import Columns
from tiffin.llm.words import TokenizedTexts, factorize
from tiffin.operators.ranking import top_n_per_key
from tiffin.session import Scratch, materialize

_NUM_CHAR_CLASSES = 9
_LETTER, _CAPITAL, _DIGIT, _SPACE, _BREAK, _PUNCTUATION, _MARKUP, _SYMBOL, _OTHER = (
    range(_NUM_CHAR_CLASSES)
)
_ASCII_WHITESPACE = " \t\n\v\f\r"
_MARKUP_SYMBOLS = "#*$%&|<>"
_WORD_PUNCTUATION = ".,;:!?¡¿\"'()[]«»“”„‘’…"

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, char_distance double, word_distance double"
)


class LanguageProfile(NamedTuple):
    """A language's character class and common word counts, with a final bin for all other words."""

    class_counts: np.ndarray
    words: list[str]
    word_counts: np.ndarray


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a text must satisfy to pass the quality filter.

    The base rules require at least ``min_words`` words, with at most ``max_repeat_percent`` percent
    of them in repeated trigrams. Each distance threshold is relaxed by ``noise_allowance`` times
    the divergence expected from sampling noise for a text of that length. The character distance
    is skipped below ``guard_chars`` characters, and the word distance below ``guard_words`` words.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_char_distance: float = 0.25
    max_word_distance: float = 0.23
    noise_allowance: float = 1.5
    guard_chars: int = 100
    guard_words: int = 30


def fit_language_profiles(
    docs: DataFrame,
    common_words: int = 20,
    min_words: int = 500,
    max_languages: int = 10_000,
) -> dict[str, LanguageProfile]:
    """Aggregate the character and word counts of ``docs`` into one profile per ``lang`` value.

    Rows with a null language are grouped under the empty string. Languages with fewer than
    ``min_words`` words are skipped. Words are lowercased and stripped of surrounding punctuation,
    and frequency ties are broken lexicographically. Raises ``ValueError`` if there are more than
    ``max_languages`` profiles.
    """
    schema = "lang string, class int, word string, count long"
    partial_counts = tasks.map_slices(
        docs.select(_language_column(), tasks.text_of()), _count, schema
    )
    with Scratch():
        counts = partial_counts.groupBy("lang", "class", "word").agg(
            F.sum("count").alias("count")
        )
        counts = materialize(counts)
        word_counts = counts.where("word IS NOT NULL")
        order_by = [F.desc("count"), F.asc("word")]
        top_words = top_n_per_key(
            word_counts.where("word != ''"), ["lang"], order_by, common_words
        ).drop("place")
        totals = word_counts.groupBy("lang").agg(F.sum("count").alias("total"))
        histograms = top_words.unionByName(counts.where("word IS NULL")).groupBy("lang")
        histograms = histograms.agg(
            F.sort_array(F.collect_list(F.struct("class", "word", "count")))
        )
        lang_stats = totals.where(F.col("total") >= min_words).join(histograms, "lang")
        lang_stats = lang_stats.limit(max_languages + 1).collect()
    if len(lang_stats) > max_languages:
        raise ValueError(f"there are more than {max_languages} languages")
    return {
        lang: _build_profile(total, bins) for lang, total, bins in sorted(lang_stats)
    }


def evaluate_quality(
    docs: DataFrame,
    profiles: Mapping[str, LanguageProfile],
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Add quality metrics computed over each full ``text``, and the pass/fail flag ``kept``.

    Words are split on ASCII whitespace. The count columns are ``n_words``, ``word_chars``,
    ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier
    line) and ``n_repeat_words`` (words in a trigram that occurs more than once).
    ``base_failed`` is true if the text fails the base rules. ``char_distance`` and
    ``word_distance`` are null, and not checked, if the text is too short or no profile exists.

    A null text is treated as empty and fails the base rules. A text whose ``lang`` is null or has
    no profile is compared with the nearest profile. Duplicate rows are preserved, and empty input
    yields empty output. Other columns pass through unless their names collide with the new ones.
    """

    def compute_metrics(rows: pa.RecordBatch) -> Columns:
        texts = rows["text"].to_pylist()
        words = TokenizedTexts(rows["text"])
        class_counts = _count_char_classes(texts)
        char_counts = class_counts.sum(axis=1)
        repeat_counts = _count_repeated_words(words)
        base_failed = words.counts < rules.min_words
        base_failed |= 100 * repeat_counts > rules.max_repeat_percent * words.counts
        char_distances, word_distances = _compute_distances(
            rows["lang"], words, class_counts, profiles
        )
        char_distances[char_counts < max(rules.guard_chars, 1)] = np.nan
        word_distances[words.counts < max(rules.guard_words, 1)] = np.nan
        num_word_bins = max(
            (len(profile.word_counts) for profile in profiles.values()), default=1
        )
        is_outlier = char_distances > _compute_distance_threshold(
            rules.max_char_distance, _NUM_CHAR_CLASSES, char_counts, rules
        )
        is_outlier |= word_distances > _compute_distance_threshold(
            rules.max_word_distance, num_word_bins, words.counts, rules
        )
        return {
            "n_words": words.counts,
            "word_chars": char_counts
            - class_counts[:, _SPACE]
            - class_counts[:, _BREAK],
            "n_symbols": class_counts[:, _MARKUP],
            "n_dup_lines": [_count_duplicate_lines(text) for text in texts],
            "n_repeat_words": repeat_counts,
            "base_failed": base_failed,
            "kept": ~(base_failed | is_outlier),
            "char_distance": pa.array(char_distances, from_pandas=True),
            "word_distance": pa.array(word_distances, from_pandas=True),
        }

    return tasks.with_computed_columns(
        docs, compute_metrics, _METRICS_SCHEMA, _language_column(), tasks.text_of()
    )


def jensen_shannon_distance(counts: np.ndarray, reference: np.ndarray) -> np.ndarray:
    """Return the distance from each row of ``counts`` to ``reference``, after normalizing both."""

    def entropy(probs: np.ndarray) -> np.ndarray:
        return -(probs * np.log2(np.where(probs > 0, probs, 1))).sum(axis=-1)

    p = counts / counts.sum(axis=1, keepdims=True).clip(min=1)
    q = reference / reference.sum()
    return np.sqrt((entropy((p + q) / 2) - (entropy(p) + entropy(q)) / 2).clip(0, 1))


def _language_column() -> Column:
    return F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang")


def _compute_distance_threshold(
    max_distance: float, num_bins: int, sample_sizes: np.ndarray, rules: QualityRules
) -> np.ndarray:
    # Expected divergence of a sample drawn from the profile itself (chi-square approximation).
    noise = (num_bins - 1) / (8 * np.log(2) * sample_sizes.clip(min=1))
    return np.sqrt(max_distance**2 + rules.noise_allowance * noise)


def _compute_distances(
    langs: pa.Array,
    words: TokenizedTexts,
    class_counts: np.ndarray,
    profiles: Mapping[str, LanguageProfile],
) -> tuple[np.ndarray, np.ndarray]:
    best_char_dist, best_word_dist = np.full((2, len(langs)), np.nan)
    normalized_vocab = _normalize_words(words.vocabulary)
    langs = langs.to_numpy(zero_copy_only=False)
    is_unknown_lang = np.array([not lang or lang not in profiles for lang in langs])
    for lang in profiles if is_unknown_lang.any() else set(langs):
        profile = profiles[lang]
        is_eligible = is_unknown_lang | (langs == lang)
        num_bins = len(profile.word_counts)
        code_to_bin = pc.index_in(
            normalized_vocab, pa.array(profile.words, pa.string())
        ).fill_null(num_bins - 1)
        flat_indices = words.owners * num_bins + code_to_bin.to_numpy()[words.codes]
        word_counts = np.bincount(
            flat_indices, minlength=len(langs) * num_bins
        ).reshape(-1, num_bins)
        char_dist = jensen_shannon_distance(class_counts, profile.class_counts)
        word_dist = jensen_shannon_distance(word_counts, profile.word_counts)
        is_closer = is_eligible & ~(
            best_char_dist + best_word_dist <= char_dist + word_dist
        )
        best_char_dist[is_closer], best_word_dist[is_closer] = (
            char_dist[is_closer],
            word_dist[is_closer],
        )
    return best_char_dist, best_word_dist


def _count(rows: pa.RecordBatch) -> Columns:
    """Count character classes and words per language in one slice."""
    words = TokenizedTexts(rows["text"])
    langs = rows["lang"].dictionary_encode()
    lang_ids = langs.indices.to_numpy().astype(np.int64)
    class_counts = np.zeros((len(langs.dictionary), _NUM_CHAR_CLASSES), np.int64)
    np.add.at(class_counts, lang_ids, _count_char_classes(rows["text"].to_pylist()))
    class_lang_ids, class_ids = np.nonzero(class_counts)
    normalized_vocab = _normalize_words(words.vocabulary).dictionary_encode()
    lang_word_keys = (
        lang_ids[words.owners] << 32 | normalized_vocab.indices.to_numpy()[words.codes]
    )
    lang_word_keys, word_counts = np.unique(lang_word_keys, return_counts=True)
    null_words = pa.nulls(len(class_lang_ids), pa.string())
    null_classes = pa.nulls(len(lang_word_keys), pa.int32())
    return {
        "lang": langs.dictionary.take(
            np.concatenate([class_lang_ids, lang_word_keys >> 32])
        ),
        "class": pa.concat_arrays([pa.array(class_ids, pa.int32()), null_classes]),
        "word": pa.concat_arrays(
            [null_words, normalized_vocab.dictionary.take(lang_word_keys & 0xFFFFFFFF)]
        ),
        "count": np.concatenate([class_counts[class_lang_ids, class_ids], word_counts]),
    }


def _build_profile(total_words: int, bins: list) -> LanguageProfile:
    class_counts = np.zeros(_NUM_CHAR_CLASSES)
    word_counts = {}
    for class_id, word, count in bins:
        if word is None:
            class_counts[class_id] = count
        else:
            word_counts[word] = count
    return LanguageProfile(
        class_counts,
        list(word_counts),
        np.array([*word_counts.values(), total_words - sum(word_counts.values())]),
    )


def _normalize_words(vocabulary: pa.Array) -> pa.Array:
    """Lowercase words and strip surrounding punctuation. Words with no letters become empty."""
    trimmed = pc.utf8_trim(pc.utf8_lower(vocabulary), _WORD_PUNCTUATION)
    return pc.if_else(pc.match_substring_regex(trimmed, r"\p{L}"), trimmed, "")


def _count_char_classes(texts: list[str]) -> np.ndarray:
    class_table = _build_char_class_table()
    encoded_texts = (
        np.frombuffer(text.encode("utf-32-le"), np.uint32) for text in texts
    )
    return np.array(
        [
            np.bincount(class_table.take(code_points), minlength=_NUM_CHAR_CLASSES)
            for code_points in encoded_texts
        ]
    )


@cache
def _build_char_class_table() -> np.ndarray:
    category_to_class = {
        "L": _LETTER,
        "M": _LETTER,
        "N": _DIGIT,
        "P": _PUNCTUATION,
        "S": _SYMBOL,
    }
    categories = map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    class_ids = (
        _CAPITAL if category == "Lu" else category_to_class.get(category[0], _OTHER)
        for category in categories
    )
    table = np.fromiter(class_ids, np.uint8)
    for characters, class_id in (
        (_ASCII_WHITESPACE, _SPACE),
        ("\n", _BREAK),
        (_MARKUP_SYMBOLS, _MARKUP),
    ):
        table[list(map(ord, characters))] = class_id
    return table


def _count_duplicate_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(_ASCII_WHITESPACE)]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    starts = np.flatnonzero(words.owners[:-2] == words.owners[2:])
    vocab_size = len(words.vocabulary)
    bigram_keys = (
        words.owners[starts] * vocab_size + words.codes[starts]
    ) * vocab_size + words.codes[starts + 1]
    trigram_ids = factorize(
        factorize(bigram_keys) * vocab_size + words.codes[starts + 2]
    )
    repeated_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    is_repeated = np.zeros(len(words.codes), bool)
    is_repeated[repeated_starts[:, None] + np.arange(3)] = True
    return np.bincount(words.owners[is_repeated], minlength=len(words.counts))
