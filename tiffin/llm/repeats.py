"""Exact substring deduplication using a sparse suffix array.

A *window* is a sequence of ``min_words`` consecutive words. Its *anchor* is the start of its
minimizer, the word n-gram with the smallest hash. The anchor depends only on the window's content,
so identical windows have the same anchor and adjacent windows usually share one. An anchor's
*context* is the span covered by all of its windows.

1. Keep only suffixes that start at an anchor whose n-gram occurs more than once.
2. Deduplicate identical contexts, marking all but the first as repeats. This is an aggregation, so
   even a passage found in a third of all documents is reduced to a few suffixes before sorting.
3. Sort the remaining suffixes by n-gram, then by their words. Extend matches to the right by
   comparing adjacent suffixes, then extend each group of matches to the left one word at a time.

Every window that occurs earlier in the corpus is found. The suffix array is processed in slices;
n-grams whose suffixes cross a slice boundary are resolved by aggregating on window hashes.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tiffin.llm import tasks
from tiffin.llm.tasks import Columns, lengths_to_offsets, expand_run_lengths
from tiffin.llm.words import TokenizedTexts, factorize
from tiffin.operators.lookup import lookup_join
from tiffin.session import Scratch, materialize

# Location of a word span. "edition" is the text hash, which distinguishes rows with the same id.
_LOCATION_COLUMNS = ("doc_id", "edition", "start", "length")
_LOCATION_SCHEMA = "doc_id long, edition int, start int, length int"
_RESULT_SCHEMA = (
    "text string, removed_words long, removed array<struct<start: long, end: long>>"
)


def remove_repeats(
    docs: DataFrame, min_words: int = 50, gram_words: int = 16
) -> DataFrame:
    """Remove from each ``text`` all passages of at least ``min_words`` words that occur earlier.

    Occurrences are ordered by ``doc_id``, then by position in the document, and the first is kept.
    Words are split on ASCII whitespace and must match exactly. Adds ``removed_words`` and
    ``removed``, the code point spans removed from the original text. ``gram_words`` trades off the
    number of anchors against false-positive candidates and does not affect the result.

    Null, empty and short texts are unchanged, as are rows with a null id. Duplicate rows count as
    one document and get the same result. Empty input yields empty output. Other columns pass
    through unless their names collide with the two new ones.
    """
    if not 0 < gram_words <= min_words:
        raise ValueError("gram_words must lie between 1 and min_words")
    doc_id_col, text_hash_col, spans_col, original_text_col = (
        tasks.temp_column_name() for _ in range(4)
    )
    repeats = _find_repeated_spans(docs, min_words, gram_words).toDF(
        doc_id_col, text_hash_col, spans_col
    )
    join_condition = (F.col("doc_id") == F.col(doc_id_col)) & (
        _text_hash() == F.col(text_hash_col)
    )
    joined = docs.join(repeats, join_condition, "left").withColumn(
        original_text_col, F.col("text")
    )
    # Avoid serializing texts without repeats from the JVM to Python.
    affected_text = (
        F.when(F.col(spans_col).isNotNull(), tasks.text_of())
        .otherwise("")
        .alias("text")
    )
    deduplicated = tasks.with_computed_columns(
        joined,
        _remove_spans,
        _RESULT_SCHEMA,
        affected_text,
        F.col(spans_col).alias("spans"),
    )
    result = deduplicated.withColumn("text", F.coalesce("text", original_text_col))
    return result.drop(doc_id_col, text_hash_col, spans_col, original_text_col)


def _text_hash() -> Column:
    return F.hash("text")


def _find_repeated_spans(docs: DataFrame, min_words: int, gram_words: int) -> DataFrame:
    """Return the repeated ``spans`` of each affected document, in words. Spans may overlap."""
    texts = docs.filter(F.col("doc_id").isNotNull())
    texts = texts.select(
        tasks.cast_id_to_long(), _text_hash().alias("edition"), tasks.text_of()
    )
    with Scratch() as scratch:
        anchors = _find_shared_anchors(texts, min_words, gram_words)
        first_occurrences = materialize(
            _get_first_occurrences(anchors, "gram", "context", "lead")
        )
        duplicate_contexts = _get_later_occurrences(anchors, first_occurrences)

        candidates = _filter_duplicate_keys(first_occurrences, "gram").select(
            "first.*", "lead", "gram"
        )
        candidate_spans = _collect_spans_by_document(
            candidates, "start", "length", "lead", "gram"
        )
        schema = f"gram long, suffix string, prefix string, {_LOCATION_SCHEMA}"
        suffixes = tasks.map_slices(
            texts.join(candidate_spans, ["doc_id", "edition"]),
            _extract_context_words,
            schema,
        )
        # Range partitioning collects a sample of the keys to the driver, so they must be short.
        partitioned = materialize(suffixes).repartitionByRange(
            "gram", F.hash(*_LOCATION_COLUMNS)
        )
        suffix_array = partitioned.sortWithinPartitions("gram", "suffix")

        match_suffixes = partial(
            _match_adjacent_suffixes, min_words=min_words, gram_words=gram_words
        )
        schema = f"gram long, window long, {_LOCATION_SCHEMA}"
        matches = materialize(tasks.map_slices(suffix_array, match_suffixes, schema))
        boundary_windows = matches.filter("window IS NOT NULL")
        cross_slice_repeats = _get_later_occurrences(
            boundary_windows, _get_first_occurrences(boundary_windows, "gram", "window")
        )

        spans = duplicate_contexts.union(cross_slice_repeats).union(
            matches.filter("window IS NULL").select(*_LOCATION_COLUMNS)
        )
        return scratch.keep(_collect_spans_by_document(spans, "start", "length"))


def _find_shared_anchors(
    texts: DataFrame, min_words: int, gram_words: int
) -> DataFrame:
    select_anchors = partial(
        _select_anchors, min_words=min_words, gram_words=gram_words
    )
    schema = f"gram long, context long, lead int, {_LOCATION_SCHEMA}"
    with Scratch() as scratch:
        anchors = materialize(tasks.map_slices(texts, select_anchors, schema))
        return scratch.keep(_filter_duplicate_keys(anchors, "gram"))


def _filter_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    return lookup_join(
        rows, rows.groupBy(key).count().filter("count > 1").select(key), key
    )


def _get_first_occurrences(rows: DataFrame, *keys: str) -> DataFrame:
    return rows.groupBy(*keys).agg(F.min(F.struct(*_LOCATION_COLUMNS)).alias("first"))


def _get_later_occurrences(rows: DataFrame, first_occurrences: DataFrame) -> DataFrame:
    joined = lookup_join(rows, first_occurrences, first_occurrences.columns[:-1])
    return joined.filter(F.struct(*_LOCATION_COLUMNS) != F.col("first")).select(
        *_LOCATION_COLUMNS
    )


def _collect_spans_by_document(rows: DataFrame, *fields: str) -> DataFrame:
    return rows.groupBy("doc_id", "edition").agg(
        F.collect_set(F.struct(*fields)).alias("spans")
    )


def _select_anchors(rows: pa.RecordBatch, min_words: int, gram_words: int) -> Columns:
    """Return each anchor's n-gram hash, context and word offset (``lead``) within that context."""
    words = TokenizedTexts(rows["text"])
    hash_spans = words.run_hasher()
    positions = np.arange(len(words.codes))
    window_starts = np.flatnonzero(
        positions + min_words <= words.firsts[1:][words.owners]
    )
    gram_starts = positions[: max(len(positions) - gram_words + 1, 0)]
    gram_hashes = hash_spans(gram_starts, gram_starts + gram_words)

    # Pack the position into the low 32 bits so a window's minimum key gives its leftmost minimizer.
    min_keys = (gram_hashes.view(np.int64) & ~0xFFFFFFFF) | gram_starts
    grams_covered = 1
    grams_per_window = min_words - gram_words + 1
    while grams_covered < grams_per_window:
        step = min(grams_covered, grams_per_window - grams_covered)
        min_keys = np.minimum(min_keys[:-step], min_keys[step:])
        grams_covered = grams_covered + step
    window_anchors = min_keys[window_starts] & 0xFFFFFFFF

    first_windows = np.flatnonzero(np.diff(window_anchors, prepend=-1))
    anchors = window_anchors[first_windows]
    starts = window_starts[first_windows]
    lengths = np.diff(first_windows, append=len(window_anchors)) + min_words - 1
    row_indices = words.owners[anchors]
    return {
        "gram": gram_hashes[anchors].view(np.int64),
        "context": hash_spans(starts, starts + lengths).view(np.int64),
        "lead": anchors - starts,
        "doc_id": rows["doc_id"].take(row_indices),
        "edition": rows["edition"].take(row_indices),
        "start": starts - words.firsts[row_indices],
        "length": lengths,
    }


def _extract_context_words(rows: pa.RecordBatch) -> Columns:
    """Split each context in ``spans`` into a prefix before its anchor and a suffix starting at it."""
    words = TokenizedTexts(rows["text"])
    spans = rows["spans"].flatten()
    row_indices = pc.list_parent_indices(rows["spans"]).to_numpy()
    starts, lengths, prefix_lengths = (
        spans.field(name).to_numpy() for name in ("start", "length", "lead")
    )

    def join_words(word_offsets: np.ndarray, counts: np.ndarray) -> pa.Array:
        span_indices, positions = expand_run_lengths(counts)
        codes = words.codes[
            (words.firsts[row_indices] + word_offsets)[span_indices] + positions
        ]
        word_lists = pa.ListArray.from_arrays(
            lengths_to_offsets(counts), words.vocabulary.take(codes)
        )
        # The trailing space makes suffixes that start with the same words sort together.
        return pc.binary_join_element_wise(pc.binary_join(word_lists, " "), "", " ")

    return {
        "gram": spans.field("gram"),
        "suffix": join_words(starts + prefix_lengths, lengths - prefix_lengths),
        "prefix": join_words(starts, prefix_lengths),
        "doc_id": rows["doc_id"].take(row_indices),
        "edition": rows["edition"].take(row_indices),
        "start": starts,
        "length": lengths,
    }


def _match_adjacent_suffixes(
    rows: pa.RecordBatch, min_words: int, gram_words: int
) -> Columns:
    """Find the repeats in one suffix array slice, plus windows that may also occur in other slices.

    Confirmed repeats have a null ``window``. The other rows are the first occurrences, within this
    slice, of the windows anchored at its first and last n-gram.
    """
    words = TokenizedTexts(
        pc.binary_join_element_wise(rows["prefix"], rows["suffix"], "")
    )
    suffix_lengths = pc.count_substring(rows["suffix"], " ").to_numpy()
    prefix_lengths = words.counts - suffix_lengths
    anchors = words.firsts[:-1] + prefix_lengths
    corpus_ranks = np.argsort(
        np.lexsort([rows[name].to_numpy() for name in reversed(_LOCATION_COLUMNS)])
    )
    lcp = _compute_lcp_array(words.codes, anchors, suffix_lengths, min_words)
    gram_groups = np.cumsum(lcp < gram_words)
    at_boundary = (gram_groups == gram_groups[0]) | (gram_groups == gram_groups[-1])

    # Column r represents the window that starts r words before the anchor.
    shifts = np.arange(min_words - gram_words + 1)
    in_context = (shifts <= prefix_lengths[:, None]) & (
        min_words - shifts <= suffix_lengths[:, None]
    )
    is_repeat = np.zeros_like(in_context)
    prefix_groups = np.zeros(len(rows), np.int64)
    for shift in shifts:
        prefix_groups = factorize(
            prefix_groups << 32
            | words.codes[anchors - np.minimum(shift, prefix_lengths)]
        )
        suffix_groups = np.cumsum(lcp < min_words - shift)
        valid_rows = np.flatnonzero(in_context[:, shift])
        window_groups = factorize((suffix_groups << 32 | prefix_groups)[valid_rows])
        min_ranks = np.full(len(valid_rows), len(rows))
        np.minimum.at(min_ranks, window_groups, corpus_ranks[valid_rows])
        is_repeat[valid_rows, shift] = (
            corpus_ranks[valid_rows] > min_ranks[window_groups]
        )

    # All windows of an anchor overlap, so its repeated windows merge into a single span.
    repeat_rows = np.flatnonzero(is_repeat.any(axis=1))
    min_shifts = is_repeat[repeat_rows].argmax(axis=1)
    max_shifts = shifts[-1] - is_repeat[repeat_rows, ::-1].argmax(axis=1)
    unresolved_rows, unresolved_shifts = np.nonzero(
        in_context & ~is_repeat & at_boundary[:, None]
    )
    row_indices = np.concatenate([repeat_rows, unresolved_rows])
    shift = np.concatenate([max_shifts, unresolved_shifts])
    hash_spans = words.run_hasher()
    window_starts = anchors[row_indices] - shift
    is_confirmed = np.arange(len(row_indices)) < len(repeat_rows)
    return {
        "gram": hash_spans(
            anchors[row_indices], anchors[row_indices] + gram_words
        ).view(np.int64),
        "window": pa.array(
            hash_spans(window_starts, window_starts + min_words).view(np.int64),
            mask=is_confirmed,
        ),
        "doc_id": rows["doc_id"].take(row_indices),
        "edition": rows["edition"].take(row_indices),
        "start": rows["start"].to_numpy()[row_indices]
        + prefix_lengths[row_indices]
        - shift,
        "length": min_words
        + np.concatenate([max_shifts - min_shifts, np.zeros_like(unresolved_rows)]),
    }


def _compute_lcp_array(
    codes: np.ndarray, anchors: np.ndarray, suffix_lengths: np.ndarray, max_length: int
) -> np.ndarray:
    """Return the longest common prefix length, in words, of each suffix and its predecessor."""
    offsets = np.arange(max_length)
    suffix_codes = codes[np.minimum(anchors[:, None] + offsets, len(codes) - 1)]
    is_match = (suffix_codes[1:] == suffix_codes[:-1]) & (
        offsets < np.minimum(suffix_lengths[1:], suffix_lengths[:-1])[:, None]
    )
    return np.concatenate(
        [[0], np.logical_and.accumulate(is_match, axis=1).sum(axis=1)]
    )


def _remove_spans(rows: pa.RecordBatch) -> Columns:
    """Remove the word spans from each text. The output text is null if nothing is removed."""
    words = TokenizedTexts(rows["text"])
    spans = rows["spans"].flatten()
    row_indices = pc.list_parent_indices(rows["spans"]).to_numpy()
    starts = words.firsts[row_indices] + spans.field("start").to_numpy()
    ends = starts + spans.field("length").to_numpy()
    size = len(words.codes) + 1
    is_removed = (
        np.cumsum(
            np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
        )
        > 0
    )

    texts = [None] * len(rows)
    removed_spans = [[] for _ in range(len(rows))]
    for row in np.unique(row_indices):
        first_word = words.firsts[row]
        row_mask = is_removed[first_word : words.firsts[row + 1]]
        boundaries = first_word + np.flatnonzero(
            np.diff(row_mask, prepend=False, append=False)
        )
        byte_offsets = np.column_stack(
            [words.starts[boundaries[::2]], words.ends[boundaries[1::2] - 1]]
        ).ravel()
        text_bytes = words.data[words.text_starts[row] : words.text_starts[row + 1]]
        parts = [
            part.tobytes().decode()
            for part in np.split(text_bytes, byte_offsets - words.text_starts[row])
        ]
        char_spans = np.cumsum([len(part) for part in parts[:-1]]).reshape(-1, 2)
        texts[row], removed_spans[row] = "".join(parts[::2]), list(
            map(tuple, char_spans.tolist())
        )
    removed_counts = np.bincount(words.owners[is_removed[:-1]], minlength=len(rows))
    return {"text": texts, "removed_words": removed_counts, "removed": removed_spans}
