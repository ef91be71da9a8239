"""Deduplicate passages by hashing sliding spans of sentences, following Raffel et al. (2020).

A *span* is a sequence of consecutive sentences long enough not to recur by chance. The shortest spans
starting and ending at each sentence are hashed; together they cover every longer sequence. Spans are
joined on their hashes across the corpus, and every occurrence after the first is removed.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from partsflow.llm.arrays import combine_hashes, find_sequence_indices
from partsflow.llm.batches import flatten_bytes, map_bounded_batches, columns_to_numpy
from partsflow.llm.documents import DOCUMENT_KEY, select_keyed_texts
from partsflow.llm.excision import remove_spans, merge_spans, apply_span_removals
from partsflow.llm.words import NON_SPACE, Words, split_words
from partsflow.sources.scratch import Scratch

MIN_SENTENCES = 3
MIN_BYTES = 90

# Longer sentences are split so that duplicates inside unpunctuated text are still detected.
RUN_ON_WORDS = 16
_LOCAL_MIN_RADIUS = 2

_FULL_STOPS = b".!?"
_CLOSERS = b"\"')]"
_CLAUSE_MARKS = b",;:"
# CJK sentence terminators, which are not followed by a space.
_WIDE_FULL_STOPS = "。！？"

_HASH_COLUMNS = ["hash_high", "hash_low"]
_SPAN_SCHEMA = (
    "doc long, variant long, start int, end int, hash_high long, hash_low long"
)


def remove_repeated_sentences(
    docs: DataFrame, min_sentences: int = MIN_SENTENCES, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Remove sentence spans that have an earlier occurrence from each ``text``.

    A span must have at least ``min_sentences`` sentences and ``min_bytes`` bytes. Whitespace is ignored
    for both length and comparison. Occurrences are ordered by ``doc_id``, then by position in the text,
    and are compared by 128-bit hash. Returns one row per input row with ``doc_id``, the remaining
    ``text``, the original ``n_bytes`` and the ``removed`` byte ranges.

    Null and fully removed texts become empty strings. Null ids sort last. Rows with the same id are
    not deduplicated against each other.
    """
    deduplicated = remove_spans(
        docs, _find_repeated_spans(docs, min_sentences, min_bytes)
    )
    return deduplicated.select(
        "doc_id", F.col("kept").cast("string").alias("text"), "n_bytes", "removed"
    )


def deduplicate_sentences(
    docs: DataFrame, min_sentences: int = MIN_SENTENCES, min_bytes: int = MIN_BYTES
) -> DataFrame:
    """Remove duplicate spans as in ``remove_repeated_sentences``, preserving all columns of ``docs``.

    Rows whose words are all removed are dropped. Rows with null text are kept.
    """
    return apply_span_removals(
        docs, _find_repeated_spans(docs, min_sentences, min_bytes)
    )


def _find_repeated_spans(
    docs: DataFrame, min_sentences: int, min_bytes: int
) -> DataFrame:
    if min_sentences < 1 or min_bytes < 1:
        raise ValueError("A span needs at least one sentence and one byte")
    hash_spans = partial(_hash_spans, min_sentences=min_sentences, min_bytes=min_bytes)
    # Recompute the spans instead of materializing them: they are as large as the text and do not compress.
    spans = map_bounded_batches(select_keyed_texts(docs), hash_spans, _SPAN_SCHEMA)
    with Scratch(docs.sparkSession) as scratch:
        hash_stats = spans.groupBy(*_HASH_COLUMNS).agg(
            F.expr("min(doc) AS first_doc"), F.expr("count(*) AS occurrences")
        )
        repeated = spans.join(
            scratch.store(hash_stats.filter("occurrences > 1").drop("occurrences")),
            _HASH_COLUMNS,
        )
        first_start = F.min("start").over(
            Window.partitionBy(*DOCUMENT_KEY, *_HASH_COLUMNS)
        )
        occurrences = repeated.repartition(*DOCUMENT_KEY).withColumn(
            "first_start", first_start
        )
        return scratch.keep(
            merge_spans(occurrences.filter("doc > first_doc OR start > first_start"))
        )


def _is_one_of(values: np.ndarray, characters: bytes) -> np.ndarray:
    lookup = np.zeros(256, bool)
    lookup[list(characters)] = True
    return lookup[values]


def sentence_offsets(data: bytes, words: Words) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count.

    A sentence ends at terminal punctuation, a newline or the end of a text. Run-on sentences are also
    split at clause punctuation and at content-defined boundaries, so duplicates split identically.
    """
    word_bytes, offsets = flatten_bytes(words.values)
    word_bytes = np.frombuffer(word_bytes, np.uint8)
    lengths = np.diff(offsets)
    first = word_bytes[offsets[:-1]]
    last = word_bytes[offsets[1:] - 1]
    second_last = word_bytes[offsets[1:] - np.minimum(lengths, 2)]

    is_start = np.zeros(len(offsets), bool)
    is_start[1:] = _is_one_of(last, _FULL_STOPS) | (
        _is_one_of(last, _CLOSERS) & _is_one_of(second_last, _FULL_STOPS)
    )
    is_start[
        np.searchsorted(
            words.starts, np.flatnonzero(np.frombuffer(data, np.uint8) == ord("\n"))
        )
    ] = True
    is_start[words.offsets] = True

    word_counts = np.diff(np.flatnonzero(is_start))
    fingerprints = (
        lengths << 24
        | first.astype(np.int64) << 16
        | second_last.astype(np.int64) << 8
        | last
    ).view(np.uint64)
    is_clause_end = _is_one_of(last, _CLAUSE_MARKS) | _local_minima(
        combine_hashes(fingerprints, fingerprints), np.cumsum(is_start[:-1])
    )
    is_start[1:] |= np.repeat(word_counts > RUN_ON_WORDS, word_counts) & is_clause_end
    return np.flatnonzero(is_start)


def _local_minima(hashes: np.ndarray, sentence_ids: np.ndarray) -> np.ndarray:
    """Return a mask of words whose hash is the minimum of a neighbourhood lying entirely within their sentence."""
    is_minimum = np.zeros(len(hashes), bool)
    is_minimum[_LOCAL_MIN_RADIUS:-_LOCAL_MIN_RADIUS] = (
        sentence_ids[: -2 * _LOCAL_MIN_RADIUS] == sentence_ids[2 * _LOCAL_MIN_RADIUS :]
    )
    for distance in range(1, _LOCAL_MIN_RADIUS + 1):
        is_minimum &= (hashes < np.roll(hashes, distance)) & (
            hashes <= np.roll(hashes, -distance)
        )
    return is_minimum


def _hash_spans(rows: pa.RecordBatch, min_sentences: int, min_bytes: int) -> list:
    data, text_offsets = flatten_bytes(rows["text"])
    for full_stop in map(str.encode, _WIDE_FULL_STOPS):
        data = data.replace(full_stop, b".".ljust(len(full_stop)))
    words = split_words(data, text_offsets, NON_SPACE)
    sentence_starts = sentence_offsets(data, words)
    content, content_offsets = flatten_bytes(words.values)
    content_offsets = content_offsets[sentence_starts]

    # Spans are half-open ranges of sentence indices.
    boundaries = np.arange(len(sentence_starts))
    min_ends = np.maximum(
        boundaries + min_sentences,
        np.searchsorted(content_offsets, content_offsets + min_bytes),
    )
    max_starts = np.minimum(
        boundaries - min_sentences,
        find_sequence_indices(content_offsets - min_bytes, content_offsets),
    )
    is_new = (max_starts >= 0) & (min_ends[max_starts.clip(0)] != boundaries)
    span_starts = np.concatenate([boundaries, max_starts[is_new]])
    span_ends = np.concatenate([min_ends, boundaries[is_new]])
    span_starts = span_starts[span_ends < len(boundaries)]
    span_ends = span_ends[span_ends < len(boundaries)]
    row_indices = find_sequence_indices(sentence_starts[:-1], words.offsets)
    valid_indices = np.flatnonzero(
        row_indices[span_starts] == row_indices[span_ends - 1]
    )
    valid_indices = valid_indices[np.argsort(span_starts[valid_indices], kind="stable")]
    span_starts = span_starts[valid_indices]
    span_ends = span_ends[valid_indices]
    row_indices = row_indices[span_starts]

    bounds = zip(
        content_offsets[span_starts].tolist(), content_offsets[span_ends].tolist()
    )
    digests = b"".join(
        [xxhash.xxh3_128_digest(content[start:end]) for start, end in bounds]
    )
    # A sentence's byte range includes its trailing whitespace.
    byte_offsets = np.append(words.starts, len(data))[sentence_starts]
    byte_ends = np.minimum(byte_offsets[span_ends], text_offsets[row_indices + 1])
    keys = [column[row_indices] for column in columns_to_numpy(rows, *DOCUMENT_KEY)]
    hashes = np.frombuffer(digests, "<i8").reshape(-1, 2).T
    return [
        *keys,
        byte_offsets[span_starts] - text_offsets[row_indices],
        byte_ends - text_offsets[row_indices],
        *hashes,
    ]
