"""Exact substring deduplication with sharded suffix arrays, following Lee et al. (2022).

A *window* is a substring of the minimum duplicate length. Sharding by document would require merging
every pair of shards, so the data is partitioned by content to co-locate identical windows:

1. Each window has an *anchor* (minimizer), the minimum hash of its short substrings. Consecutive windows
   with the same anchor form a *chunk*. A chunk whose anchor occurs only once cannot contain a duplicate
   and is filtered out before the chunk text is shuffled.
2. The remaining chunks are partitioned into shards by anchor. Each shard's suffix array makes identical
   windows adjacent, the LCP array delimits the groups, and all but the first occurrence are duplicates.
3. A skewed anchor with more text than fits in a shard is salted across several. Each shard emits its
   first occurrences as sorted runs, which are merged across shards by binary search.

Hashes are used only to partition chunks. Duplicate windows are identified by comparing bytes.
"""

import zlib
from collections import deque
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsflow.llm.arrays import (
    combine_hashes,
    lengths_to_offsets,
    find_sequence_indices,
    run_start_mask,
)
from partsflow.llm.batches import (
    arrow_schema,
    flatten_bytes,
    map_bounded_batches,
    map_groups,
    columns_to_numpy,
    record_batch,
)
from partsflow.llm.documents import DOCUMENT_KEY, select_keyed_texts
from partsflow.llm.excision import byte_slices, remove_spans, merge_spans
from partsflow.llm.suffix_array import MAX_SYMBOLS, SuffixArray
from partsflow.sources.scratch import Scratch

MAX_SHARD_BYTES = MAX_SYMBOLS // 4
MAX_WINDOW = 2**14

_HASH_CHUNK_SIZE = 8
_SCAN_BITS = 16
# Approximate maximum windows per chunk. Needed because text with a short period has one anchor throughout.
_PIECE_WINDOWS = 256

_SPAN_SCHEMA = "doc long, variant long, start int, end int"
# Each shard emits two kinds of rows: spans to remove, and sorted runs of windows for the cross-shard merge.
_SHARD_RESULT_SCHEMA = f"{_SPAN_SCHEMA}, anchor long, bucket long, run binary"


def remove_repeated_bytes(
    docs: DataFrame, window: int = 100, shard_bytes: int = MAX_SHARD_BYTES
) -> DataFrame:
    """Remove every substring of ``window`` bytes that has an earlier occurrence from each ``text``.

    Occurrences are ordered by ``doc_id``, then by start offset. Substrings are compared on the UTF-8
    input, may overlap and never cross documents. Returns one row per input row with ``doc_id``,
    ``n_bytes``, the ``removed`` byte ranges and the ``kept`` bytes, which may split a multi-byte
    character. ``shard_bytes`` bounds task memory and does not affect the result.

    Null text is treated as empty, and text shorter than the window is kept. Null ids sort last. Rows
    with the same id are ordered by a hash of their text. Rows with the same id and hash are treated
    as one document and all get the same result.
    """
    if (
        not _HASH_CHUNK_SIZE <= window <= MAX_WINDOW
        or not 0 < shard_bytes <= MAX_SHARD_BYTES
    ):
        raise ValueError(
            f"A window has {_HASH_CHUNK_SIZE} to {MAX_WINDOW} bytes, and a shard up to {MAX_SHARD_BYTES}"
        )
    texts = select_keyed_texts(docs).filter(F.length("text") >= window).drop("doc_id")
    with Scratch(docs.sparkSession) as scratch:
        chunks, duplicate_doc_spans = _prefilter_chunks(
            texts, window, shard_bytes, scratch
        )
        search = partial(
            _search_shards,
            window=window,
            shard_bytes=shard_bytes,
            schema=arrow_schema(_SHARD_RESULT_SCHEMA),
        )
        shard_results = scratch.store(
            _partition_chunks_by_anchor(texts, chunks).mapInArrow(
                search, _SHARD_RESULT_SCHEMA
            )
        )
        runs = shard_results.filter("run IS NOT NULL").select("anchor", "bucket", "run")
        cross_shard_spans = map_groups(
            runs,
            ["anchor", "bucket"],
            partial(_merge_runs, window=window),
            _SPAN_SCHEMA,
        )
        within_shard_spans = shard_results.filter("run IS NULL").select(
            *cross_shard_spans.columns
        )
        spans = scratch.keep(
            merge_spans(
                duplicate_doc_spans.union(within_shard_spans).union(cross_shard_spans)
            )
        )
    return remove_spans(docs, spans)


def _prefilter_chunks(
    texts: DataFrame, window: int, shard_bytes: int, scratch: Scratch
) -> tuple[DataFrame, DataFrame]:
    """Return each document's candidate duplicate chunks, and full-text spans for exact duplicate documents."""
    distinct_texts = texts.groupBy(F.unhex(F.sha2("text", 256))).agg(
        F.expr("min(struct(doc, variant, text)) AS first")
    )
    split_chunks = partial(_split_into_chunks, window=window)
    with Scratch(texts.sparkSession) as local_scratch:
        chunks = local_scratch.store(
            map_bounded_batches(
                distinct_texts.select("first.*"),
                split_chunks,
                f"{_SPAN_SCHEMA}, anchor long, hits int",
            )
        )
        anchor_stats = chunks.groupBy("anchor").agg(
            F.expr("sum(hits) AS hits"),
            F.expr(f"ceil(sum(end - start) / {shard_bytes}) AS slices"),
        )
        repeated_anchors = local_scratch.store(
            anchor_stats.filter("hits > 1").drop("hits")
        )
        candidates = chunks.join(repeated_anchors, "anchor").groupBy(*DOCUMENT_KEY)
        candidates = candidates.agg(
            F.expr("collect_list(struct(start, end, anchor, slices)) AS pieces")
        )
        doc_spans = texts.selectExpr(*DOCUMENT_KEY, "0 AS start", "length(text) AS end")
        duplicate_doc_spans = doc_spans.join(
            chunks.filter("start = 0"), DOCUMENT_KEY, "left_anti"
        )
        return scratch.store(candidates), scratch.store(duplicate_doc_spans)


def _anchor_changes(data: bytes, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets in ``data`` where the anchor position changes, and the new anchor hash at each."""
    ngram_size = max(_HASH_CHUNK_SIZE, 2 ** ((window // 3).bit_length() - 1))
    position_mask = np.uint64(2**_SCAN_BITS - 1)
    step = 2**_SCAN_BITS - window
    change_offsets, anchors = [], []
    for block_start in range(0, len(data) - window + 1, step):
        block = data[block_start : block_start + step + window - 1]
        hashes = np.ndarray(
            len(block) - _HASH_CHUNK_SIZE + 1, np.uint64, block, strides=1
        )
        hashes = combine_hashes(hashes, hashes)
        width = _HASH_CHUNK_SIZE
        while width < ngram_size:
            hashes = combine_hashes(hashes[:-width], hashes[width:])
            width = 2 * width
        # Pack the position into the low bits so that the sliding minimum also gives the argmin.
        minima = hashes & ~position_mask | np.arange(len(hashes), dtype=np.uint64)
        width = 1
        while shift := min(width, window - ngram_size + 1 - width):
            minima = np.minimum(minima[:-shift], minima[shift:])
            width = width + shift
        block_changes = np.flatnonzero(run_start_mask(minima))
        change_offsets.append(block_start + block_changes)
        anchors.append(hashes[minima[block_changes] & position_mask])
    return np.concatenate(change_offsets), np.concatenate(anchors).view(np.int64)


def _split_into_chunks(rows: pa.RecordBatch, window: int) -> list:
    """Split each text into chunks. ``hits`` counts the anchor positions selected by a chunk's windows."""
    data, offsets = flatten_bytes(rows["text"])
    change_offsets, anchors = _anchor_changes(data, window)
    starts = np.sort(np.concatenate([change_offsets, offsets[:-1]]), kind="stable")
    starts = starts[
        run_start_mask(starts)
        & (starts + window <= offsets[find_sequence_indices(starts, offsets) + 1])
    ]
    row_indices, anchors = (
        find_sequence_indices(starts, offsets),
        anchors[find_sequence_indices(starts, change_offsets)],
    )

    group_starts = np.flatnonzero(
        run_start_mask(row_indices, anchors, starts // _PIECE_WINDOWS)
    )
    hits = np.diff(group_starts, append=len(starts))
    starts, row_indices, anchors = (
        starts[group_starts],
        row_indices[group_starts],
        anchors[group_starts],
    )
    ends = np.minimum(
        np.append(starts[1:], len(data)) + window - 1, offsets[row_indices + 1]
    )
    keys = [column[row_indices] for column in columns_to_numpy(rows, *DOCUMENT_KEY)]
    return [
        *keys,
        starts - offsets[row_indices],
        ends - offsets[row_indices],
        anchors,
        hits,
    ]


def _partition_chunks_by_anchor(texts: DataFrame, chunks: DataFrame) -> DataFrame:
    """Extract each chunk's bytes, then repartition and sort by anchor, salting skewed anchors."""
    chunk_texts = (
        texts.dropDuplicates(DOCUMENT_KEY)
        .join(chunks, DOCUMENT_KEY)
        .withColumn(
            "text",
            byte_slices(F.col("text"), F.col("pieces.start"), F.col("pieces.end")),
        )
        .select(*DOCUMENT_KEY, F.inline(F.arrays_zip("pieces", "text")))
        .select(*DOCUMENT_KEY, "pieces.start", "pieces.anchor", "pieces.slices", "text")
    )
    salt = F.pmod(F.xxhash64(*DOCUMENT_KEY, "start"), "slices")
    return chunk_texts.repartition("anchor", salt).sortWithinPartitions("anchor")


def _iter_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch chunks into shards of at most twice ``shard_bytes``. Only salted anchors are split across shards."""
    remainder = []
    for batch in batches:
        chunks = pa.concat_batches([*remainder, batch])
        anchors, salt_counts = columns_to_numpy(chunks, "anchor", "slices")
        split_candidates = np.flatnonzero(run_start_mask(anchors) | (salt_counts > 1))
        byte_offsets = lengths_to_offsets(pc.binary_length(chunks["text"]).to_numpy())[
            split_candidates
        ]
        shard_starts = split_candidates[run_start_mask(byte_offsets // shard_bytes)]
        yield from (chunks[start:end] for start, end in pairwise(shard_starts))
        remainder = [chunks[shard_starts[-1] :]]
    yield from remainder


def _occurrence_dtype(window: int) -> np.dtype:
    """Return the structured dtype for a window's bytes, document key and start offset."""
    return np.dtype(
        [("window", f"S{window}"), ("doc", "<i8"), ("variant", "<i8"), ("start", "<i4")]
    )


def _search_shards(
    batches: Iterator[pa.RecordBatch], window: int, shard_bytes: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for shard in _iter_shards(batches, shard_bytes):
        # Sort so that the first occurrence of each window has the lowest position in the shard.
        shard = shard.sort_by(
            [(column, "ascending") for column in (*DOCUMENT_KEY, "start")]
        )
        data, offsets = flatten_bytes(shard["text"])
        suffixes = SuffixArray(data, offsets)
        window_ranks = np.flatnonzero(suffixes.remaining[suffixes.order] >= window)
        group_starts = np.flatnonzero(
            suffixes.common_prefixes(window)[window_ranks] < window
        )
        first_positions = np.minimum.reduceat(
            suffixes.order[window_ranks], group_starts
        )

        is_duplicate = suffixes.remaining >= window
        is_duplicate[first_positions] = False
        range_starts, range_ends = (
            np.flatnonzero(np.diff(is_duplicate, prepend=False)).reshape(-1, 2).T
        )
        docs, variants, starts = _locate(range_starts, suffixes, shard)
        yield _build_result_batch(
            [docs, variants, starts, starts + range_ends - range_starts - 1 + window],
            [],
            schema,
        )
        yield _build_result_batch(
            [], _sorted_runs(first_positions, suffixes, shard, data, window), schema
        )


def _build_result_batch(spans: list, runs: list, schema: pa.Schema) -> pa.RecordBatch:
    null_columns = [pa.nulls(len((spans or runs)[0]))] * (
        len(schema) - len(spans) - len(runs)
    )
    return record_batch([*spans, *null_columns, *runs], schema)


def _locate(
    positions: np.ndarray, suffixes: SuffixArray, shard: pa.RecordBatch
) -> list[np.ndarray]:
    """Map each shard position to its document key and byte offset within that document."""
    chunk_indices = find_sequence_indices(positions, suffixes.starts)
    docs, variants, starts = (
        column[chunk_indices]
        for column in columns_to_numpy(shard, *DOCUMENT_KEY, "start")
    )
    return [docs, variants, starts + positions - suffixes.starts[chunk_indices]]


def _sorted_runs(
    first_positions: np.ndarray,
    suffixes: SuffixArray,
    shard: pa.RecordBatch,
    data: bytes,
    window: int,
) -> list:
    """Hash-partition the distinct windows of salted anchors into shard-sized buckets, preserving suffix order."""
    anchors, salt_counts = columns_to_numpy(shard, "anchor", "slices")
    if salt_counts.max() == 1:
        return [[], [], []]
    first_positions = first_positions[
        salt_counts[find_sequence_indices(first_positions, suffixes.starts)] > 1
    ]
    chunk_indices = find_sequence_indices(first_positions, suffixes.starts)
    occurrences = np.empty(len(first_positions), _occurrence_dtype(window))
    occurrences["window"] = np.ndarray(
        len(data) - window + 1, f"S{window}", data, strides=1
    )[first_positions - chunk_indices]
    occurrences["doc"], occurrences["variant"], occurrences["start"] = _locate(
        first_positions, suffixes, shard
    )
    anchors = anchors[chunk_indices]
    # Materializing a chunk's windows takes about window / 4 bytes per input byte.
    buckets = np.fromiter(map(zlib.crc32, occurrences["window"].tolist()), np.int64) % (
        salt_counts[chunk_indices] * window // 4
    )
    order = np.lexsort([buckets, anchors])
    run_starts = np.flatnonzero(run_start_mask(anchors[order], buckets[order]))
    runs = [run.tobytes() for run in np.split(occurrences[order], run_starts[1:])]
    return [anchors[order[run_starts]], buckets[order[run_starts]], runs]


def _merge_runs(tile: pa.RecordBatch, window: int) -> list:
    """Merge the shards' sorted runs pairwise and return the spans of windows that have an earlier occurrence."""
    runs = deque(
        np.frombuffer(run, _occurrence_dtype(window)).copy()
        for run in tile["run"].to_pylist()
    )
    duplicates = [runs[0][:0]]
    while len(runs) > 1:
        left, right = runs.popleft(), runs.popleft()
        insert_indices = np.searchsorted(left["window"], right["window"])
        in_both = left["window"].take(insert_indices, mode="clip") == right["window"]
        pairs = np.stack([left[insert_indices[in_both]], right[in_both]])
        order = np.lexsort([pairs["start"], pairs["variant"], pairs["doc"]], axis=0)
        left[insert_indices[in_both]], later_occurrences = np.take_along_axis(
            pairs, order, axis=0
        )
        duplicates.append(later_occurrences)
        runs.append(np.insert(left, insert_indices[~in_both], right[~in_both]))
    duplicates = np.concatenate(duplicates)
    return [
        duplicates["doc"].copy(),
        duplicates["variant"].copy(),
        duplicates["start"].copy(),
        duplicates["start"] + window,
    ]
