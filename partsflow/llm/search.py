"""Exact top-k BM25 search over a sharded inverted index, with block-max WAND pruning.

Every shard is scored with corpus-wide statistics, so merging the per-shard top hits gives the same
result as a single large index. Within a shard, score upper bounds determine which documents are
fully scored (Ding and Suel, 2011). The paper's cursor loop is replaced by vectorized operations, because a
query may be an entire document with thousands of terms.

Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsflow.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask
from partsflow.llm.batches import (
    arrow_schema,
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    map_bounded_batches,
    split_batches,
    record_batch,
)
from partsflow.llm.documents import select_texts
from partsflow.llm.words import ALPHANUMERIC_LOWER, split_words
from partsflow.operators.joins import null_safe_join
from partsflow.operators.ordering import with_window_columns
from partsflow.sources.scratch import Scratch, materialize, new_scratch_path

SHARD_POSTINGS = 2_000_000
QUERY_BLOCK_BYTES = 32 * 2**20

# Term scores are quantized to multiples of this unit, so scores and ties do not depend on summation order.
SCORE_UNIT = 2.0**-30

# Block maxima are summed over all query terms, so long queries need small blocks to keep the bounds tight.
_BLOCK_DOCS = 4
# A posting list is long if it contains more than 1 / _LONG_LIST_SHARE of the shard's documents.
_LONG_LIST_SHARE = 10
_UPPER_BOUND_BATCH_SIZE = 2**19
_QUERY_BATCH_SIZE = 1024
# Thresholds carry over between a task's shards, so more shards per task means more pruning.
_SHARDS_PER_TASK = 16
_MIN_TASKS_PER_CORE = 4
_MERGE_FAN_IN = 1024
# Bytes per query term in addition to its text: an offset, a query number and a weight.
_TERM_OVERHEAD_BYTES = 20

_TERM_COUNTS_SCHEMA = "doc_id long, length long, terms array<binary>, counts array<int>"
_SHARD_SCHEMA = "doc_ids array<long>, lengths array<long>, terms array<binary>, list_sizes array<int>, docs binary, counts binary"
# Cost is the negated score, so an ascending sort puts the best hit first.
_HITS_SCHEMA = "query long, hits array<struct<cost: double, doc_id: long>>"


@dataclass(frozen=True)
class Bm25:
    """BM25 parameters. A term in ``df`` of ``n`` documents has an IDF weight of ln(1 + (n - df + 0.5) / (df + 0.5))."""

    k1: float = 1.2
    b: float = 0.75


class _QueryBlock(NamedTuple):
    """Numbered queries. ``offsets`` delimit each query's terms, stored as ``codes`` into a weighted vocabulary."""

    numbers: np.ndarray
    offsets: np.ndarray
    codes: np.ndarray
    vocabulary: pa.Array
    weights: np.ndarray


def build_index(docs: DataFrame, shard_postings: int = SHARD_POSTINGS) -> DataFrame:
    """Build an inverted index over the full ``text`` of ``docs``, with one row per shard and no shuffle.

    Write the index to a table to reuse it across searches. Null or empty text counts as a document with no
    terms. Duplicate rows are indexed as separate documents. Rows with a null ``doc_id`` are dropped.
    """
    counts_schema = arrow_schema(_TERM_COUNTS_SCHEMA)
    shard_schema = arrow_schema(_SHARD_SCHEMA)

    def build_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, size = [], 0
        for rows in split_batches(batches, "text"):
            pending.append(record_batch(_count_terms(rows), counts_schema))
            size += len(rows) + len(pending[-1]["counts"].values)
            if size >= shard_postings:
                yield record_batch(_build_index_shard(pending), shard_schema)
                pending, size = [], 0
        if pending:
            yield record_batch(_build_index_shard(pending), shard_schema)

    return materialize(
        select_texts(docs)
        .dropna(subset="doc_id")
        .mapInArrow(build_shards, _SHARD_SCHEMA)
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 10,
    bm25: Bm25 = Bm25(),
    block_bytes: int = QUERY_BLOCK_BYTES,
) -> DataFrame:
    """Return the top ``k`` documents for the distinct terms in the ``text`` of each row of ``queries``.

    The output has ``query_id``, ``rank`` (1-based), ``doc_id`` and ``score``. Ties go to the smaller id. A hit
    must share at least one term with the query, so null or empty queries return no hits. Each row is
    searched independently, even if its ``query_id`` is null or duplicated.

    Queries are collected in blocks of at most ``block_bytes`` plus one query. As many blocks as fit in that
    size after dictionary encoding are broadcast together and share one pass over the index. Memory and disk
    usage therefore do not grow with the number of queries. Runtime scales with queries times documents.
    """
    if k < 1:
        raise ValueError("At least one hit per query must be asked for")
    spark = index.sparkSession
    shard_term_count = F.expr(
        "aggregate(lengths, 0L, (total, length) -> total + length)"
    )
    n_docs, n_terms, n_shards = index.agg(
        F.sum(F.size("lengths")), F.sum(shard_term_count), F.count("*")
    ).first()
    mean_length = n_terms / n_docs if n_terms else 1.0
    min_tasks = _MIN_TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    shards = index.coalesce(max(min_tasks, n_shards // _SHARDS_PER_TASK))
    schema = arrow_schema(_HITS_SCHEMA)
    output_path = new_scratch_path(spark)
    with Scratch(spark) as scratch:
        numbered_queries, weighted_terms = _weight_query_terms(
            index, queries, n_docs or 0, block_bytes, scratch
        )
        for block_ids, query_block in _iter_search_passes(
            weighted_terms,
            (numbered_queries.agg(F.max("block")).first()[0] or 0) + 1,
            block_bytes,
        ):
            pass_queries = numbered_queries.filter(
                F.col("block").between(block_ids[0], block_ids[-1])
            )
            terms = spark.sparkContext.broadcast(query_block)
            search_fn = partial(
                _search_shards,
                terms=terms,
                k=k,
                bm25=bm25,
                mean_length=mean_length,
                schema=schema,
            )
            hits = _merged(
                shards.mapInArrow(search_fn, _HITS_SCHEMA), k, n_shards
            ).join(pass_queries, "query")
            hits = hits.select(
                "query_id", F.posexplode("hits").alias("place", "hit")
            ).select(
                "query_id",
                F.expr("place + 1 AS rank"),
                "hit.doc_id",
                (F.col("hit.cost") * -SCORE_UNIT).alias("score"),
            )
            hits.write.parquet(output_path, mode="append")
            terms.destroy()
    return spark.read.schema(hits.schema).parquet(output_path)


def _count_terms(rows: pa.RecordBatch) -> list:
    words = split_words(*flatten_bytes(rows["text"]), ALPHANUMERIC_LOWER)
    encoded = words.values.dictionary_encode()
    lengths = np.diff(words.offsets)
    doc_indices = np.repeat(np.arange(len(rows)), lengths)
    pairs, counts = np.unique(
        doc_indices << 32 | encoded.indices.to_numpy(), return_counts=True
    )
    offsets = np.searchsorted(pairs >> 32, np.arange(len(rows) + 1))
    terms = encoded.dictionary.take(pairs & 2**32 - 1)
    return [
        rows["doc_id"],
        lengths,
        list_array(offsets, terms),
        list_array(offsets, counts),
    ]


def _build_index_shard(batches: Sequence[pa.RecordBatch]) -> list:
    """Build one shard. Documents are numbered in length order to keep block maxima close to the actual scores."""
    docs = pa.Table.from_batches(batches)
    length_order = np.argsort(docs["length"].to_numpy(), kind="stable")
    doc_indices = np.repeat(
        np.argsort(length_order).astype("<i4"), pc.list_value_length(docs["terms"])
    )
    counts = pc.list_flatten(docs["counts"]).to_numpy().astype("<i4", copy=False)
    encoded = pc.list_flatten(docs["terms"]).dictionary_encode().combine_chunks()
    # Arrow's pool would otherwise retain the hash table's memory, which NumPy cannot reuse.
    pa.default_memory_pool().release_unused()
    term_ids = encoded.indices.to_numpy()
    term_order = np.left_shift(term_ids, 32, dtype=np.int64)
    term_order |= np.arange(len(term_ids), dtype=np.int32)
    term_order.sort()
    term_order &= 2**32 - 1
    doc_ids, lengths = (
        docs[name].to_numpy()[length_order] for name in ("doc_id", "length")
    )
    arrays = [doc_ids, lengths, encoded.dictionary, np.bincount(term_ids)]
    postings = [[values[term_order].tobytes()] for values in (doc_indices, counts)]
    return [
        list_array(np.array([0, len(values)]), values) for values in arrays
    ] + postings


def _weight_query_terms(
    index: DataFrame,
    queries: DataFrame,
    n_docs: int,
    block_bytes: int,
    scratch: Scratch,
) -> tuple[DataFrame, DataFrame]:
    """Return each query's number and block, and the IDF weights of the query terms that occur in the corpus."""
    texts = select_texts(queries.select(F.col("query_id").alias("doc_id"), "text"))
    parsed = map_bounded_batches(texts, _count_terms, _TERM_COUNTS_SCHEMA)
    parsed = scratch.store(
        parsed.selectExpr(
            "monotonically_increasing_id() AS query", "doc_id AS query_id", "terms"
        )
    )
    size_expr = f"aggregate(terms, 0L, (total, term) -> total + length(term) + {_TERM_OVERHEAD_BYTES}) AS n_bytes"
    query_sizes = parsed.selectExpr("query", "query_id", size_expr)
    with_running_bytes = with_window_columns(
        query_sizes, [], ["query"], running_sum={"filled": "n_bytes"}
    )
    block_expr = f"(filled - n_bytes) DIV {block_bytes} AS block"
    numbered_queries = scratch.store(
        with_running_bytes.selectExpr("query", "query_id", block_expr), "block"
    )

    list_sizes = index.selectExpr("inline(arrays_zip(terms, list_sizes))")
    doc_frequencies = list_sizes.groupBy(F.col("terms").alias("term")).agg(
        F.sum("list_sizes").alias("df")
    )
    terms = parsed.join(numbered_queries, "query").select(
        "query", "block", F.explode("terms").alias("term")
    )
    idf_expr = f"log1p(({n_docs} - df + 0.5D) / (df + 0.5D)) AS weight"
    weighted_terms = null_safe_join(terms, doc_frequencies, ["term"]).selectExpr(
        "query", "term", idf_expr, "block"
    )
    return numbered_queries, scratch.store(weighted_terms, "block")


def _iter_search_passes(
    weighted_terms: DataFrame, n_blocks: int, block_bytes: int
) -> Iterator[tuple[range, _QueryBlock]]:
    """Yield the block ids and merged queries for each pass over the index."""
    pending, size = [], 0
    for block_id in range(n_blocks):
        query_block = _build_query_block(
            weighted_terms.filter(F.col("block") == block_id)
        )
        n_bytes = sum(array.nbytes for array in query_block)
        if pending and size + n_bytes > block_bytes:
            yield range(block_id - len(pending), block_id), _merge_query_blocks(pending)
            pending, size = [], 0
        pending.append(query_block)
        size += n_bytes
    yield range(n_blocks - len(pending), n_blocks), _merge_query_blocks(pending)


def _build_query_block(weighted_terms: DataFrame) -> _QueryBlock:
    terms = (
        weighted_terms.groupBy("term", "weight")
        .agg(F.collect_list("query").alias("queries"))
        .toArrow()
    )
    vocabulary, weights, queries_by_term = (
        column.combine_chunks() for column in terms.columns
    )
    queries, offsets = flatten_lists(queries_by_term)
    order = np.argsort(queries, kind="stable")
    queries = queries[order]
    codes = np.repeat(np.arange(len(terms), dtype=np.int32), np.diff(offsets))[order]
    starts = np.flatnonzero(run_start_mask(queries))
    return _QueryBlock(
        queries[starts],
        np.append(starts, len(codes)),
        codes,
        vocabulary,
        weights.to_numpy() / SCORE_UNIT,
    )


def _merge_query_blocks(blocks: Sequence[_QueryBlock]) -> _QueryBlock:
    numbers, offsets, codes, vocabularies, weights = zip(*blocks)
    encoded = pa.concat_arrays(vocabularies).dictionary_encode()
    merged_codes = encoded.indices.to_numpy()
    starts = lengths_to_offsets([len(vocabulary) for vocabulary in vocabularies])
    return _QueryBlock(
        np.concatenate(numbers),
        lengths_to_offsets(
            np.concatenate([np.diff(block_offsets) for block_offsets in offsets])
        ),
        np.concatenate(
            [
                merged_codes[start:][block_codes]
                for start, block_codes in zip(starts, codes)
            ]
        ),
        encoded.dictionary,
        np.concatenate(weights)[np.unique(merged_codes, return_index=True)[1]],
    )


def _merged(hits: DataFrame, k: int, n_shards: int) -> DataFrame:
    """Merge each query's hit lists with a tree aggregation, bounding the number of lists collected per row."""
    top_k = F.expr(f"slice(sort_array(flatten(collect_list(hits))), 1, {k}) AS hits")
    hits = hits.withColumn("branch", F.xxhash64(F.spark_partition_id()))
    while n_shards > 1:
        n_shards = math.ceil(n_shards / _MERGE_FAN_IN)
        hits = hits.groupBy(
            "query", F.pmod("branch", F.lit(n_shards)).alias("branch")
        ).agg(top_k)
    return hits.drop("branch")


def _search_shards(
    batches: Iterator[pa.RecordBatch],
    terms: Broadcast,
    k: int,
    bm25: Bm25,
    mean_length: float,
    schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top hits across a task's shards. Pruning thresholds carry over from shard to shard."""
    queries, offsets, codes, vocabulary, weights = terms.value
    scores = np.zeros((len(queries), k))
    doc_ids = np.zeros((len(queries), k), np.int64)
    top_hits = list(map(TopHits, scores, doc_ids))
    for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        list_ids = (
            pc.index_in(vocabulary, row["terms"].flatten()).fill_null(-1).to_numpy()
        )
        pa.default_memory_pool().release_unused()
        shard = Shard(row, bm25, mean_length)
        for start in range(0, len(top_hits), _QUERY_BATCH_SIZE):
            batch_offsets = offsets[start : start + _QUERY_BATCH_SIZE + 1]
            batch_codes = codes[batch_offsets[0] : batch_offsets[-1]]
            matched = np.flatnonzero(list_ids[batch_codes] >= 0)
            batch_codes = batch_codes[matched]
            batch_offsets = np.searchsorted(matched, batch_offsets - batch_offsets[0])
            shard.search(
                list_ids[batch_codes],
                weights[batch_codes],
                batch_offsets,
                top_hits[start : start + _QUERY_BATCH_SIZE],
            )
        del shard
    is_hit = scores > 0
    hits = pa.StructArray.from_arrays(
        [-scores[is_hit], doc_ids[is_hit]], ["cost", "doc_id"]
    )
    results = record_batch(
        [queries, list_array(lengths_to_offsets(is_hit.sum(axis=1)), hits)], schema
    )
    yield results.filter(is_hit[:, 0])


@dataclass
class TopHits:
    """A query's current top-k hits, best first. Empty slots have a score of 0."""

    scores: np.ndarray
    doc_ids: np.ndarray

    @property
    def threshold(self) -> float:
        """The minimum score to enter the top k. The bound is inclusive, since a smaller id wins a tie."""
        return max(self.scores[-1], 1)

    def offer(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        qualifies = scores >= self.threshold
        scores = np.concatenate([self.scores, scores[qualifies]])
        doc_ids = np.concatenate([self.doc_ids, doc_ids[qualifies]])
        top_indices = np.lexsort([doc_ids, -scores])[: len(self.scores)]
        self.scores[:], self.doc_ids[:] = scores[top_indices], doc_ids[top_indices]


class Shard:
    """One shard's posting lists, with each posting's impact (BM25 term frequency factor) and the maximum impacts."""

    def __init__(self, row: pa.RecordBatch, bm25: Bm25, mean_length: float):
        doc_ids, lengths, self._sizes = (
            flatten_lists(row[name])[0] for name in ("doc_ids", "lengths", "list_sizes")
        )
        docs, counts = (
            np.frombuffer(row[name][0].as_buffer(), "<i4")
            for name in ("docs", "counts")
        )
        self._starts = lengths_to_offsets(self._sizes)[:-1]
        saturation = bm25.k1 * (1 - bm25.b + bm25.b * lengths / mean_length)
        self._impacts = counts * (bm25.k1 + 1) / (counts + saturation[docs])
        self._list_maxima = np.maximum.reduceat(self._impacts, self._starts)

        # Renumber documents so that each block is one column of a (_BLOCK_DOCS, n_blocks) array.
        n_blocks = math.ceil(len(lengths) / _BLOCK_DOCS)
        positions = (
            np.arange(_BLOCK_DOCS * n_blocks)
            .reshape(_BLOCK_DOCS, -1)
            .T.ravel()[: len(lengths)]
        )
        self._docs = positions.astype(np.min_scalar_type(_BLOCK_DOCS * n_blocks))[docs]
        self._doc_ids = np.zeros(_BLOCK_DOCS * n_blocks, np.int64)
        self._doc_ids[positions] = doc_ids

        # Short lists are weighted lazily and cached as bytes, so a query only has to concatenate them.
        # Each posting is packed into one integer: document in the high bits, score contribution in the low bits.
        self._score_bits = 63 - len(self._doc_ids).bit_length()
        self._weighed, self._is_weighed = np.empty(len(self._sizes), object), np.zeros(
            len(self._sizes), bool
        )

        # Long lists are stored in a dense matrix indexed by document, for constant-time lookups.
        long_lists = np.flatnonzero(
            self._sizes.astype(np.int64) * _LONG_LIST_SHARE > len(lengths)
        )
        self._long_columns = np.full(len(self._sizes), -1, np.int32)
        self._long_columns[long_lists] = np.arange(len(long_lists))
        self._long_impacts = np.zeros((len(self._doc_ids), len(long_lists)))
        postings = concat_ranges(self._starts[long_lists], self._sizes[long_lists])
        columns = np.repeat(np.arange(len(long_lists)), self._sizes[long_lists])
        self._long_impacts[self._docs[postings], columns] = self._impacts[postings]
        self._rough_impacts = self._long_impacts.astype(np.float32)
        self._block_maxima = self._rough_impacts.reshape(
            _BLOCK_DOCS, n_blocks, len(long_lists)
        ).max(axis=0)

    def search(
        self,
        list_ids: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
        top_hits: Sequence[TopHits],
    ) -> int:
        """Update each query's ``top_hits`` from this shard and return the number of fully scored documents.

        ``offsets`` delimit each query's posting ``list_ids`` and term ``weights``. A term must have the same
        weight in all queries. A query whose list maxima sum to less than its threshold has no WAND *pivot*,
        and therefore no hits in this shard.
        """
        n_scored = 0
        batch_size = max(_UPPER_BOUND_BATCH_SIZE // max(self._block_maxima.shape), 1)
        for start in range(0, len(top_hits), batch_size):
            batch_offsets = offsets[start : start + batch_size + 1]
            span = slice(batch_offsets[0], batch_offsets[-1])
            n_scored += self._search_some(
                list_ids[span],
                weights[span],
                batch_offsets - batch_offsets[0],
                top_hits[start : start + batch_size],
            )
        return n_scored

    def _search_some(
        self,
        list_ids: np.ndarray,
        weights: np.ndarray,
        offsets: np.ndarray,
        top_hits: Sequence[TopHits],
    ) -> int:
        queries = np.repeat(np.arange(len(top_hits)), np.diff(offsets))
        columns = self._long_columns[list_ids]
        max_scores = np.bincount(
            queries, np.ceil(weights * self._list_maxima[list_ids]), len(top_hits)
        )
        short_idx = np.flatnonzero(columns < 0)
        long_idx = np.flatnonzero(columns >= 0)
        postings = self._postings(list_ids[short_idx], weights[short_idx])
        short_offsets = short_idx.searchsorted(offsets).tolist()
        long_weights = np.zeros((len(top_hits), self._block_maxima.shape[1]))
        long_weights[queries[long_idx], columns[long_idx]] = weights[long_idx]
        n_long = np.bincount(queries[long_idx], minlength=len(top_hits))[:, None]
        # Pad the bounds for float32 rounding error, and below for each term score being rounded up to a whole unit.
        approx_weights = (
            long_weights * (1 + (n_long + 3) * float(np.finfo(np.float32).eps))
        ).astype(np.float32)
        block_bounds = approx_weights @ self._block_maxima.T
        block_bounds += (block_bounds > 0) * n_long.astype(np.float32)
        n_scored = 0
        for i, hits in enumerate(top_hits):
            if max_scores[i] >= hits.threshold:
                partial_scores = self._walk(
                    postings[short_offsets[i] : short_offsets[i + 1]]
                )
                n_scored += self._score_candidates(
                    partial_scores,
                    block_bounds[i],
                    long_weights[i],
                    approx_weights[i],
                    hits,
                )
        return n_scored

    def _score_candidates(
        self,
        partial_scores: np.ndarray,
        block_bounds: np.ndarray,
        weights: np.ndarray,
        approx_weights: np.ndarray,
        hits: TopHits,
    ) -> int:
        """Score one query's candidates, using block maxima as upper bounds to avoid scanning long posting lists.

        Candidates are scored in descending order of upper bound, and the rest are pruned as the threshold rises. Each
        is first scored in float32 with ``approx_weights``, then rescored exactly only if it can still enter the top k.
        """
        upper_bounds = (
            partial_scores.reshape(_BLOCK_DOCS, -1) + block_bounds.astype(np.int64)
        ).ravel()
        candidates = (upper_bounds >= int(hits.threshold)).nonzero()[0]
        n_scored, batch_size = 0, 4 * len(hits.scores)
        while len(candidates):
            batch = candidates
            if len(candidates) > 3 * batch_size:
                candidate_bounds = upper_bounds[candidates]
                batch = candidates[
                    candidate_bounds
                    >= np.partition(candidate_bounds, -batch_size)[-batch_size]
                ]
            approx_scores = (
                partial_scores[batch]
                + self._rough_impacts.take(batch, axis=0) @ approx_weights
            )
            to_rescore = batch[approx_scores >= hits.threshold - len(weights)]
            if len(to_rescore):
                term_scores = np.ceil(
                    self._long_impacts.take(to_rescore, axis=0) * weights
                )
                hits.offer(
                    partial_scores[to_rescore] + term_scores.sum(axis=1),
                    self._doc_ids[to_rescore],
                )
            n_scored = n_scored + len(batch)
            batch_size = 4 * batch_size
            if batch is candidates:
                break
            upper_bounds[batch] = 0
            candidates = candidates[upper_bounds[candidates] >= hits.threshold]
        return n_scored

    def _postings(self, list_ids: np.ndarray, weights: np.ndarray) -> list[bytes]:
        """Return the packed (document, score contribution) postings of each list, caching them on first use."""
        is_uncached = ~self._is_weighed[list_ids]
        uncached_ids, first_idx = np.unique(list_ids[is_uncached], return_index=True)
        sizes = self._sizes[uncached_ids]
        positions = concat_ranges(self._starts[uncached_ids], sizes)
        term_scores = np.ceil(
            self._impacts[positions] * weights[is_uncached][first_idx].repeat(sizes)
        )
        if term_scores.max(initial=0) >= 2**self._score_bits:
            raise OverflowError(
                "A term scores too high for a shard of so many documents; build smaller shards"
            )
        postings = np.left_shift(
            self._docs[positions], self._score_bits, dtype=np.int64
        )
        postings |= term_scores.astype(np.int64)
        packed = binary_array(
            lengths_to_offsets(sizes) * postings.itemsize, postings.data
        )
        self._weighed[uncached_ids], self._is_weighed[uncached_ids] = (
            packed.to_numpy(zero_copy_only=False),
            True,
        )
        return self._weighed[list_ids].tolist()

    def _walk(self, posting_lists: Sequence[bytes]) -> np.ndarray:
        """Sum the score contributions of the packed posting lists for each document."""
        postings = np.frombuffer(bytearray().join(posting_lists), np.int64)
        scores = np.zeros(len(self._doc_ids), np.int64)
        docs = postings >> self._score_bits
        postings &= 2**self._score_bits - 1
        np.add.at(scores, docs, postings)
        return scores
