"""Near-duplicate detection by Jaccard similarity of word shingles, using bottom-k MinHash (Broder, 1997).

A document's sketch is the k smallest values of one hash function over its shingles. Candidate pairs come from
an inverted index of those values, are filtered by the estimate from their union sketch, and are verified
against their full shingle sets. Posting lists are never truncated. Instead, the cost is limited as follows:

- Documents with identical shingle sets are deduplicated first.
- Similar sketches share many values, so a document is indexed only under its rarest ones (prefix filtering).
  This keeps boilerplate out of the index. A pair is compared only in the first posting list it shares.
- Posting lists are processed in *tiles* of bounded size, which return a spanning forest rather than pairs.
- A long posting list is first linked within blocks and to its most representative member, which clusters a group
  of near-duplicates in linear time. Only members outside its largest component are then compared with all others.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from partsflow.llm.arrays import (
    combine_hashes,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from partsflow.llm.batches import (
    flatten_bytes,
    flatten_lists,
    list_array,
    map_bounded_batches,
    map_groups,
    columns_to_numpy,
    split_batches,
)
from partsflow.llm.components import resolve_components
from partsflow.llm.documents import DOCUMENT_KEY, select_keyed_texts
from partsflow.llm.words import NON_SPACE_LOWER, split_words
from partsflow.operators.joins import null_safe_join
from partsflow.sources.scratch import Scratch

_NO_VALUE = np.iinfo(np.int64).max
_PAIRS_AT_ONCE = 4096
_SKETCHES = "doc_id long, doc long, variant long, n_bytes long, n_shingles long, needed int, digest binary, sketch array<long>"


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity criteria and resource limits for near-duplicate detection.

    ``miss_chance`` bounds the false negative probability: the chance that the sketch estimate filters out
    a pair exactly at the threshold. A posting list block has about ``block_docs`` documents, or fewer if
    their text exceeds ``block_bytes``. Block size does not affect the result.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    sketch_size: int = 64
    miss_chance: float = 1e-7
    block_docs: int = 256
    block_bytes: int = 8 * 2**20

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.block_docs, self.block_bytes) < 1
        ):
            raise ValueError(
                "The threshold must lie above 0 and be at most 1, and all sizes must be positive"
            )
        if self.least_shared < 1:
            raise ValueError(
                "The sketch is too small to find pairs at this threshold with this chance of a miss"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so that a pair exactly at the threshold matches."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()

    @property
    def least_shared(self) -> int:
        """The minimum number of shared values in a full union sketch, derived from the binomial tail."""
        k, p = self.sketch_size, self.threshold
        cdf = accumulate(
            math.comb(k, shared) * p**shared * (1 - p) ** (k - shared)
            for shared in range(k + 1)
        )
        return min(
            sum(probability <= self.miss_chance for probability in cdf),
            math.floor(p * k),
        )

    def needed(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum sketch overlap that qualifies a pair for verification, for each set or union size."""
        numerator, denominator = self.ratio
        return np.minimum(self.least_shared, -(-sizes * numerator // denominator))

    def blocks(self, n_docs: str, n_bytes: str) -> Column:
        return F.expr(
            f"least({n_docs}, ceil(greatest({n_docs} / {self.block_docs}, {n_bytes} / {self.block_bytes})))"
        )


def cluster_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Cluster documents whose shingle sets have a Jaccard similarity of at least the threshold.

    The full ``text`` is split into words on ASCII whitespace, with A-Z lower-cased. A text shorter than
    the shingle size becomes a single shingle. For each row, returns ``doc_id``, ``n_shingles``,
    ``component_id`` (the minimum id in its connected component) and ``kept`` (whether that id is
    its own).

    A null or blank text has no shingles and matches nothing. Rows with the same id belong to one cluster,
    which includes the matches of all their texts. A row with a null id matches nothing, has a null
    component and is kept.
    """
    texts = select_keyed_texts(docs)
    with Scratch(docs.sparkSession) as scratch:
        shingle_counts, duplicate_edges, candidates = _prefilter_documents(
            texts, settings, scratch
        )
        candidate_texts = (
            texts.drop("doc_id")
            .dropDuplicates(DOCUMENT_KEY)
            .join(candidates.select(DOCUMENT_KEY), DOCUMENT_KEY)
        )
        components = _cluster_candidates(
            _build_postings(candidates),
            duplicate_edges,
            scratch.store(candidate_texts),
            settings,
            scratch,
        )
        members = shingle_counts.join(
            components.toDF("doc_id", "lowest"), "doc_id", "left"
        )
        clusters = scratch.keep(
            members.selectExpr(
                "doc_id", "n_shingles", "coalesce(lowest, doc_id) AS component_id"
            )
        )
    return clusters.withColumn("kept", F.expr("doc_id <=> component_id"))


def drop_near_duplicates(
    docs: DataFrame, settings: MinHashSettings = MinHashSettings()
) -> DataFrame:
    """Keep one row per cluster, with all columns. If several rows have the cluster's id, keep the greatest by text."""
    kept_ids = cluster_near_duplicates(docs, settings).filter("kept").select("doc_id")
    rows = docs.select(F.col("doc_id").cast("long"), F.struct("*").alias("row"))
    deduplicated = (
        rows.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(F.expr("max_by(row, struct(row.text)) AS row"))
    )
    return (
        deduplicated.join(kept_ids, "doc_id", "left_semi")
        .union(rows.filter("doc_id IS NULL"))
        .select("row.*")
    )


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of the distinct shingles of each text."""
    words = split_words(*flatten_bytes(texts), NON_SPACE_LOWER)
    encoded = words.values.dictionary_encode()
    vocab = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))[
        encoded.indices.to_numpy()
    ]
    # Zero-pad each text so that shingles never cross into the next one and a short text still forms one shingle.
    hashes = np.insert(hashes, np.repeat(words.offsets[1:], shingle_words), 0)
    shingles = hashes
    for shift in range(1, shingle_words):
        shingles = combine_hashes(shingles[:-1], hashes[shift:])
    n_words = np.diff(words.offsets)
    starts = words.offsets[:-1] + shingle_words * np.arange(len(texts))
    ends = starts + np.maximum(n_words - shingle_words + 1, n_words > 0)
    sorted_shingles = (
        np.sort(shingles[start:end].view(np.int64)) for start, end in zip(starts, ends)
    )
    return [values[run_start_mask(values)] for values in sorted_shingles]


def _compute_sketches(rows: pa.RecordBatch, settings: MinHashSettings) -> list:
    sets = shingle_sets(rows["text"], settings.shingle_words)
    sizes = np.array([len(values) for values in sets])
    sketch_values = np.concatenate([values[: settings.sketch_size] for values in sets])
    return [
        *rows.select(["doc_id", *DOCUMENT_KEY]).columns,
        np.diff(flatten_bytes(rows["text"])[1]),
        sizes,
        settings.needed(sizes),
        [xxhash.xxh3_128_digest(values) for values in sets],
        list_array(
            lengths_to_offsets(np.minimum(sizes, settings.sketch_size)), sketch_values
        ),
    ]


def _prefilter_documents(
    texts: DataFrame, settings: MinHashSettings, scratch: Scratch
) -> list[DataFrame]:
    """Return per-row shingle counts, edges between identical sets, and the result of :func:`_find_candidate_documents`.

    Sketches for the full corpus are only needed here, and are deleted before any candidate text is fetched.
    """
    with Scratch(texts.sparkSession) as sketch_scratch:
        sketches = sketch_scratch.store(
            map_bounded_batches(
                texts, partial(_compute_sketches, settings=settings), _SKETCHES
            )
        )
        valid_sketches = sketches.filter("doc_id IS NOT NULL AND n_shingles > 0")
        first_doc = F.expr(
            "min(struct(doc, variant, n_bytes, needed, sketch)) AS first"
        )
        distinct_docs = sketch_scratch.store(
            valid_sketches.groupBy("digest").agg(first_doc).select("digest", "first.*")
        )
        exact_matches = valid_sketches.join(
            distinct_docs.selectExpr("digest", "doc AS lowest"), "digest"
        )
        duplicate_edges = exact_matches.selectExpr("doc AS node", "lowest").filter(
            "node > lowest"
        )
        outputs = (
            sketches.select("doc_id", "n_shingles"),
            duplicate_edges,
            _find_candidate_documents(distinct_docs, sketch_scratch),
        )
        return [scratch.store(df) for df in outputs]


def _find_candidate_documents(distinct_docs: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the documents that may have a near-duplicate, with their ``sketch`` and their posting ``lists``.

    Uses prefix filtering, with values ordered by document frequency: two sketches with ``needed`` values in
    common share one that is not among the last ``needed - 1`` of either. Values that occur in the same
    documents share a posting list, identified by a hash of those documents' keys. ``typicality`` is the
    sum of the document frequencies of a sketch's shared values.
    """
    sketch_values = distinct_docs.select(
        *DOCUMENT_KEY, F.explode("sketch").alias("value")
    )
    list_id = F.bit_xor(F.xxhash64(*DOCUMENT_KEY))
    posting_lists = sketch_values.groupBy("value").agg(
        F.expr("count(*) AS holders"), list_id.alias("list")
    )
    shared = sketch_values.join(
        scratch.store(posting_lists.filter("holders > 1")), "value"
    ).groupBy(*DOCUMENT_KEY)
    lists_by_frequency = F.expr(
        "sort_array(collect_list(struct(holders, list))).list AS shared"
    )
    shared = shared.agg(lists_by_frequency, F.expr("sum(holders) AS typicality"))
    candidates = distinct_docs.join(shared, DOCUMENT_KEY).filter(
        "size(shared) >= needed"
    )
    posting_lists = (
        "array_distinct(slice(shared, 1, size(shared) - needed + 1)) AS lists"
    )
    return candidates.selectExpr(
        *DOCUMENT_KEY, "n_bytes", "typicality", "sketch", posting_lists
    )


def _build_postings(candidates: DataFrame) -> DataFrame:
    """Return one row per document and posting ``list``, with the document's preceding lists in ``earlier``."""
    return candidates.select(
        "*", F.posexplode("lists").alias("place", "list")
    ).selectExpr(
        "list",
        *DOCUMENT_KEY,
        "n_bytes",
        "typicality",
        "sketch",
        "slice(lists, 1, place) AS earlier",
    )


def _cluster_candidates(
    postings: DataFrame,
    copies: DataFrame,
    texts: DataFrame,
    settings: MinHashSettings,
    scratch: Scratch,
) -> DataFrame:
    """Map each linked ``node`` to the ``lowest`` id in its component. ``copies`` holds the known duplicate edges."""
    list_stats = postings.groupBy("list").agg(
        F.expr("count(*) AS docs"),
        settings.blocks("count(*)", "sum(n_bytes)").alias("blocks"),
        F.expr("max(struct(typicality, variant)).variant AS centre"),
    )
    list_stats = scratch.store(list_stats.filter("docs > 1").drop("docs"))
    edges = _verify_candidates(
        _split_into_tiles(postings.join(list_stats, "list")), texts, settings, scratch
    )
    components = resolve_components(copies.union(edges), scratch)
    long_lists = list_stats.filter("blocks > 1")
    if long_lists.isEmpty():
        return components
    members = postings.join(components.toDF("doc", "component"), "doc", "left").join(
        long_lists, "list", "left_semi"
    )
    members = scratch.store(
        members.withColumn("component", F.coalesce("component", "doc"))
    )
    new_edges = scratch.store(
        _verify_candidates(_stray_tiles(members, settings), texts, settings, scratch)
    )
    return (
        components
        if new_edges.isEmpty()
        else resolve_components(components.union(new_edges), scratch)
    )


def _split_into_tiles(members: DataFrame) -> DataFrame:
    """Split each posting list into one tile per block. A short list fits in a single tile.

    The list's ``centre`` is replicated to every block. This connects the blocks and links edited
    copies that are similar to their original but not to each other.
    """
    block_ids_sql = "IF(variant = centre, sequence(0, blocks - 1), array(pmod(xxhash64(list, variant), blocks)))"
    bucketed = members.withColumn("block", F.explode(F.expr(block_ids_sql)))
    return bucketed.selectExpr(
        "*", "xxhash64(list, block) AS tile", "doc AS component", "doc AS side"
    )


def _stray_tiles(members: DataFrame, settings: MinHashSettings) -> DataFrame:
    """Build tiles that pair each member outside its list's largest component with every other member once."""
    component_stats = members.groupBy("list", "component").agg(
        F.expr("count(*) AS docs"), F.expr("sum(n_bytes) AS n_bytes")
    )
    block_layout = (
        component_stats.groupBy("list")
        .agg(
            F.expr("max(struct(docs, n_bytes, component)) AS main"),
            F.expr("sum(docs) AS docs"),
            F.expr("sum(n_bytes) AS n_bytes"),
        )
        .filter("docs > main.docs")
        .select(
            "list",
            F.col("main.component").alias("main"),
            settings.blocks("main.docs", "main.n_bytes").alias("main_blocks"),
            settings.blocks("(docs - main.docs)", "(n_bytes - main.n_bytes)").alias(
                "stray_blocks"
            ),
        )
    )
    # Blocks outside the main component are numbered first and paired with all blocks. Main blocks pair only with those.
    bucketed = null_safe_join(members, block_layout, ["list"]).selectExpr(
        "*",
        "IF(component = main, stray_blocks + pmod(variant, main_blocks), pmod(variant, stray_blocks)) AS block",
        "explode(sequence(0, stray_blocks + IF(component = main, 0, main_blocks) - 1)) AS other",
    )
    tile_sql = "xxhash64(list, least(block, other), greatest(block, other)) AS tile"
    return bucketed.selectExpr("*", tile_sql, "IF(block = other, doc, block) AS side")


def _verify_candidates(
    tiles: DataFrame, texts: DataFrame, settings: MinHashSettings, scratch: Scratch
) -> DataFrame:
    """Return verified edges between members of a tile that differ in both ``component`` and ``side``.

    Text is fetched once per tile, and only for members of a pair that passes the sketch filter.
    """
    tile_sketches = tiles.select(
        "tile", *DOCUMENT_KEY, "component", "side", "typicality", "sketch", "earlier"
    )
    candidates = map_groups(
        tile_sketches,
        ["tile"],
        partial(
            _estimate_tile,
            settings=settings,
            needed=settings.needed(np.arange(settings.sketch_size + 1)),
        ),
        "tile long, doc long, variant long, seat int, partners array<int>",
    )
    candidate_texts = scratch.store(candidates).join(texts, DOCUMENT_KEY)
    return map_groups(
        candidate_texts,
        ["tile"],
        partial(_verify_tile, settings=settings),
        "node long, lowest long",
    )


def estimate_overlap(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each pair of padded sketches, return the number of shared values in their union sketch and its size."""
    merged = np.sort(np.hstack([left, right]), axis=1)
    is_value = merged != _NO_VALUE
    is_shared = np.zeros_like(is_value)
    is_shared[:, 1:] = is_value[:, 1:] & (merged[:, 1:] == merged[:, :-1])
    rank = np.cumsum(is_value & ~is_shared, axis=1, dtype=np.int32)
    sketch_size = left.shape[1]
    return (is_shared & (rank <= sketch_size)).sum(axis=1), np.minimum(
        rank[:, -1], sketch_size
    )


def _estimate_tile(
    tile: pa.RecordBatch, settings: MinHashSettings, needed: np.ndarray
) -> list:
    # Verify the most representative members first, since their edges eliminate the most comparisons.
    tile = tile.sort_by([("typicality", "descending"), ("doc", "ascending")])
    component, side = columns_to_numpy(tile, "component", "side")
    earlier_lists, offsets = flatten_lists(tile["earlier"])
    list_ids, list_indices = np.unique(earlier_lists, return_inverse=True)
    membership = np.zeros((len(tile), len(list_ids)), np.float32)
    membership[np.repeat(np.arange(len(tile)), np.diff(offsets)), list_indices] = 1
    should_compare = (
        (component[:, None] != component)
        & (side[:, None] != side)
        & (membership @ membership.T == 0)
    )
    src, dst = np.nonzero(np.triu(should_compare))

    values, offsets = flatten_lists(tile["sketch"])
    sketches = np.full((len(tile), settings.sketch_size), _NO_VALUE)
    sketches.flat[
        concat_ranges(settings.sketch_size * np.arange(len(tile)), np.diff(offsets))
    ] = values
    is_candidate = np.zeros(len(src), bool)
    for batch in (
        slice(start, start + _PAIRS_AT_ONCE)
        for start in range(0, len(src), _PAIRS_AT_ONCE)
    ):
        n_shared, union_size = estimate_overlap(
            sketches[src[batch]], sketches[dst[batch]]
        )
        is_candidate[batch] = n_shared >= needed[union_size]
    src, dst = src[is_candidate], dst[is_candidate]

    row_indices = np.union1d(src, dst)
    neighbours = list_array(
        np.append(np.searchsorted(src, row_indices), len(src)),
        np.searchsorted(row_indices, dst),
    )
    return [
        *tile.select(["tile", *DOCUMENT_KEY]).take(row_indices).columns,
        np.arange(len(row_indices)),
        neighbours,
    ]


def _verify_tile(tile: pa.RecordBatch, settings: MinHashSettings) -> list:
    tile = tile.sort_by("seat")
    sets = [
        shingles
        for batch in split_batches([tile], "text")
        for shingles in shingle_sets(batch["text"], settings.shingle_words)
    ]
    (doc_ids,), (neighbours, offsets) = columns_to_numpy(tile, "doc"), flatten_lists(
        tile["partners"]
    )
    numerator, denominator = settings.ratio
    roots = doc_ids.copy()
    for row_index, (start, end) in enumerate(pairwise(offsets)):
        shingles = sets[row_index]
        for neighbour in neighbours[start:end][
            roots[neighbours[start:end]] != roots[row_index]
        ]:
            min_root, max_root = sorted((roots[row_index], roots[neighbour]))
            if min_root == max_root:
                continue
            n_shared = np.count_nonzero(
                shingles.take(shingles.searchsorted(sets[neighbour]), mode="clip")
                == sets[neighbour]
            )
            if denominator * n_shared >= numerator * (
                len(shingles) + len(sets[neighbour]) - n_shared
            ):
                roots[roots == max_root] = min_root
    return [doc_ids[roots != doc_ids], roots[roots != doc_ids]]
