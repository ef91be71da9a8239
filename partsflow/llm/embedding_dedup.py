"""Exact near-duplicate detection for embeddings, using int8 dot products with proven error bounds.

A unit vector is stored as ``x = s * q + e``: a scale, int8 codes and a quantisation error of known norm. By
Cauchy-Schwarz, the scaled dot product of two code vectors differs from the cosine similarity by at most
``|e1| + |e2| + |e1| * |e2|``. Only pairs whose upper bound reaches the threshold are recomputed in
double precision, so there are no false negatives or false positives.

The vectors of a label are hash-partitioned into blocks, and each pair of blocks forms a tile for one task.
A block is quantised once and shuffled to its tiles as int8 codes, an eighth of its original size. A tile then
fetches full-precision vectors only for its candidates, and returns a link count and a component for each
instead of the pairs. The number of dot products is quadratic in a label's distinct vectors, so use labels
(cluster ids, for example) as a blocking key to limit the cost on a large corpus.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsflow.llm.batches import list_array, map_groups, columns_to_numpy
from partsflow.llm.components import resolve_components, label_local_components
from partsflow.operators.joins import null_safe_join
from partsflow.sources.scratch import Scratch

_INT8_MAX = 127
# Allows for rounding error, since the bounds are applied in single precision.
_ROUNDING_TOLERANCE = 1e-5
_RECOMPUTE_BATCH_VALUES = 2**20

_VALID_VECTOR_FILTER = "label IS NOT NULL AND forall(vector, value -> abs(value) < double('inf')) AND exists(vector, value -> value <> 0)"

# A ``family`` groups the vectors with the same label and dimension, and is identified by their minimum id.
_TILE_KEY = ["family", "low", "high"]
_QUANTISED_BLOCK_SCHEMA = (
    "family long, blocks long, block long, "
    "nodes array<long>, codes array<tinyint>, scales array<float>, errors array<float>"
)


class QuantisedVectors(NamedTuple):
    """The int8 codes, scales and quantisation error norms of a batch of unit vectors."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray


def cluster_embeddings(
    embeddings: DataFrame, threshold: float = 0.93, block_rows: int = 2048
) -> DataFrame:
    """Cluster rows with the same ``label`` whose ``embedding`` cosine similarity is at least ``threshold``.

    For each ``vec_id``, returns ``n_links`` (the number of other vectors it matches), ``component_id``
    (the minimum id in its connected component) and ``kept`` (whether that id is its own).

    Rows with a null label never match, nor do vectors that are null, empty or zero or contain a null or
    non-finite value. Vectors of different dimensions are not compared. Identical vectors are compared
    once, but every occurrence is counted. Duplicate ids are reduced to the greatest row by label and vector.
    A row with a null id matches nothing, has a null component and is kept.
    """
    if not 0 < threshold <= 1 or block_rows < 1:
        raise ValueError(
            "The threshold must lie above 0 and be at most 1, and a block needs at least one row"
        )
    rows = embeddings.selectExpr(
        "CAST(vec_id AS long)", "label", "CAST(embedding AS array<double>) AS vector"
    )
    with Scratch(embeddings.sparkSession) as scratch:
        deduplicated = (
            rows.dropna(subset="vec_id")
            .groupBy("vec_id")
            .agg(F.expr("max(struct(label, vector)) AS row"))
        )
        vectors = scratch.store(deduplicated.select("vec_id", "row.*"))
        by_vector = vectors.filter(_VALID_VECTOR_FILTER).groupBy("label", "vector")
        distinct_vectors = scratch.store(
            by_vector.agg(F.expr("min(vec_id) AS node"), F.expr("count(*) AS copies"))
        )
        candidates = scratch.store(
            _find_candidates(
                _build_quantised_blocks(distinct_vectors, block_rows), threshold
            )
        )
        candidate_vectors = candidates.join(distinct_vectors.drop("label"), "node")
        link_tile = partial(_link_tile, threshold=threshold)
        matches = scratch.store(
            map_groups(
                candidate_vectors,
                _TILE_KEY,
                link_tile,
                "node long, n_links long, lowest long",
            )
        )
        components = resolve_components(
            matches.filter("node <> lowest").select("node", "lowest"), scratch
        )
        link_counts = matches.groupBy("node").agg(F.expr("sum(n_links) AS n_links"))
        nodes = distinct_vectors.join(link_counts, "node", "left").join(
            components, "node", "left"
        )
        clusters = null_safe_join(
            vectors, nodes, ["label", "vector"], "left"
        ).selectExpr(
            "vec_id",
            "coalesce(copies - 1, 0) + coalesce(n_links, 0) AS n_links",
            "coalesce(lowest, node, vec_id) AS component_id",
        )
        clusters = scratch.keep(
            clusters.union(
                rows.filter("vec_id IS NULL").selectExpr("vec_id", "0L", "vec_id")
            )
        )
    return clusters.withColumn("kept", F.expr("vec_id <=> component_id"))


def _build_quantised_blocks(distinct_vectors: DataFrame, block_rows: int) -> DataFrame:
    """Return one row per block of about ``block_rows`` quantised vectors, with its family's number of ``blocks``."""
    family_key = ["label", "dimensions"]
    vectors = distinct_vectors.withColumn("dimensions", F.size("vector"))
    families = vectors.groupBy(*family_key).agg(
        F.expr("min(node) AS family"), F.expr("count(*) AS members")
    )
    families = families.filter("members > 1").withColumn(
        "blocks", F.ceil(F.col("members") / block_rows)
    )
    bucketed = null_safe_join(vectors, families, family_key).selectExpr(
        "family", "blocks", "pmod(xxhash64(node), blocks) AS block", "node", "vector"
    )
    return map_groups(
        bucketed, ["family", "block"], _quantise_block, _QUANTISED_BLOCK_SCHEMA
    )


def _find_candidates(quantised_blocks: DataFrame, threshold: float) -> DataFrame:
    """Return, per tile, the ``node`` and ``block`` of each vector with a cosine upper bound reaching the threshold."""
    tiles = quantised_blocks.withColumn(
        "other", F.expr("explode(sequence(0, blocks - 1))")
    )
    tiles = tiles.selectExpr(
        "* EXCEPT (other)",
        "least(block, other) AS low",
        "greatest(block, other) AS high",
    )
    prefilter_tile = partial(_find_tile_candidates, threshold=threshold)
    return map_groups(
        tiles,
        _TILE_KEY,
        prefilter_tile,
        "family long, low long, high long, block long, node long",
    )


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    # Rescale first so that squaring very large or very small values does not overflow or underflow.
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def quantise(unit_vectors: np.ndarray) -> QuantisedVectors:
    scales = np.abs(unit_vectors).max(axis=1) / _INT8_MAX
    codes = np.rint(unit_vectors / scales[:, None]).astype(np.int8)
    errors = np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1)
    return QuantisedVectors(codes, scales.astype(np.float32), errors.astype(np.float32))


def cosine_upper_bounds(left: QuantisedVectors, right: QuantisedVectors) -> np.ndarray:
    """Return an upper bound on the cosine similarity of every pair of vectors."""
    # BLAS has no integer matrix multiply, but floating point is exact as long as every sum fits in the mantissa.
    exact_dtype = (
        np.float32 if left.codes.shape[1] * _INT8_MAX**2 <= 2**24 else np.float64
    )
    upper_bounds = left.codes.astype(exact_dtype) @ right.codes.astype(exact_dtype).T
    upper_bounds *= left.scales[:, None]
    upper_bounds *= right.scales
    upper_bounds += np.outer(1 + left.errors, 1 + right.errors)
    upper_bounds += _ROUNDING_TOLERANCE - 1
    return upper_bounds


def _extract_unit_vectors(batch: pa.RecordBatch) -> np.ndarray:
    return normalize_vectors(
        batch["vector"].flatten().to_numpy().reshape(len(batch), -1)
    )


def _quantise_block(block: pa.RecordBatch) -> list:
    arrays = [
        values.ravel()
        for values in (
            *columns_to_numpy(block, "node"),
            *quantise(_extract_unit_vectors(block)),
        )
    ]
    packed_columns = [
        list_array(np.array([0, len(values)]), values) for values in arrays
    ]
    return [*block.select(["family", "blocks", "block"])[:1].columns, *packed_columns]


def _unpack_block(block: pa.RecordBatch) -> tuple[np.ndarray, QuantisedVectors]:
    nodes, codes, scales, errors = (
        block[name].flatten().to_numpy()
        for name in ("nodes", *QuantisedVectors._fields)
    )
    return nodes, QuantisedVectors(codes.reshape(len(nodes), -1), scales, errors)


def _find_tile_candidates(tile: pa.RecordBatch, threshold: float) -> list:
    (left_nodes, left), (right_nodes, right) = _unpack_block(tile[:1]), _unpack_block(
        tile[-1:]
    )
    is_candidate = cosine_upper_bounds(left, right) >= threshold
    if len(tile) == 2:
        nodes = [
            left_nodes[is_candidate.any(axis=1)],
            right_nodes[is_candidate.any(axis=0)],
        ]
    else:
        # A single block is compared with itself only on a diagonal tile. Otherwise, the tile's other block is empty.
        np.fill_diagonal(is_candidate, False)
        nodes = [
            left_nodes[is_candidate.any(axis=1) & tile["low"].equals(tile["high"])]
        ]
    block_indices = np.repeat(np.arange(len(tile)), list(map(len, nodes)))
    return [
        *tile.select([*_TILE_KEY, "block"]).take(block_indices).columns,
        np.concatenate(nodes),
    ]


def _link_tile(tile: pa.RecordBatch, threshold: float) -> list:
    """Verify and link a tile's candidates. Pairs are recomputed because storing them could take quadratic space."""
    tile = tile.sort_by("node")
    nodes, copies, block, low, high = columns_to_numpy(
        tile, "node", "copies", "block", "low", "high"
    )
    unit_vectors = _extract_unit_vectors(tile)
    left = np.flatnonzero(block == low)
    right = np.flatnonzero(block == high)
    is_candidate = (
        cosine_upper_bounds(quantise(unit_vectors[left]), quantise(unit_vectors[right]))
        >= threshold
    )
    src, dst = np.nonzero(
        np.triu(is_candidate, 1) if low[0] == high[0] else is_candidate
    )
    src, dst = left[src], right[dst]

    is_match = np.zeros(len(src), bool)
    batch_size = max(_RECOMPUTE_BATCH_VALUES // unit_vectors.shape[1], 1)
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(src), batch_size)
    ):
        is_match[batch] = (
            np.einsum("ij,ij->i", unit_vectors[src[batch]], unit_vectors[dst[batch]])
            >= threshold
        )
    src, dst = src[is_match], dst[is_match]

    n_links = np.bincount(src, copies[dst], len(tile)) + np.bincount(
        dst, copies[src], len(tile)
    )
    roots = nodes[label_local_components(len(tile), src, dst)]
    return [column[n_links > 0] for column in (nodes, n_links.astype(np.int64), roots)]
