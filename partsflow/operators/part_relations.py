"""Part relationships: supersession chains, fitment similarity, and BR codes connected by shared parts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsflow.functions.digests import set_digest
from partsflow.operators.demand import monthly_sales
from partsflow.operators.graphs import connected_components, resolve_chains
from partsflow.operators.joins import with_hash_join_hint, null_safe_join, tiled_join
from partsflow.sources.scratch import materialize

# With 18 LSH bands of 5 hashes, two sets at the threshold collide in at least one band with probability 0.9992.
MIN_SIMILARITY = 0.8
BANDS = 18
HASHES_PER_BAND = 5

# Over four standard deviations below the threshold, so pairs estimated lower are pruned before exact verification.
MIN_ESTIMATED_SIMILARITY = 0.6


def resolve_supersessions(supersessions: DataFrame, as_of_date: date) -> DataFrame:
    """Resolve each superseded part to its current number on ``as_of_date``, at any chain length. Cycles are flagged.

    If a part has multiple successors, the latest effective date is used, with ties broken by lowest part number.
    """
    successors = (
        supersessions.filter(F.col("effective_date") <= as_of_date)
        .filter("new_part_number <> old_part_number")
        .groupBy(F.col("old_part_number").alias("node"))
        .agg(
            F.expr(
                "min(struct(-unix_date(effective_date), new_part_number)).new_part_number AS target"
            )
        )
    )
    return resolve_chains(successors).selectExpr(
        "node AS part_number",
        "chain_end AS current_part_number",
        "CAST(hops AS int) AS hop_count",
        "chain_end IS NULL AS has_cycle",
    )


def superseded_demand(sales: DataFrame, successors: DataFrame) -> DataFrame:
    """Aggregate monthly sales by current part number, reporting the quantity inherited from superseded parts."""
    return (
        null_safe_join(monthly_sales(sales), successors, ["part_number"], "left")
        .withColumn(
            "current_part_number", F.coalesce("current_part_number", "part_number")
        )
        .groupBy("current_part_number", "market_code", "month_end")
        .agg(
            F.expr("sum(sold_qty) AS y_demand"),
            F.expr(
                "sum(IF(part_number = current_part_number, 0D, sold_qty)) AS inherited_qty"
            ),
            F.expr("count(*) AS source_part_count"),
        )
    )


def shared_part_groups(active_rules: DataFrame) -> DataFrame:
    """Group BR codes into platforms: the connected components formed by shared parts.

    Each part links its BR codes to its lowest one (the anchor) instead of pairwise, so the edge count grows linearly.
    """
    part_br_pairs = materialize(
        active_rules.select("part_number", "br_type").dropna().distinct()
    )
    anchors = part_br_pairs.groupBy("part_number").agg(F.min("br_type").alias("anchor"))
    edges = null_safe_join(part_br_pairs, anchors, ["part_number"]).selectExpr(
        "br_type AS a", "anchor AS b"
    )
    # Count each part only at its anchor, so group totals can be summed without a distinct count.
    nodes = edges.groupBy(F.col("a").alias("node")).agg(
        F.expr("count_if(a = b) AS anchored_parts")
    )
    group_members = null_safe_join(
        nodes, connected_components(edges), ["node"], "left"
    ).selectExpr(
        "node AS br_type", "coalesce(lowest, node) AS group_id", "anchored_parts"
    )
    group_sizes = group_members.groupBy("group_id").agg(
        F.expr("count(*) AS br_count"), F.expr("sum(anchored_parts) AS part_count")
    )
    return null_safe_join(
        group_members.drop("anchored_parts"), group_sizes, ["group_id"]
    )


def similar_fitment_parts(fitments: DataFrame) -> DataFrame:
    """Find pairs of parts whose vehicle sets have a Jaccard similarity of at least 0.8.

    Identical sets are deduplicated first, so parts that share a set are always paired and need no
    comparison. MinHash LSH then generates candidate pairs among the distinct sets, and each is verified exactly.
    """
    # Partition by part so that each task shuffles one wide signature per part instead of one per row.
    part_vins = materialize(
        fitments.select("part_number", "vin")
        .distinct()
        .hint("rebalance", "part_number")
    )
    minhash_sql = ", ".join(
        f"min(xxhash64(vin_hash + {seed}))" for seed in range(BANDS * HASHES_PER_BAND)
    )
    part_signatures = materialize(
        part_vins.withColumn("vin_hash", F.shiftright(F.xxhash64("vin"), 1))
        .groupBy("part_number")
        .agg(
            set_digest("vin").alias("set_id"),
            F.expr("count(*) AS size"),
            F.expr(f"array({minhash_sql}) AS signature"),
        )
    )
    vehicle_sets = part_signatures.groupBy("set_id", "size", "signature").agg(
        F.min("part_number").alias("part_number")
    )

    identical_pairs = vehicle_sets.selectExpr(
        "set_id AS set_id_a",
        "set_id AS set_id_b",
        "size AS shared_vehicles",
        "1D AS similarity",
    )
    candidate_pairs = materialize(_find_lsh_candidates(vehicle_sets))
    similar_pairs = identical_pairs.union(
        materialize(_verify_candidate_pairs(candidate_pairs, part_vins))
    )
    # Expand set pairs into part pairs last, because the fan-out is large when many parts share a set.
    with_first_part = tiled_join(
        similar_pairs,
        part_signatures.selectExpr("set_id AS set_id_a", "part_number AS one"),
        ["set_id_a"],
    )
    return (
        tiled_join(
            with_first_part,
            part_signatures.selectExpr("set_id AS set_id_b", "part_number AS other"),
            ["set_id_b"],
        )
        .filter("set_id_a <> set_id_b OR one < other")
        .selectExpr(
            "least(one, other) AS part_a",
            "greatest(one, other) AS part_b",
            "shared_vehicles",
            "similarity",
        )
    )


def _find_lsh_candidates(vehicle_sets: DataFrame) -> DataFrame:
    """Find pairs of distinct sets that share an LSH bucket, pruned by size ratio and estimated similarity."""
    band_hash_sql = f"xxhash64(band, slice(signature, band * {HASHES_PER_BAND} + 1, {HASHES_PER_BAND}))"
    # Skip sets so small that one extra vehicle puts them below the threshold; they can only match identical sets.
    comparable_sets = vehicle_sets.filter(f"size / (size + 1) >= {MIN_SIMILARITY}")
    bands = comparable_sets.selectExpr(
        "*", f"explode(sequence(0, {BANDS - 1})) AS band"
    )
    buckets = bands.selectExpr("set_id", "size", f"{band_hash_sql} AS bucket")

    def add_suffix(df: DataFrame, suffix: str) -> DataFrame:
        return df.withColumnsRenamed(
            {column: f"{column}_{suffix}" for column in vehicle_sets.columns}
        )

    pairs = (
        tiled_join(add_suffix(buckets, "a"), add_suffix(buckets, "b"), ["bucket"])
        .filter(
            f"set_id_a < set_id_b AND least(size_a, size_b) / greatest(size_a, size_b) >= {MIN_SIMILARITY}"
        )
        .select("set_id_a", "set_id_b")
        .distinct()
    )
    estimated_similarity = "size(array_remove(zip_with(signature_a, signature_b, (a, b) -> a = b), false)) / size(signature_a)"
    with_signatures = null_safe_join(
        null_safe_join(pairs, add_suffix(vehicle_sets, "a"), ["set_id_a"]),
        add_suffix(vehicle_sets, "b"),
        ["set_id_b"],
    )
    return with_signatures.filter(
        f"{estimated_similarity} >= {MIN_ESTIMATED_SIMILARITY}"
    ).drop("signature_a", "signature_b")


def _verify_candidate_pairs(pairs: DataFrame, part_vins: DataFrame) -> DataFrame:
    """Compute the exact Jaccard similarity of each candidate pair and keep those that meet the threshold."""
    candidate_parts = materialize(
        pairs.selectExpr(
            "explode(array(part_number_a, part_number_b)) AS part_number"
        ).distinct()
    )
    part_vins = materialize(
        part_vins.join(with_hash_join_hint(candidate_parts), "part_number", "left_semi")
    )
    part_a_vins = tiled_join(
        part_vins.withColumnRenamed("part_number", "part_number_a"),
        pairs,
        ["part_number_a"],
    )
    return (
        part_a_vins.join(
            part_vins.withColumnRenamed("part_number", "part_number_b"),
            ["part_number_b", "vin"],
            "left_semi",
        )
        .groupBy("set_id_a", "set_id_b")
        .agg(
            F.expr("count(*) AS shared_vehicles"),
            F.expr("count(*) / (max(size_a + size_b) - count(*)) AS similarity"),
        )
        .filter(F.col("similarity") >= MIN_SIMILARITY)
    )
