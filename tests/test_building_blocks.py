"""Tests for the shared operators that jobs rely on for exact results under data skew."""

import random
from itertools import accumulate, groupby

from pyspark.sql import functions as F

from partsflow.operators import (
    joins,
    part_relations,
    rule_analysis,
    rule_proposals,
    warranty,
)
from partsflow.operators.graphs import connected_components, resolve_chains
from partsflow.operators.joins import null_safe_join, tiled_join
from partsflow.operators.matching import MATCH_KEY
from partsflow.operators.ordering import with_window_columns
from partsflow.operators.part_relations import similar_fitment_parts
from partsflow.operators.reconciliation import match_differences
from tests.comparison import assert_same_rows, get_physical_plan
from tests.tables import create_df, make_rule

NO_BROADCAST_OR_COALESCE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def test_tiled_join_is_exact_and_distributes_hot_key(spark, configure):
    configure(NO_BROADCAST_OR_COALESCE_CONF)
    left = [(0 if number % 3 else number, number) for number in range(450)] + [
        (None, 1),
        (0, 1),
    ]
    right = [(0 if number % 2 else number, number) for number in range(120)] + [
        (None, 1),
        (0, 1),
    ]
    joined_df = tiled_join(
        create_df(spark, "key int, a int", left),
        create_df(spark, "key int, b int", right),
        ["key"],
        50,
        400,
    )
    rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    expected = [
        (key, a, b)
        for key, a in left
        for right_key, b in right
        if key is not None and key == right_key
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert (
        max(sum(row.task == task for row in rows) for task in range(8)) < len(rows) / 3
    )


def test_identical_part_pairs_are_distributed_with_default_config(spark):
    fitments_df = spark.range(3000).selectExpr(
        "string(id) AS part_number", "explode(array('V1', 'V2')) AS vin"
    )
    partition_sizes = [
        count
        for _, count in similar_fitment_parts(fitments_df)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert (
        sum(partition_sizes) == 3000 * 2999 // 2
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


def test_match_differences_scales_partition_count_with_input_size(spark, monkeypatch):
    monkeypatch.setattr(joins, "ROWS_PER_TASK", 200)
    keys = [f"string(id) AS {name}" for name in MATCH_KEY]
    diff_df = match_differences(
        spark.range(3000).selectExpr(*keys), spark.range(2900, 5000).selectExpr(*keys)
    )
    partition_sizes = [
        count for _, count in diff_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 4900 and max(partition_sizes) < 300


def test_similarity_join_includes_only_candidate_part_fitments(spark, monkeypatch):
    fitments = [
        (part, f"V{number}")
        for part, size in (("A", 20), ("B", 19))
        for number in range(size)
    ]
    fitments += [("C", f"W{number}") for number in range(500)]
    join_input_counts = []

    def join_spy(left, *args):
        join_input_counts.extend([left.count()] if "vin" in left.columns else [])
        return tiled_join(left, *args)

    monkeypatch.setattr(part_relations, "tiled_join", join_spy)
    similar_df = similar_fitment_parts(
        create_df(spark, "part_number string, vin string", fitments)
    )
    assert_same_rows(similar_df, [("A", "B", 19, 0.95)])
    assert join_input_counts == [39]


def test_prefilter_drops_most_unclaimed_fitments(spark):
    part_numbers = [f"P{number}" for number in range(300)]
    candidates = warranty._prefilter_claimed_fitments(
        create_df(
            spark,
            "vin string, market_code string, part_number string",
            [("V", "DE", "P7"), ("V", "DE", "P8")],
        ),
        create_df(spark, "parts_master", [(part, True) for part in part_numbers]),
        create_df(spark, "vehicles", [("V", "DE", "F", "B1", "R1", [])]),
        create_df(
            spark,
            "fitment_rules",
            [make_rule("X", part, model_type="F") for part in part_numbers],
        ),
    ).collect()
    assert {"P7", "P8"} <= {row.part_number for row in candidates} and len(
        candidates
    ) < 30


def test_cases_expand_only_to_tiers_with_proposals(spark):
    schema = "part_number string, model_type string, bm_type string, br_type string"
    cases_df = create_df(spark, schema, [(part, "F", "B1", "R1") for part in "PQS"])
    proposals_df = create_df(
        spark,
        schema,
        [("P", "F", "B1", "R1"), ("Q", "F", None, "R1"), ("Q", "F", "B2", None)],
    )
    expected = [("P", "F", "B1", "R1"), ("Q", "F", None, "R1"), ("Q", "F", "B1", None)]
    assert_same_rows(
        rule_proposals._expand_to_proposed_tiers(cases_df, proposals_df), expected
    )


def test_redundancy_check_avoids_quadratic_join_on_shared_option(spark, monkeypatch):
    rules = [
        make_rule(f"X{number:05}", "P", required_options=["A", f"B{number}"])
        for number in range(20_000)
    ]
    rules.append(make_rule("Y", "P", required_options=["B7", "A", "B5"]))
    pair_counts = []

    def join_spy(*args):
        pairs_df = tiled_join(*args)
        pair_counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(rule_analysis, "tiled_join", join_spy)
    redundant_df = rule_analysis.find_redundant_rules(
        create_df(spark, "fitment_rules", rules)
    )
    assert_same_rows(redundant_df, [("Y", "1", None, "P", "X00005", 2)])
    assert sum(pair_counts) < 2 * len(rules)


def test_null_safe_join_to_aggregate_supports_aqe_skew_splitting(spark, configure):
    configure(NO_BROADCAST_OR_COALESCE_CONF)
    configure(
        {
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    skewed_df = spark.range(30_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "md5(string(id)) AS payload"
    )
    joined_df = null_safe_join(
        skewed_df, skewed_df.groupBy("key").count(), ["key"], "left"
    )
    assert len(joined_df.collect()) == 30_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_window_columns_are_correct_across_range_partitions(spark, configure):
    configure(NO_BROADCAST_OR_COALESCE_CONF)
    rng = random.Random(3)
    rows = [
        (rng.choice(["hot"] * 6 + [None, "a", "z"]), i, rng.choice([None, i]), i % 3)
        for i in range(600)
    ]
    expected = []
    for _, group in groupby(
        sorted(rows, key=lambda row: (str(row[0]), row[1])), key=lambda row: row[0]
    ):
        ordered = list(group)
        notes = [None, *[row[2] for row in ordered], None]
        totals = accumulate(row[3] for row in ordered)
        expected += [
            (*row, *window_values)
            for row, *window_values in zip(ordered, notes, notes[2:], totals)
        ]
    actual_df = with_window_columns(
        create_df(
            spark,
            "key string, at int, note int, weight int",
            rng.sample(rows, len(rows)),
        ),
        ["key"],
        ["at"],
        previous={"before": "note"},
        following={"after": "note"},
        running_sum={"total": "weight"},
    )
    assert_same_rows(actual_df, expected)


def test_resolve_chains_handles_long_chains_and_cycles(spark):
    chain = [(node, node + 1) for node in range(70)]
    cycle_with_tail = [(100, 101), (101, 102), (102, 100), (103, 100)]
    resolved_df = resolve_chains(
        create_df(spark, "node int, target int", [*chain, (200, 68), *cycle_with_tail])
    )
    expected_acyclic = [(node, 70, 70 - node) for node, _ in chain] + [(200, 70, 3)]
    assert_same_rows(
        resolved_df,
        expected_acyclic + [(node, None, None) for node, _ in cycle_with_tail],
    )


def test_connected_components_handles_long_path_with_random_node_order(spark):
    path = random.Random(5).sample(range(200), 200)
    star = [(399, node) for node in range(300, 399)]
    components_df = connected_components(
        create_df(
            spark, "a int, b int", [*zip(path, path[1:]), *star, *star, (500, 500)]
        )
    )
    assert_same_rows(
        components_df,
        [(node, 0) for node in range(1, 200)]
        + [(node, 300) for node in range(301, 400)],
    )
