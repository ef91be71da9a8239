"""Validate approximate queries and fitted models against exact results."""

from collections import Counter, defaultdict

import numpy as np
import pytest

from partsflow.operators import part_relations, sketches
from partsflow.queries import (
    market,
    market_sql,
    relations,
    relations_sql,
    warranty,
    warranty_sql,
)
from tests.comparison import assert_same_rows, connect, collect_tuples
from tests.tables import create_df


@pytest.fixture(params=["medium_folder", "messy_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_vehicle_counts_are_within_tolerance(spark, folder):
    sql = f"SELECT market_code, part_number, count(DISTINCT vin) FROM ({market_sql.ELIGIBLE_PAIRS}) GROUP BY CUBE (1, 2)"
    exact = {
        (market_code, part): count
        for market_code, part, count in connect(folder).sql(sql).fetchall()
    }
    rows = market.approx_eligible_vehicles(spark, folder).collect()
    assert_same_rows([row[1:3] for row in rows], list(exact))
    for level, market_code, part, estimate in rows:
        dimensions = [
            name
            for name, value in (("market", market_code), ("part", part))
            if value is not None
        ]
        assert level == ("_".join(dimensions) or "total")
        assert estimate == pytest.approx(exact[market_code, part], rel=0.05)


def test_share_quantiles_are_within_rank_tolerance(spark, folder):
    shares = defaultdict(list)
    for row in connect(folder).sql(market_sql.MARKET_POTENTIAL_SHARE).fetchall():
        if row[-1] is not None:
            shares[row[0]].append(row[-1])
    rows = market.approx_share_quantiles(spark, folder).collect()
    expected = [
        (code, level, len(values))
        for code, values in shares.items()
        for level in sketches.QUANTILE_LEVELS
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    for code, level, count, share in rows:
        ranks = np.flatnonzero(np.isclose(sorted(shares[code]), share)) + 1
        assert min(abs(ranks - count * level / 100)) <= 1


def test_frequent_parts_are_exact_for_small_catalog(spark, messy, messy_folder):
    line_counts = Counter(
        sale[1:3] for sale in messy["commercial_sales"] if None not in sale[1:3]
    )
    totals = Counter(code for code, _ in line_counts.elements())
    expected = [
        (code, part, count, totals[code]) for (code, part), count in line_counts.items()
    ]
    assert_same_rows(market.approx_frequent_parts(spark, messy_folder), expected)


def test_frequent_parts_when_cardinality_exceeds_sketch_capacity(spark):
    part = "CASE WHEN id % 1000 < 5 THEN 'just in' WHEN id % 1000 < 8 THEN 'out' WHEN id % 1000 < 340 THEN 'hot' END"
    columns = ("'NA' AS market_code", f"coalesce({part}, string(id)) AS part_number")
    sales_df = spark.range(200_000, numPartitions=4).selectExpr(*columns)
    actual = {
        row.part_number: row.approx_lines
        for row in sketches.find_frequent_parts(sales_df).collect()
    }
    assert actual == pytest.approx({"just in": 1_000, "hot": 66_400}, abs=100)


def test_similar_parts_have_exact_scores_and_high_recall(spark, folder):
    exact = connect(folder).sql(relations_sql.ALL_SIMILAR_PARTS).fetchall()
    actual = collect_tuples(relations.similar_fitment_parts(spark, folder))
    actual_keys = {pair[:2] for pair in actual}
    assert_same_rows(
        actual, [pair for pair in exact if pair[:2] in actual_keys or pair[3] == 1]
    )
    assert len(actual) >= 0.98 * len(exact) > 0


def test_similar_parts_at_threshold_and_with_duplicates(spark):
    part_vins = {
        "a": range(4),
        "b": range(5),
        "c": range(5),
        "d": range(1, 6),
        "e": [9],
        "f": [9],
        "g": [9, 10],
    }
    fitments_df = create_df(
        spark,
        "part_number string, vin string",
        [(part, str(vin)) for part in part_vins for vin in part_vins[part]] * 2,
    )
    expected = [
        ("a", "b", 4, 0.8),
        ("a", "c", 4, 0.8),
        ("b", "c", 5, 1.0),
        ("e", "f", 1, 1.0),
    ]
    assert_same_rows(part_relations.similar_fitment_parts(fitments_df), expected)


def test_rate_model_matches_newtons_method_on_unaggregated_data(spark, folder):
    sql = f"""SELECT market_code, list(vehicle_age_years), list(coalesce(claims, 0)) FROM ({warranty_sql.CLAIMED_PAIRS})
              WHERE vehicle_age_years BETWEEN 0 AND 40 GROUP BY ALL"""
    expected = []
    for code, *observations in connect(folder).sql(sql).fetchall():
        ages, labels = np.array(observations)
        if len(set(ages[labels > 0])) < 2:
            continue
        design = np.column_stack([np.ones(len(ages)), ages])
        coefs = np.array([np.log(labels.mean()), 0.0])
        for _ in range(50):
            mean = np.exp(design @ coefs)
            coefs += np.linalg.solve(
                design.T @ (design * mean[:, None]), design.T @ (labels - mean)
            )
        for age in set(ages.tolist()):
            age_labels = labels[ages == age]
            expected.append(
                (
                    code,
                    age,
                    len(age_labels),
                    int(age_labels.sum()),
                    float(np.exp(coefs @ [1, age])),
                )
            )
    assert expected
    assert_same_rows(warranty.replacement_rate_model(spark, folder), expected)
