import math
import random
import re
from collections import Counter, defaultdict

import pytest

from partsflow.llm import queries
from partsflow.llm.mixing import (
    assign_copies,
    plan_mix,
    resample_documents,
    assign_cyclic_weights,
)
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm import brute_force
from tests.llm.samples import EDGE_CASE_TEXTS, documents, load_texts


def assert_meets_targets(rows: list, texts: dict) -> None:
    """Assert that rows meet the built-in query's mix targets: weights 3, 1 and 2, budget 1.5, at most two copies."""
    by_source = defaultdict(list)
    for row in rows:
        assert row.size == len(brute_force.words(texts[row.doc_id]))
        assert (
            row.copies in (math.floor(row.rate), math.ceil(row.rate))
            and 0 <= row.copies <= 2
        )
        by_source[row.source].append(row)
    sorted_sources = sorted(by_source, key=lambda source: (source is None, source))
    sizes = {
        source: sum(row.size for row in by_source[source]) for source in sorted_sources
    }
    weights = {
        source: (3, 1, 2)[index % 3] for index, source in enumerate(sorted_sources)
    }
    for source, target in brute_force.compute_mix_targets(
        sizes, weights, 1.5, 2
    ).items():
        source_rows = by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert sum(row.rate * row.size for row in source_rows) == pytest.approx(
            target, abs=0.5, rel=1e-6
        )
        assert (
            abs(sum(row.copies * row.size for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 0.5
        )
        log_rates_per_word = [
            math.log(row.rate) / row.size
            for row in source_rows
            if 1e-300 < row.rate < 2
        ]
        assert log_rates_per_word == pytest.approx(
            log_rates_per_word[:1] * len(log_rates_per_word)
        )
    assert len(rows) == len(texts)


def test_skewed_and_edge_case_sources_meet_targets_deterministically(spark):
    rng = random.Random(1)
    texts = [
        *("w " * int(rng.lognormvariate(4, 1.3)) for _ in range(3000)),
        "w " * 200_000,
        *EDGE_CASE_TEXTS,
        None,
    ]
    sources = [
        *rng.choices(
            ["a", "B", "", "é", "\U0001f600", "￮", None],
            [9, 2, 2, 4, 1, 3, 2],
            k=len(texts) - 1,
        ),
        "z",
    ]
    docs_df = documents(spark, texts, sources=sources)
    plan_df = queries.mix_plan(docs_df)
    copies_df = assign_copies(docs_df, plan_df)
    rows = copies_df.collect()
    assert_meets_targets(rows, dict(enumerate(texts)))
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(copies_df))
    assert set(queries.mix_plan(docs_df.repartition(5)).collect()) == set(
        plan_df.collect()
    )

    mixed_df = resample_documents(docs_df, plan_df)
    assert mixed_df.dtypes == docs_df.dtypes
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        {row.doc_id: row.copies for row in rows}
    )


def test_explicit_weights_with_duplicate_rows_and_null_ids(spark):
    rows = [(1, "a b", "up")] * 2 + [
        (None, "a b c d", "same"),
        (3, "a b c d", "out"),
        (4, "a b c d", "unnamed"),
    ]
    ids, texts, sources = map(list, zip(*rows))
    docs_df = documents(spark, texts, ids, sources)
    weight_rows = [("up", 2), ("up", 1), ("same", 1), ("out", 0), ("absent", 5)]
    weights_df = spark.createDataFrame(weight_rows, "source string, weight int")
    copies_df = assign_copies(
        docs_df, plan_mix(docs_df, weights_df, budget=1.0, max_copies=4)
    )
    expected = [(1, 12.0, 3), (1, 12.0, 3), (None, 4.0, 1), (3, 0.0, 0), (4, 0.0, 0)]
    assert_same_rows(copies_df.select("doc_id", "target", "copies"), expected)


def test_handles_budget_above_copy_limit_and_empty_input(spark):
    docs_df = documents(spark, ["a", "b c"], sources=["x", "y"])
    plan_df = plan_mix(docs_df, assign_cyclic_weights(docs_df, [1]), budget=10)
    assert_same_rows(
        assign_copies(docs_df, plan_df).select("target", "copies"), [(2.0, 2), (4.0, 2)]
    )
    empty_df = documents(spark, [])
    assert resample_documents(empty_df, queries.mix_plan(empty_df)).collect() == []


def test_source_mix_query_meets_targets(spark, medium_folder):
    rows = queries.source_mix(spark, medium_folder).collect()
    assert_meets_targets(rows, load_texts(spark, medium_folder))
    assert all(row.taken == row.size * row.copies for row in rows)
