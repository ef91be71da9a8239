import zlib

import pytest

from partsflow.llm import queries
from partsflow.llm.quality import filter_by_quality, score_quality, train_quality_model
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    prose,
    with_clashing_columns,
)


def spam(seed: int, n_words: int) -> str:
    """Generate deliberately corrupted text as a synthetic low-quality example."""
    return prose(seed, n_words).upper().replace(" ", "!!! $$$ ")


def create_labels_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "doc_id long, quality int")
    )


@pytest.fixture(scope="module")
def examples(spark):
    texts = [(prose if seed % 3 else spam)(seed, 20 + 2 * seed) for seed in range(120)]
    return documents(spark, texts), [(seed, min(seed % 3, 1)) for seed in range(120)]


@pytest.fixture(scope="module")
def model(spark, examples):
    return train_quality_model(examples[0], create_labels_df(spark, examples[1]))


def test_scores_full_texts_and_edge_case_rows(spark, model):
    good_text = prose(500, 200_000)
    bad_text = prose(501, 300) + spam(502, 200_000)
    docs_df = documents(
        spark,
        [*EDGE_CASE_TEXTS, good_text, good_text, bad_text],
        [*range(len(EDGE_CASE_TEXTS)), None, None, 99],
    )
    scored_df = score_quality(docs_df, model)
    scores = [row.score for row in scored_df.collect()]
    assert scores[:2] == [0.0, 0.0] and all(0 <= score <= 1 for score in scores)
    assert scores[-3] == scores[-2] > 0.9 and scores[-1] < 0.1
    assert "Exchange" not in get_physical_plan(scored_df)
    filtered_df = filter_by_quality(docs_df, model)
    assert filtered_df.dtypes == docs_df.dtypes and filtered_df.count() == sum(
        score >= 0.7 for score in scores
    )
    assert score_quality(documents(spark, []), model).collect() == []


def test_training_ignores_duplicates_and_invalid_labels(spark, examples, model):
    docs_df, labels = examples
    noisy_docs_df = docs_df.union(docs_df).union(
        documents(spark, [None, "", "disputed", "unsure"], [200, 201, 202, 203])
    )
    noisy_labels = [
        *labels * 2,
        (200, 1),
        (201, 0),
        (202, 0),
        (202, 1),
        (203, None),
        (203, 7),
        (None, 1),
        (999, 0),
    ]
    assert (
        train_quality_model(
            noisy_docs_df.repartition(3), create_labels_df(spark, noisy_labels)
        )
        == model
    )


@pytest.mark.parametrize("bound", [{"sample_rows": 3}, {"sample_bytes": 200}])
def test_too_few_examples_fall_back_to_permissive_model(spark, examples, bound):
    fallback_model = train_quality_model(
        examples[0], create_labels_df(spark, examples[1]), **bound
    )
    assert fallback_model == train_quality_model(
        documents(spark, []), create_labels_df(spark, [])
    )
    assert_same_rows(
        score_quality(documents(spark, [None, spam(1, 50)]), fallback_model),
        [(0, 0.0), (1, 1.0)],
    )


def test_trains_on_a_few_short_examples(spark):
    docs_df = documents(spark, [prose(1, 30), prose(2, 30), spam(3, 30), spam(4, 30)])
    small_sample_model = train_quality_model(
        docs_df, create_labels_df(spark, [(0, 1), (1, 1), (2, 0), (3, 0)])
    )
    good_row, bad_row = score_quality(
        documents(spark, [prose(5, 30), spam(6, 30)]), small_sample_model
    ).collect()
    assert good_row.score > bad_row.score


def test_quality_scores_query_predicts_held_out_labels(spark, medium_folder):
    scores = index_by_id(queries.quality_scores(spark, medium_folder))
    for doc_id, row in scores.items():
        assert row.held_out == (
            zlib.crc32(str(doc_id).encode()) % 4 == 2
        ) and row.predicted == (row.score >= 0.7)
    labels = spark.read.parquet(f"{medium_folder}/labels.parquet").collect()
    for quality, min_recall in ((1, 0.95), (0, 0.8)):
        held_out = [
            scores[row.doc_id]
            for row in labels
            if row.quality == quality and scores[row.doc_id].held_out
        ]
        assert (
            sum(row.predicted == quality for row in held_out)
            >= min_recall * len(held_out)
            > 0
        )
