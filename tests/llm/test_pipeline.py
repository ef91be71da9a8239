from collections import Counter

import pyarrow as pa
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from partsflow.llm import bpe, queries
from partsflow.sources.scratch import materialize
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    replace_random_words,
    prose,
    load_texts,
    with_clashing_columns,
)

SHORT = prose(1, 80) + "."
LONG = prose(2, 150_000) + "."
BLANK_TEXT_ROWS = [(1, None), (2, ""), (3, " \n"), (None, None)]
EDGE_CASE_ROWS = [
    *BLANK_TEXT_ROWS,
    (4, SHORT),
    (4, SHORT),
    (5, SHORT),
    (None, SHORT),
    (6, LONG),
]


@pytest.fixture
def apply_stage(spark, medium_folder):
    """Run one stage on (ID, text) rows, with extra columns that are null or have edge-case names and types."""

    def apply(stage, rows):
        schema = queries.read_table(spark, medium_folder, "documents").schema
        docs_df = with_clashing_columns(
            spark.createDataFrame([(*row, None, None, None) for row in rows], schema)
        )
        docs_df = docs_df.selectExpr(
            "*",
            "map('key', 1) AS `row.text`",
            "2 AS `_right_source`",
            "3 AS `two words`",
        )
        result_df = stage(spark, docs_df, medium_folder)
        assert (
            stage is corpus_pipeline.encode_tokens or result_df.dtypes == docs_df.dtypes
        )
        return result_df.select(result_df.columns[:2])

    return apply


def test_quality_stage_filters_edge_case_rows_by_text_only(
    spark, medium_folder, apply_stage
):
    labels_df = queries.read_table(spark, medium_folder, "labels").filter("quality = 1")
    texts = load_texts(spark, medium_folder)
    good_text = "\n".join(texts[row.doc_id] for row in labels_df.collect())
    expected = [(4, good_text), (4, good_text), (None, good_text), (5, good_text * 3)]
    assert_same_rows(
        apply_stage(corpus_pipeline.filter_quality, [(1, None), (2, ""), *expected]),
        expected,
    )


def test_near_duplicate_stage_deduplicates_edge_case_rows(apply_stage):
    deduplicated_df = apply_stage(
        corpus_pipeline.drop_near_copies,
        [*EDGE_CASE_ROWS, (7, "a tie"), (7, "the tie")],
    )
    assert_same_rows(
        deduplicated_df,
        [*BLANK_TEXT_ROWS, (4, SHORT), (None, SHORT), (6, LONG), (7, "the tie")],
    )


def test_passage_stage_keeps_first_occurrence_in_edge_case_rows(apply_stage):
    deduplicated_df = apply_stage(corpus_pipeline.cut_repeated_passages, EDGE_CASE_ROWS)
    assert_same_rows(
        deduplicated_df, [*BLANK_TEXT_ROWS, (4, SHORT), (4, SHORT), (6, LONG)]
    )


def test_mixing_stage_samples_non_blank_edge_case_rows_once_or_twice(apply_stage):
    sample_counts = Counter(
        map(tuple, apply_stage(corpus_pipeline.mix_sources, EDGE_CASE_ROWS).collect())
    )
    assert set(sample_counts) == set(EDGE_CASE_ROWS) - set(BLANK_TEXT_ROWS)
    assert all(
        count / EDGE_CASE_ROWS.count(row) in (1, 2)
        for row, count in sample_counts.items()
    )


def test_encoding_stage_encodes_every_edge_case_row(apply_stage):
    reference_tokenizer = Tokenizer.from_file(bpe.tokenizer_file())
    expected = [
        (doc_id, reference_tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert_same_rows(
        apply_stage(corpus_pipeline.encode_tokens, EDGE_CASE_ROWS), expected
    )


def test_each_stage_transforms_the_previous_stage_output(spark, medium_folder):
    input_df = queries.read_table(spark, medium_folder, "documents")
    high_quality_df = input_df.join(
        queries.read_table(spark, medium_folder, "labels").filter("quality = 1"),
        "doc_id",
        "left_semi",
    )
    text_a, text_b, text_c = (
        row.text
        for row in high_quality_df.filter("n_chars > 3000").orderBy("doc_id").head(3)
    )
    passage = prose(1, 60)
    # The uppercase text is deliberately corrupted as a synthetic low-quality example.
    texts = [
        text_a,
        text_a,
        replace_random_words(text_a, 1, 2),
        f"{text_b} {passage}",
        f"{text_c} {passage}",
        text_b.upper().replace(" ", "!! "),
    ]
    rows = [
        *enumerate(texts),
        (0, text_a),
        *enumerate(EDGE_CASE_TEXTS, 10),
        (None, prose(2, 300)),
    ]
    docs_df = with_clashing_columns(
        spark.createDataFrame(
            [(doc_id, text, None, None, len(text or "")) for doc_id, text in rows],
            input_df.schema,
        )
    )
    expected_dtypes = docs_df.dtypes
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        docs_df = materialize(stage(spark, docs_df, medium_folder))
        stage_outputs.append(
            [
                row
                for row in docs_df.orderBy("doc_id").collect()
                if row.doc_id in range(12)
            ]
        )
    filtered, deduplicated, trimmed, mixed, encoded = stage_outputs

    assert [row.doc_id for row in filtered] == [0, 0, 1, 2, 3, 4]
    assert [row.doc_id for row in deduplicated] == [0, 3, 4]
    assert [row.text for row in trimmed[:2]] == [texts[0], texts[3]]
    assert (
        trimmed[2].text.startswith(text_c)
        and passage not in trimmed[2].text
        and trimmed[2].n_chars == len(trimmed[2].text)
    )
    assert set(mixed) == set(trimmed) and len(trimmed) < len(mixed) <= 2 * len(trimmed)
    expected = bpe.Encoder(bpe.tokenizer_file()).encode(
        pa.array([row.text for row in mixed])
    )
    assert [row.token_ids for row in encoded] == expected.to_pylist()


def test_every_stage_handles_null_rows_and_empty_input(spark, small_folder):
    input_df = queries.read_table(spark, small_folder, "documents")
    all_null_df = spark.createDataFrame(
        [(None,) * len(input_df.columns)] * 2, input_df.schema
    )
    assert [
        stage(spark, all_null_df, small_folder).count()
        for _, stage in corpus_pipeline.STAGES
    ] == [0, 2, 2, 0, 2]
    assert not any(
        stage(spark, input_df.limit(0), small_folder).collect()
        for _, stage in corpus_pipeline.STAGES
    )


def test_pipeline_encodes_most_documents_and_at_most_one_per_cluster(
    spark, small_folder
):
    clusters_by_doc = brute_force.near_copy_classes(load_texts(spark, small_folder))
    encoded = corpus_pipeline.run(spark, small_folder).collect()
    encoded_ids = {row.doc_id for row in encoded}
    assert (
        len({clusters_by_doc[doc_id][2] for doc_id in encoded_ids})
        == len(encoded_ids)
        > len(clusters_by_doc) / 2
    )
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in encoded)
