import random

import numpy as np
import pytest

from partsflow.llm import minhash, queries
from partsflow.llm.components import resolve_components
from partsflow.llm.minhash import (
    MinHashSettings,
    drop_near_duplicates,
    cluster_near_duplicates,
    estimate_overlap,
)
from partsflow.sources.scratch import Scratch
from tests.comparison import assert_same_rows
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    index_by_id,
    documents,
    replace_random_words,
    prose,
    load_texts,
)


def make_numbered_words(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{number}" for number in range(start, stop))


@pytest.mark.parametrize("block_docs", [256, 4])
def test_clusters_match_brute_force(spark, block_docs):
    original, passage = prose(1, 200), prose(2, 60)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(replace_random_words(original, seed, seed % 9) for seed in range(60)),
        *(f"{passage} {prose(seed, seed % 40)}" for seed in range(100, 160)),
        # A transitive chain of near-duplicates whose first and last documents share no shingles.
        *(
            make_numbered_words("chain", start, start + 100)
            for start in range(0, 200, 10)
        ),
        # Pairs at the Jaccard threshold (75 of 100 shingles shared) and just below it (74).
        *(
            make_numbered_words(f"on{pair}-", 0, stop)
            for pair in range(20)
            for stop in (79, 104)
        ),
        *(
            make_numbered_words(f"under{pair}-", 0, stop)
            for pair in range(20)
            for stop in (78, 104)
        ),
        *(
            "One TWO\tthree",
            "one two  three",
            "one two",
            "É b",
            "é b",
            "a b c d e f g",
            "a b c d e f g h",
        ),
    ]
    random.Random(3).shuffle(texts)
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), MinHashSettings(block_docs=block_docs)
    )
    assert index_by_id(clusters_df) == brute_force.near_copy_classes(
        dict(enumerate(texts))
    )


def test_near_duplicates_similar_only_to_the_original_need_no_second_pass(
    spark, monkeypatch
):
    original = prose(1, 200)
    second_pass_counts = []
    original_stray_tiles = minhash._stray_tiles

    def spy_stray_tiles(*args):
        tiles_df = original_stray_tiles(*args)
        second_pass_counts.append(tiles_df.count())
        return tiles_df

    monkeypatch.setattr(minhash, "_stray_tiles", spy_stray_tiles)
    docs_df = documents(
        spark,
        [*(replace_random_words(original, seed, 5) for seed in range(600)), original],
    )
    clusters_df = cluster_near_duplicates(docs_df, MinHashSettings(block_docs=32))
    assert {row.component_id for row in clusters_df.collect()} == {
        0
    } and second_pass_counts == [0]


def test_estimate_overlap_counts_shared_hashes_in_bottom_k_of_union():
    padding = np.iinfo(np.int64).max
    left = np.array([[1, 3, 5, 9], [2, 4, padding, padding]])
    right = np.array([[1, 2, 5, 9], [4, padding, padding, padding]])
    assert [counts.tolist() for counts in estimate_overlap(left, right)] == [
        [2, 1],
        [4, 2],
    ]


def test_rejects_sketch_size_too_small_for_threshold():
    with pytest.raises(ValueError, match="too small"):
        MinHashSettings(threshold=0.1, sketch_size=16)


def test_components_span_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    nodes = random.Random(1).sample(range(-50, 150), 200)
    edges = [
        *zip(nodes[:120], nodes[1:120]),
        *((nodes[150], node) for node in nodes[151:]),
    ]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "node long, lowest long"
    )
    with Scratch(spark) as scratch:
        actual = dict(resolve_components(edges_df, scratch).collect())
    assert actual == {
        node: root
        for node, root in brute_force.find_connected_components(nodes, edges).items()
        if node != root
    }


def test_keeps_one_complete_row_per_cluster(spark):
    long_text = prose(1, 200_000)
    text_a = prose(2, 50)
    text_b = prose(3, 50)
    rows = [
        (9, long_text),
        (4, replace_random_words(long_text, 1, 500)),
        (5, text_a),
        (5, text_a),
        (None, text_a),
        (6, None),
        (7, None),
    ]
    # ID 8 appears with both texts, which merges the clusters of IDs 5 and 10.
    ids, texts = map(list, zip(*rows, (8, text_a), (8, text_b), (10, text_b)))
    docs_df = documents(spark, texts, ids)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"), [rows[1], rows[2], *rows[4:]]
    )


def test_handles_empty_input_and_blank_texts(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []
    assert_same_rows(
        cluster_near_duplicates(documents(spark, [None, ""])),
        [(0, 0, 0, True), (1, 0, 1, True)],
    )


def test_near_duplicates_query_matches_brute_force(spark, medium_folder):
    expected = brute_force.near_copy_classes(load_texts(spark, medium_folder))
    assert index_by_id(queries.near_duplicates(spark, medium_folder)) == expected
