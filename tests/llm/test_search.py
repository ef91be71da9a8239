import numpy as np
import pytest

from partsflow.llm import queries
from partsflow.llm.search import SCORE_UNIT, Bm25, Shard, TopHits, build_index, search
from tests.llm import brute_force
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    load_texts,
    with_clashing_columns,
)


def create_queries_df(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "query_id long, text string")
    )


def assert_same_hits(actual, expected):
    actual, expected = (
        sorted(map(tuple, hits), key=lambda hit: repr(hit[:2]))
        for hits in (actual.collect(), expected)
    )
    assert [hit[:3] for hit in actual] == [hit[:3] for hit in expected]
    assert [hit[3] for hit in actual] == pytest.approx(
        [hit[3] for hit in expected], rel=1e-8
    )


def test_search_across_shards_and_query_blocks_matches_brute_force(spark):
    texts = (
        [prose(seed, 5 + seed % 90) for seed in range(400)]
        + EDGE_CASE_TEXTS
        + [prose(7, 100_000)]
        + ["tied words"] * 30
    )
    docs = [*zip(range(len(texts), 0, -1), texts), (5, "tied words")]
    query_rows = [
        *docs[::40],
        *enumerate(EDGE_CASE_TEXTS, 1000),
        (None, "the of"),
        (2000, "TIED"),
        (2000, "TIED"),
        (3, "unheard"),
    ]
    ids, texts = map(list, zip(*docs, (None, "tied")))
    index_df = build_index(documents(spark, texts, ids), shard_postings=500)
    assert index_df.count() > 1
    hits_df = search(
        index_df, create_queries_df(spark, query_rows), k=5, block_bytes=4000
    )
    assert_same_hits(hits_df, brute_force.search_top_k(docs, query_rows, k=5))


def test_score_bounds_prune_most_documents(spark):
    docs_df = documents(spark, [prose(seed, 80) for seed in range(2000)]).coalesce(1)
    (shard_batch,) = build_index(docs_df).toArrow().to_batches()
    terms = shard_batch["terms"][0].as_py()
    posting_counts = np.array(shard_batch["list_sizes"][0].as_py())
    term_indices = np.array(
        [terms.index(term.encode()) for term in set(brute_force.terms(prose(3, 80)))]
    )
    top_hits = TopHits(np.zeros(10), np.zeros(10, np.int64))
    weights = np.log(2001 / (posting_counts[term_indices] + 0.5)) / SCORE_UNIT
    n_scored = Shard(shard_batch, Bm25(), 80.0).search(
        term_indices, weights, np.array([0, len(term_indices)]), [top_hits]
    )
    assert top_hits.doc_ids[0] == 3 and 10 <= n_scored <= 200


def test_query_blocks_with_common_terms_share_one_index_scan(spark, monkeypatch):
    docs = [(doc_id, prose(doc_id, 60)) for doc_id in range(60)]
    query_rows = [(query_id, prose(query_id % 2, 60)) for query_id in range(80)]
    index_df = build_index(documents(spark, [text for _, text in docs]))
    broadcast_values = []
    original_broadcast = spark.sparkContext.broadcast
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda terms: broadcast_values.append(terms) or original_broadcast(terms),
    )
    hits_df = search(
        index_df, create_queries_df(spark, query_rows), k=3, block_bytes=40_000
    )
    assert (
        len(broadcast_values) == 1
        and sum(part.nbytes for part in broadcast_values[0]) <= 40_000
    )
    assert_same_hits(hits_df, brute_force.search_top_k(docs, query_rows, k=3))


def test_empty_inputs_return_no_hits(spark):
    queries_df = create_queries_df(spark, [(1, "word")])
    assert search(build_index(documents(spark, [])), queries_df).collect() == []
    assert (
        search(
            build_index(documents(spark, [None, "word"])), queries_df.limit(0)
        ).collect()
        == []
    )


def test_similar_documents_query_matches_brute_force_for_every_fiftieth_document(
    spark, medium_folder
):
    docs = list(load_texts(spark, medium_folder).items())
    expected = brute_force.search_top_k(
        docs, [doc for doc in docs if doc[0] % 50 == 0], k=10
    )
    assert_same_hits(queries.similar_documents(spark, medium_folder), expected)
