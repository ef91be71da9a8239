import hashlib
import random
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from partsflow.llm import queries
from partsflow.llm.arrays import lengths_to_offsets
from partsflow.llm.suffix_array import SuffixArray
from partsflow.llm.suffix_dedup import MAX_SHARD_BYTES, remove_repeated_bytes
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

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"a", b"b", b"\0", b"ab" * 40, b"a" * 63]), max_size=8
).map(b"".join)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.binary(max_size=30) | REPETITIVE_BYTES | st.just(bytes(range(256))),
        min_size=1,
        max_size=5,
    )
)
def test_suffix_order_and_lcp_array_match_brute_force(strings):
    suffix_array = SuffixArray(
        b"".join(strings),
        lengths_to_offsets(np.array([len(string) for string in strings])),
    )
    suffixes = [
        string[start:] for string in strings for start in range(len(string) + 1)
    ]
    assert suffix_array.order.tolist() == sorted(
        range(len(suffixes)), key=suffixes.__getitem__
    )
    sorted_suffixes = sorted(suffixes)
    expected = [
        len(commonprefix(pair))
        for pair in zip([b"", *sorted_suffixes], sorted_suffixes)
    ]
    assert suffix_array.common_prefixes().tolist() == expected


@pytest.mark.parametrize(
    "window, shard_bytes", [(100, MAX_SHARD_BYTES), (100, 1500), (13, 600)]
)
def test_deduplication_is_exact_regardless_of_shard_size(spark, window, shard_bytes):
    rng = random.Random(1)
    line = prose(1, 12)
    passage = prose(2, 60)
    texts = [
        *(text and text * 9 for text in EDGE_CASE_TEXTS),
        *(
            f"{prose(n, n % 30)}\n{line}\n{passage[: n * 3]} {prose(n + 500, 20)}"
            for n in range(10, 130)
        ),
        *(replace_random_words(passage, seed, 1) for seed in range(20)),
        *(
            "".join(rng.choices(["a", "b", "ab" * 20, "\0" * 30], k=30))
            for _ in range(20)
        ),
        *(["x" * size for size in (window - 1, window, window + 1)] * 2),
        passage[:60],
        passage[60:120],
    ]
    rng.shuffle(texts)
    results_by_id = index_by_id(
        remove_repeated_bytes(
            documents(spark, texts).repartition(3), window, shard_bytes
        )
    )
    actual = [
        (
            [tuple(span) for span in results_by_id[doc_id].removed],
            results_by_id[doc_id].kept,
        )
        for doc_id in range(len(texts))
    ]
    assert actual == brute_force.remove_duplicate_spans(texts, window)


def test_handles_very_long_texts(spark):
    text = prose(4, 200_000).encode()
    texts = [text.decode(), "new: " + text.decode(), "ha" * 400_000]
    result_df = remove_repeated_bytes(documents(spark, texts))
    assert_same_rows(
        result_df.select("doc_id", "kept"), [(0, text), (1, b"new: "), (2, b"ha")]
    )


def test_handles_null_ids_duplicate_ids_and_empty_input(spark):
    text_a, text_b = prose(1, 40), prose(2, 40)
    result_df = remove_repeated_bytes(
        documents(spark, [text_a, text_a, text_a, text_b], [None, 7, 7, 7])
    )
    expected = [
        (None, b""),
        (7, text_a.encode()),
        (7, text_a.encode()),
        (7, text_b.encode()),
    ]
    assert_same_rows(result_df.select("doc_id", "kept"), expected)
    assert remove_repeated_bytes(documents(spark, [])).collect() == []


def test_repeated_bytes_query_matches_brute_force(spark, small_folder):
    texts = load_texts(spark, small_folder)
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(remaining_bytes),
            len(spans),
            hashlib.sha256(remaining_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, remaining_bytes) in zip(
            texts.items(), brute_force.remove_duplicate_spans(texts.values(), 100)
        )
    ]
    assert_same_rows(queries.repeated_bytes(spark, small_folder), expected)
