import hashlib
import json
import random
import string
from functools import cache
from itertools import pairwise
from pathlib import Path
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from partsflow.llm import bpe, queries
from partsflow.llm.token_counts import count_tokens
from tests.comparison import assert_same_rows, get_physical_plan
from tests.llm.samples import EDGE_CASE_TEXTS, index_by_id, documents, prose, load_texts

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"
FRAGMENTS = [
    *"aab   \n'sé1.İΣ\u0301\u0323\u00a0\u2028\u1100\u1161日",
    "'ll",
    "the ",
    "<|endoftext|>",
    "<|",
    "👩",
]


@cache
def library(name: str = WORD_BPE) -> Tokenizer:
    return Tokenizer.from_file(bpe.tokenizer_file(name))


@cache
def encoder(name: str) -> bpe.Encoder:
    return bpe.Encoder(bpe.tokenizer_file(name))


def encode_with_reference_tokenizer(
    text: str | None, name: str = WORD_BPE
) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
        min_size=1,
        max_size=5,
    )
)
def test_encoder_matches_reference_tokenizer(name, texts):
    assert encoder(name).encode(pa.array(texts)).to_pylist() == [
        encode_with_reference_tokenizer(text, name) for text in texts
    ]


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
@pytest.mark.parametrize(
    "alphabet",
    ["ab", "aelos", "etaoinshr", ".-=*", "日本語の", ["the", "in", "ha", "o", "ing"]],
)
def test_long_words_with_batched_merges_match_reference_tokenizer(name, alphabet):
    rng = random.Random(3)
    words = [
        "".join(
            rng.choice(alphabet) * rng.choice(repeats)
            for _ in range(rng.randrange(1, 400))
        )
        for repeats in [[1], [1, 2, 3], [1] * 30 + [65, 130, 301]] * 15
    ]
    assert encoder(name).encode(pa.array(words)).to_pylist() == [
        encode_with_reference_tokenizer(word, name) for word in words
    ]


@pytest.mark.parametrize("reach", [2, 3, 5])
def test_batched_merges_match_sequential_bpe(reach):
    rng = random.Random(reach)
    for _ in range(60):
        tokens, rules = list("abc"), {}
        for _ in range(60):
            left, right = rng.choices(range(len(tokens)), k=2)
            if (
                len(merged_token := tokens[left] + tokens[right]) <= reach
                and merged_token not in tokens
            ):
                rules[left, right] = len(tokens)
                tokens.append(merged_token)
        word = [
            symbol
            for symbol in rng.choices(range(3), k=60)
            for _ in range(rng.choice([1, 1, 1, 2, 13]))
        ]
        merges = bpe.MergeTable(
            *np.array([(*pair, merged_id) for pair, merged_id in rules.items()]).T,
            reach,
        )
        actual = merges.apply(np.array(word), np.arange(len(word)) == len(word) - 1)
        while candidates := [
            (rules[pair], index)
            for index, pair in enumerate(pairwise(word))
            if pair in rules
        ]:
            merged_id, index = min(candidates)
            word[index : index + 2] = [merged_id]
        assert actual[actual >= 0].tolist() == word


def test_long_word_needs_few_merge_iterations():
    word = "".join(random.Random(1).choices(string.ascii_lowercase, k=100_000))
    with patch.object(
        bpe.MergeTable, "_rank_at", autospec=True, side_effect=bpe.MergeTable._rank_at
    ) as rank_spy:
        assert encoder(WORD_BPE).encode(pa.array([word])).to_pylist() == [
            encode_with_reference_tokenizer(word)
        ]
    assert rank_spy.call_count < 300


def test_chunk_cache_eviction_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(bpe, "REMEMBERED_BYTES", 1000)
    for text in (prose(seed, 300) for seed in range(3)):
        assert encoder(WORD_BPE).encode(pa.array([text])).to_pylist() == [
            encode_with_reference_tokenizer(text)
        ]


def test_rejects_tokenizer_that_cannot_be_chunked_at_spaces(tmp_path):
    definition = json.loads(Path(bpe.tokenizer_file(BYTE_BPE)).read_bytes())
    definition["normalizer"] = {"type": "Prepend", "prepend": "_"}
    (tmp_path / "tokenizer.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="before a space"):
        bpe.Encoder(str(tmp_path / "tokenizer.json"))


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_encodes_and_decodes_edge_cases_without_shuffle(spark, name):
    texts = [*EDGE_CASE_TEXTS, prose(1, 60_000), "ab" * 50_000, "twice", "twice"]
    ids = [*range(len(texts) - 3), None, -1, -1]
    path = bpe.tokenizer_file(name)
    decoded_df = bpe.decode_documents(
        bpe.encode_documents(documents(spark, texts, ids), path), path
    )
    expected_token_ids = [encode_with_reference_tokenizer(text, name) for text in texts]
    expected_texts = library(name).decode_batch(
        expected_token_ids, skip_special_tokens=False
    )
    assert_same_rows(decoded_df, list(zip(ids, expected_token_ids, expected_texts)))
    assert name == WORD_BPE or expected_texts == [text or "" for text in texts]
    assert "Exchange" not in get_physical_plan(decoded_df)


def test_decoding_skips_null_and_unknown_ids(spark):
    encoded_df = spark.createDataFrame(
        [(1, None), (2, [None, 320, -4, 10**6, 320])],
        "doc_id long, token_ids array<int>",
    )
    decoded_df = bpe.decode_documents(encoded_df, bpe.tokenizer_file())
    assert_same_rows(
        decoded_df.select("doc_id", "decoded"), [(1, ""), (2, "a</w> a</w>")]
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = documents(spark, [])
    path = bpe.tokenizer_file()
    assert (
        bpe.decode_documents(bpe.encode_documents(empty_df, path), path).collect() == []
    )
    assert count_tokens(empty_df, path).collect() == []


@pytest.mark.parametrize("name", [WORD_BPE, BYTE_BPE])
def test_windowed_token_counts_match_full_text_counts(spark, name):
    rng = random.Random(5)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(400))) for _ in range(300)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "ab " * 400,
        "'s" * 300,
        "<|endoftext|>" * 50,
        " " * 500,
        "e" + "\u0301" * 400,
    ]
    rows = [
        *enumerate(texts),
        (None, prose(1, 200)),
        (-1, prose(2, 200)),
        (-1, prose(2, 200)),
    ]
    ids, texts = map(list, zip(*rows))
    counts_df = count_tokens(
        documents(spark, texts, ids), bpe.tokenizer_file(name), window=61, overlap=48
    )
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(encode_with_reference_tokenizer(text, name)),
        )
        for doc_id, text in rows
    ]
    assert_same_rows(counts_df.drop("n_windows"), expected)


def test_overlap_grows_only_when_adjacent_windows_cannot_be_aligned(spark):
    base_text = prose(3, 20_000)
    texts = [base_text, base_text[:900] + "z" * 400 + base_text, "z" * 20_000]
    counts = index_by_id(
        count_tokens(
            documents(spark, texts), bpe.tokenizer_file(), window=1000, overlap=250
        )
    )
    assert [counts[doc_id].n_tokens for doc_id in range(3)] == [
        len(encode_with_reference_tokenizer(text)) for text in texts
    ]
    assert [counts[doc_id].n_windows for doc_id in range(3)] == [
        len(range(0, len(texts[0]) - 250, 1000)),
        len(range(0, len(texts[1]) - 2000, 2000)),
        1,
    ]


def test_queries_match_reference_tokenizer(spark, small_folder):
    round_trips = index_by_id(queries.bpe_round_trip(spark, small_folder))
    counts = index_by_id(queries.token_counts(spark, small_folder))
    for doc_id, text in load_texts(spark, small_folder).items():
        ids = encode_with_reference_tokenizer(text)
        decoded = library().decode(ids, skip_special_tokens=False)
        assert round_trips[doc_id] == (
            doc_id,
            len(ids),
            sha256(" ".join(map(str, ids))),
            sha256(decoded),
        )
        assert counts[doc_id][:4] == (
            doc_id,
            len(text.encode()),
            len(ids),
            len(ids) > 2048,
        )
    assert max(row.n_windows for row in counts.values()) > 1
