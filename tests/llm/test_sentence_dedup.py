import random

from partsflow.llm import queries
from partsflow.llm.sentence_dedup import (
    remove_repeated_sentences,
    deduplicate_sentences,
)
from tests.comparison import assert_same_rows
from tests.llm.samples import EDGE_CASE_TEXTS, index_by_id, documents, prose, load_texts


def test_removes_sentences_in_duplicate_spans_meeting_minimum_length(spark):
    rng = random.Random(2)
    sentence_pool = [
        "Yes.",
        "No!",
        'He said "why?"',
        "A line without a stop\n",
        "The pump is worn.",
        "Replace the seal first.",
    ]
    texts = [rng.choices(sentence_pool, k=rng.randrange(12)) for _ in range(80)]
    seen, expected = set(), []
    for sentences in texts:
        removed_indices = set()
        for start in range(len(sentences)):
            for end in range(start + 3, len(sentences) + 1):
                span_text = "".join("".join(sentences[start:end]).split())
                if span_text in seen and len(span_text) >= 40:
                    removed_indices.update(range(start, end))
                seen.add(span_text)
        expected.append(
            "".join(
                f"{sentence} "
                for index, sentence in enumerate(sentences)
                if index not in removed_indices
            )
        )
    docs_df = documents(
        spark,
        ["".join(f"{sentence} " for sentence in sentences) for sentences in texts],
    )
    result_df = remove_repeated_sentences(docs_df, min_sentences=3, min_bytes=40)
    assert_same_rows(result_df.select("doc_id", "text"), list(enumerate(expected)))


def test_detects_duplicate_passages_mid_sentence_and_preserves_other_text(spark):
    passages = [prose(seed, 51 + seed % 30) for seed in range(1000, 1200)]
    passages += [
        passage.replace(".", "").replace(",", "").upper() for passage in passages[:50]
    ]
    texts = [
        f"{prose(seed, 40)} {passage} {prose(seed + 5000, 40)}"
        for seed, passage in enumerate(passages * 2)
    ]
    results_by_id = index_by_id(remove_repeated_sentences(documents(spark, texts)))
    for index, passage in enumerate(passages):
        first = results_by_id[index]
        second = results_by_id[index + len(passages)]
        assert first.text == texts[index]
        assert passage not in second.text
        for start, end in second.removed:
            assert (
                texts[second.doc_id].encode()[start:end].decode().strip() in first.text
            )


def test_handles_edge_case_rows(spark):
    passage = prose(1, 60) + "."
    long_text = prose(2, 200_000) + "."
    japanese_text = "今日は晴れていて気持ちがいいですね。明日は朝から雨が降るそうです！傘はありますか？"
    rows = [
        *((doc_id, text, text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)),
        (20, passage, passage),
        (20, passage, passage),
        (21, " " + passage.replace(" ", "  "), " "),
        (None, f"{passage}\nOwn words.", "Own words."),
        (22, long_text, long_text),
        (23, f"Own start. {long_text}", "Own start. "),
        (24, f"{japanese_text}{japanese_text}終わり", f"{japanese_text}終わり"),
    ]
    ids, texts, _ = map(list, zip(*rows))
    docs_df = documents(spark, texts, ids)
    result_df = remove_repeated_sentences(docs_df)
    assert_same_rows(
        result_df.select("doc_id", "text"),
        [(doc_id, expected_text or "") for doc_id, _, expected_text in rows],
    )
    deduplicated_df = deduplicate_sentences(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [
        (doc_id, expected_text, "extra")
        for doc_id, _, expected_text in rows
        if doc_id != 21
    ]
    assert_same_rows(deduplicated_df.select("doc_id", "text", "removed"), expected)


def test_handles_empty_input_and_blank_texts(spark):
    assert remove_repeated_sentences(documents(spark, [])).collect() == []
    assert_same_rows(
        remove_repeated_sentences(documents(spark, [None, " "])),
        [(0, "", 0, []), (1, " ", 1, [])],
    )


def test_repeated_sentences_query_empties_duplicates_and_preserves_unique_text(
    spark, small_folder
):
    results_by_id = index_by_id(queries.repeated_sentences(spark, small_folder))
    seen_texts = []
    for doc_id, text in load_texts(spark, small_folder).items():
        row = results_by_id[doc_id]
        assert (
            row.n_bytes == len(text.encode()) == len(row.text.encode()) + row.n_removed
        )
        assert row.text == "" or text not in seen_texts or len(text) < 300
        assert set(text.split()) - set(row.text.split()) <= set(
            " ".join(seen_texts).split()
        )
        seen_texts.append(text)
