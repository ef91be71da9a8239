"""Exact token counting, with large documents distributed across tasks.

A large document is split into overlapping windows that are encoded independently, with token offsets
computed in the overlaps. Tokens near a window boundary are unreliable, so adjacent windows are merged at
an alignment point (*landmark*): a word in the overlap that has the same position and token ids in both
windows and is a safe distance from both boundaries.

The merge is exact. The first window starts at the beginning of the document, so its tokens are correct
up to the landmark. Tokenization from the start of a word does not depend on the preceding text, and BPE
merges never cross word boundaries. The second window is therefore correct from the landmark onward, and
so on by induction. If an overlap has no landmark, for example inside one very long word, the document
is retried with wider overlaps, in the worst case until it fits in a single window.
"""

import re
from dataclasses import dataclass
from functools import reduce
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Encoding, Tokenizer

from partsflow.llm.arrays import run_start_mask
from partsflow.llm.batches import map_bounded_batches
from partsflow.llm.bpe import ENCODING_PORTION_BYTES, Encoder
from partsflow.llm.documents import select_texts
from partsflow.operators.joins import spread
from partsflow.sources.scratch import Scratch

OVERLAP_GROWTH_FACTOR = 8

# Offsets cost several times as much as ids, so compute them only for the encoder chunks that cover an overlap.
_NEXT_CHUNK = re.compile(r"(?<=\S) ")
_WHOLE_CHUNKS = re.compile(r"(.*\S(?= ))?", re.DOTALL)


def count_tokens(
    docs: DataFrame, tokenizer_path: str, window: int = 16_384, overlap: int = 128
) -> DataFrame:
    """Count the tokens in each row's ``text``, returning ``doc_id``, ``n_bytes``, ``n_tokens`` and ``n_windows``.

    Windows start every ``window`` characters and extend ``overlap`` characters into the next. Neither
    setting affects the token count. A text of at most ``window`` bytes is counted as a single window
    without a shuffle. BOS and EOS tokens are not counted. Null or empty text has zero tokens.
    Duplicate rows and null ids are preserved.
    """
    if not 0 < overlap <= window:
        raise ValueError("The overlap must be positive and no larger than the window")
    encoder = Encoder(tokenizer_path)
    texts = select_texts(docs).withColumn("n_bytes", F.length("text").cast("long"))
    counts = [
        map_bounded_batches(
            texts.filter(F.col("n_bytes") <= window),
            lambda batch: [
                batch["doc_id"],
                batch["n_bytes"],
                encoder.encode(batch["text"]).value_lengths(),
            ],
            "doc_id long, n_bytes long, n_tokens long",
            size=ENCODING_PORTION_BYTES,
        ).withColumn("n_windows", F.lit(1).cast("long"))
    ]
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    with Scratch(docs.sparkSession) as scratch:
        large_texts = texts.filter(F.col("n_bytes") > window)
        pending = scratch.store(
            large_texts.withColumn("row", F.monotonically_increasing_id())
        )
        while not pending.isEmpty():
            window_encoder = _Windows(
                encoder, tokenizer_json, max(window, overlap), overlap
            )
            merged_counts = scratch.keep(
                _merge_window_counts(_encode_windows(pending, window_encoder))
            )
            counts.append(merged_counts.filter("aligned").select(*counts[0].columns))
            unaligned = merged_counts.filter("NOT aligned")
            if unaligned.isEmpty():
                break
            pending, overlap = (
                scratch.store(pending.join(unaligned, "row", "left_semi")),
                overlap * OVERLAP_GROWTH_FACTOR,
            )
    return reduce(DataFrame.union, counts)


def _encode_windows(texts: DataFrame, window_encoder: "_Windows") -> DataFrame:
    """Return one row per window with its ``n_tokens`` and the candidate landmarks in its two overlaps.

    ``head`` maps each candidate in the leading overlap to the number of tokens before it. ``tail`` maps
    each candidate in the trailing overlap to the number of tokens from it to the end of the window.
    """
    base_schema = "row long, doc_id long, n_bytes long, begin long"
    windows = spread(
        map_bounded_batches(texts, window_encoder.cut, f"{base_schema}, text string"),
        "row",
        "begin",
    )
    return map_bounded_batches(
        windows,
        window_encoder.encode,
        f"{base_schema}, n_tokens long, head map<string, int>, tail map<string, int>",
    )


@dataclass
class _Windows:
    encoder: Encoder
    definition: str
    stride: int
    overlap: int
    _tokenizer: Tokenizer | None = None

    def cut(self, batch: pa.RecordBatch) -> list:
        texts = (text.decode(errors="replace") for text in batch["text"].to_pylist())
        windows = [
            (row_index, start, text[start : start + self.stride + self.overlap])
            for row_index, text in enumerate(texts)
            for start in range(0, max(len(text) - self.overlap, 1), self.stride)
        ]
        row_indices, starts, window_texts = map(list, zip(*windows))
        return [
            *batch.select(["row", "doc_id", "n_bytes"]).take(row_indices).columns,
            starts,
            window_texts,
        ]

    def encode(self, batch: pa.RecordBatch) -> list:
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self.definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        n_tokens = self.encoder.encode(batch["text"]).value_lengths()
        texts = batch["text"].to_pylist()
        overlaps = [
            [self._head(text) for text in texts],
            [self._tail(text) for text in texts],
        ]
        return [
            *batch.select(["row", "doc_id", "n_bytes", "begin"]).columns,
            n_tokens,
            *overlaps,
        ]

    def _head(self, text: str) -> list[tuple[str, int]]:
        next_chunk = _NEXT_CHUNK.search(text, self.overlap)
        encoding = self._tokenizer.encode(
            text[: next_chunk.start()] if next_chunk else text, add_special_tokens=False
        )
        return self._landmarks(encoding, 0)

    def _tail(self, text: str) -> list[tuple[str, int]]:
        tail_start = _WHOLE_CHUNKS.match(text, 0, self.stride + 1).end()
        encoding = self._tokenizer.encode(text[tail_start:], add_special_tokens=False)
        return [
            (key, len(encoding) - token_start)
            for key, token_start in self._landmarks(encoding, self.stride - tail_start)
        ]

    def _landmarks(
        self, encoding: Encoding, overlap_start: int
    ) -> list[tuple[str, int]]:
        """Return ``(key, preceding token count)`` for each word safely inside the overlap at ``overlap_start``.

        The key combines the word's position and token ids. The first and last words are skipped because
        they may be truncated. Words that start inside a character are also skipped; this happens when
        normalization expands one character into two.
        """
        # A special token split by a window boundary is tokenized as ordinary words, so exclude landmarks that close.
        margin = max(
            (
                len(token.content)
                for token in self._tokenizer.get_added_tokens_decoder().values()
            ),
            default=1,
        )
        ids = encoding.ids
        offsets = encoding.offsets
        landmarks = []
        for token_start, token_end in pairwise(
            np.flatnonzero(run_start_mask(np.array(encoding.word_ids)))[1:].tolist()
        ):
            start = offsets[token_start][0] - overlap_start
            end = offsets[token_end - 1][1] - overlap_start
            if (
                margin <= start < end <= self.overlap - margin
                and offsets[token_start - 1][1] <= offsets[token_start][0]
            ):
                landmarks.append(
                    (f"{start} {end} {ids[token_start:token_end]}", token_start)
                )
        return landmarks


def _merge_window_counts(windows: DataFrame) -> DataFrame:
    """Sum each document's tokens without double-counting overlaps, and flag whether all its windows ``aligned``."""
    overlaps = windows.withColumn(
        "tail", F.lag("tail").over(Window.partitionBy("row").orderBy("begin"))
    )
    overlaps = overlaps.withColumn(
        "landmark", F.expr("get(array_intersect(map_keys(tail), map_keys(head)), 0)")
    )
    return overlaps.groupBy("row", "doc_id", "n_bytes").agg(
        F.expr(
            "sum(n_tokens - coalesce(tail[landmark] + head[landmark], 0)) AS n_tokens"
        ),
        F.expr("count(*) AS n_windows"),
        F.expr("bool_and(begin = 0 OR landmark IS NOT NULL) AS aligned"),
    )
