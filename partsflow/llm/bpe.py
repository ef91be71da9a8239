"""Corpus-scale byte-pair encoding (BPE) and decoding, with token ids matching the ``tokenizers`` library.

Texts are split into chunks before spaces, and each task caches the encoding of distinct chunks. The library
handles normalization and pre-tokenization, since matching its output exactly requires its Unicode tables.
Merges are vectorised here: the symbols of all words share one flat array, and each iteration merges the
lowest-ranked pair in every word at once. Very long words merge at multiple positions per iteration.
"""

import json
import os
import re
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from partsflow.llm.arrays import lengths_to_offsets, concat_ranges
from partsflow.llm.batches import (
    binary_array,
    flatten_bytes,
    flatten_lists,
    list_array,
    map_bounded_batches,
    split_batches,
)
from partsflow.llm.documents import select_texts

DEFAULT_TOKENIZER = "word_bpe_49k.json"

# A task's cached chunks are rehashed for every batch, so use larger batches than the default.
ENCODING_PORTION_BYTES = 4 * 2**20
REMEMBERED_BYTES = 16 * 2**20
# Uncached chunks are merged in batches of this many bytes to keep the intermediate arrays small.
MERGED_BYTES = 2**17

_NO_MERGE = np.iinfo(np.int32).max
_WHITESPACE = [char.encode() for char in map(chr, range(0x3001)) if char.isspace()]
_CHUNKING_PROBE = "It's 2024,  a test :\n Été  3 4 \t(end) "


def tokenizer_file(name: str = DEFAULT_TOKENIZER) -> str:
    """Return the path to a tokenizer file in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Tokenize each row's ``text`` and return ``doc_id`` and ``token_ids``, without truncation or a shuffle.

    No BOS or EOS token is added, but special tokens that appear in the text map to their ids. Null or
    empty text yields no tokens. Duplicate rows and null ids are preserved. The tokenizer file
    only needs to exist on the driver.
    """
    encoder = Encoder(tokenizer_path)
    return map_bounded_batches(
        select_texts(docs),
        lambda batch: [batch["doc_id"], encoder.encode(batch["text"])],
        "doc_id long, token_ids array<int>",
        size=ENCODING_PORTION_BYTES,
    )


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``token_ids`` and the ``decoded`` text, including special tokens.

    A byte-level decoder reconstructs the text; without a decoder, tokens are joined with spaces.
    A null list is treated as empty, and null or out-of-vocabulary ids are skipped.
    """
    decode_table, separator = _build_decode_table(
        json.loads(Path(tokenizer_path).read_bytes())
    )

    def decode_batch(batch: pa.RecordBatch) -> list:
        ids = batch["token_ids"].flatten().fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(batch["token_ids"].value_lengths().to_numpy())
        oov_positions = np.flatnonzero((ids < 0) | (ids >= len(decode_table)))
        tokens = list_array(
            offsets - np.searchsorted(oov_positions, offsets),
            decode_table.take(np.delete(ids, oov_positions)),
        )
        return [*batch.columns, pc.binary_join(tokens, separator)]

    ids_df = encoded_df.selectExpr(
        "CAST(doc_id AS long)",
        "coalesce(CAST(token_ids AS array<int>), array()) AS token_ids",
    )
    decoded_df = map_bounded_batches(
        ids_df,
        decode_batch,
        "doc_id long, token_ids array<int>, decoded binary",
        column="token_ids",
    )
    return decoded_df.withColumn(
        "decoded", F.make_valid_utf8(F.col("decoded").cast("string"))
    )


def _build_decode_table(config: dict) -> tuple[pa.Array, bytes]:
    """Return the lookup table from token id to bytes, and the token separator."""
    decoder = (config["decoder"] or {}).get("type")
    if decoder not in (None, "ByteLevel"):
        raise ValueError(f"The decoder {decoder} is not supported")
    # Printable bytes map to themselves; the rest map to consecutive code points starting at 256.
    printable = {ord(symbol) for symbol in pre_tokenizers.ByteLevel.alphabet()}
    code_point_to_byte = dict(
        enumerate((byte for byte in range(256) if byte not in printable), start=256)
    )
    id_to_bytes = {
        token_id: (
            token.translate(code_point_to_byte).encode("latin-1", "replace")
            if decoder
            else token.encode()
        )
        for token, token_id in config["model"]["vocab"].items()
    }
    id_to_bytes |= {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    return pa.array(
        [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]
    ), (b"" if decoder else b" ")


class MergeTable:
    """BPE merge rules, stored as sorted pair keys with each pair's rank and merged token id.

    ``reach`` is an upper bound on the token length in bytes.
    """

    def __init__(
        self,
        left_ids: np.ndarray,
        right_ids: np.ndarray,
        merged_ids: np.ndarray,
        reach: int,
    ):
        rank_by_token = np.full(
            max(left_ids.max(), right_ids.max(), merged_ids.max()) + 1, -1
        )
        rank_by_token[merged_ids] = np.arange(len(merged_ids))
        if (
            np.maximum(rank_by_token[left_ids], rank_by_token[right_ids])
            >= np.arange(len(merged_ids))
        ).any():
            raise ValueError(
                "Every merge must rank after the merges that make its parts"
            )
        keys = self._key(left_ids, right_ids)
        self._ranks = np.argsort(keys).astype(np.int32)
        self._keys = keys[self._ranks]
        self._merged = merged_ids.astype(np.int32)
        self._reach = reach

    @staticmethod
    def _key(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        return left_ids.astype(np.int64) << 32 | right_ids

    def _rank_at(
        self, positions: np.ndarray, symbols: np.ndarray, is_word_end: np.ndarray
    ) -> np.ndarray:
        """Look up the merge rank of the pair starting at each position, using binary search."""
        keys = self._key(symbols[positions], symbols.take(positions + 1, mode="clip"))
        indices = np.searchsorted(self._keys, keys).clip(max=len(self._keys) - 1)
        return np.where(
            (self._keys[indices] == keys) & ~is_word_end[positions],
            self._ranks[indices],
            _NO_MERGE,
        )

    def _lowest_nearby(
        self, ranks: np.ndarray, word_starts: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Return the minimum rank around each pair, over at least ``reach`` symbols on each side within its word.

        A pair with that rank can merge independently of the rest of the word. A lower-ranked merge outside the
        window could only consume one of its symbols by producing a token longer than ``reach``, which is impossible.
        """
        n_blocks = -(-lengths // self._reach)
        block_indices = concat_ranges(np.zeros_like(lengths), n_blocks)
        block_starts = np.repeat(word_starts, n_blocks) + self._reach * block_indices
        block_min = np.minimum.reduceat(ranks, block_starts)
        non_first_blocks = np.flatnonzero(block_indices)
        window_min = block_min.copy()
        window_min[non_first_blocks] = np.minimum(
            block_min[non_first_blocks], block_min[non_first_blocks - 1]
        )
        window_min[non_first_blocks - 1] = np.minimum(
            window_min[non_first_blocks - 1], block_min[non_first_blocks]
        )
        return np.repeat(window_min, np.diff(block_starts, append=len(ranks)))

    def apply(self, symbols: np.ndarray, is_word_end: np.ndarray) -> np.ndarray:
        """Apply merges to concatenated words. Return each token id at its first symbol's position, and -1 elsewhere."""
        symbols = symbols.copy()
        is_word_end = is_word_end.copy()
        tokens = np.full(len(symbols), -1, np.int32)
        positions = np.arange(len(symbols))
        ranks = self._rank_at(positions, symbols, is_word_end)
        while len(symbols):
            word_starts = np.flatnonzero(np.roll(is_word_end, 1))
            lengths = np.diff(word_starts, append=len(symbols))
            min_ranks = np.repeat(np.minimum.reduceat(ranks, word_starts), lengths)
            is_active = min_ranks != _NO_MERGE
            finished_indices = np.flatnonzero(~is_active)
            tokens[positions[finished_indices]] = symbols[finished_indices]

            if lengths.max() > 2 * self._reach:
                min_ranks = self._lowest_nearby(ranks, word_starts, lengths)
            pairs = np.flatnonzero((ranks == min_ranks) & (ranks != _NO_MERGE))
            # For overlapping pairs, as in "aaa", merge alternate pairs, but only once the leftmost is eligible.
            run_starts = np.maximum.accumulate(
                np.where(np.diff(pairs, prepend=-2) > 1, pairs, 0)
            )
            pairs = pairs[
                ((pairs - run_starts) % 2 == 0)
                & (ranks[run_starts - 1] != ranks[pairs])
            ]
            symbols[pairs], is_word_end[pairs] = (
                self._merged[ranks[pairs]],
                is_word_end[pairs + 1],
            )
            is_active[pairs + 1] = False

            remaining = np.flatnonzero(is_active)
            symbols = symbols[remaining]
            is_word_end = is_word_end[remaining]
            positions = positions[remaining]
            ranks = ranks[remaining]
            merged_indices = np.searchsorted(remaining, pairs)
            changed_indices = np.concatenate([merged_indices - 1, merged_indices])
            ranks[changed_indices] = self._rank_at(
                changed_indices, symbols, is_word_end
            )
        return tokens


class Encoder:
    """A byte-level BPE tokenizer loaded from a ``tokenizers`` JSON file.

    Raises ``ValueError`` for other tokenizer types, or if pre-tokenized words can span spaces.
    """

    def __init__(self, tokenizer_path: str):
        config = json.loads(Path(tokenizer_path).read_bytes())
        _check_supported(config)
        hf_tokenizer = Tokenizer.from_file(tokenizer_path)
        model = config["model"]
        self._normalizer = hf_tokenizer.normalizer
        self._pre_tokenizer = hf_tokenizer.pre_tokenizer

        self._added_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added_ids, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        vocab = model["vocab"]
        alphabet = pre_tokenizers.ByteLevel.alphabet()
        # Byte symbol ids indexed by code point: row 0 within a word, row 1 at the end of a word.
        self._symbol_ids = np.zeros((2, ord(max(alphabet)) + 1), np.int32)
        for symbol in alphabet:
            end_of_word_symbol = symbol + (model["end_of_word_suffix"] or "")
            self._symbol_ids[:, ord(symbol)] = vocab[symbol], vocab[end_of_word_symbol]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        rules = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._merges = MergeTable(*np.array(rules).T, reach=max(map(len, vocab)))

        self._forget()
        probe_ids = self.encode(pa.array([_CHUNKING_PROBE]))[0].as_py()
        if (
            probe_ids
            != hf_tokenizer.encode(_CHUNKING_PROBE, add_special_tokens=False).ids
        ):
            raise ValueError(
                "The tokenizer must encode the text before a space without regard to what follows"
            )

    def _forget(self) -> None:
        self._known_chunks, self._known_ids = pa.array([], pa.large_binary()), pa.array(
            [], pa.list_(pa.int32())
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids for each text."""
        if self._known_chunks.nbytes > REMEMBERED_BYTES:
            self._forget()
        data, offsets = flatten_bytes(texts)
        boundaries = _chunk_offsets(data, offsets)
        n_cached = len(self._known_chunks)
        chunks = pa.concat_arrays(
            [self._known_chunks, binary_array(boundaries, data)]
        ).dictionary_encode()
        self._known_chunks = chunks.dictionary
        uncached_batches = split_batches(
            [pa.record_batch({"chunk": chunks.dictionary[n_cached:]})],
            "chunk",
            MERGED_BYTES,
        )
        self._known_ids = pa.concat_arrays(
            [
                self._known_ids,
                *(self._encode_chunks(batch["chunk"]) for batch in uncached_batches),
            ]
        )
        ids, chunk_offsets = flatten_lists(
            self._known_ids.take(chunks.indices[n_cached:])
        )
        return list_array(chunk_offsets[np.searchsorted(boundaries, offsets)], ids)

    def _encode_chunks(self, chunks: pa.Array) -> pa.ListArray:
        words, added_token_ids, chunk_offsets = self._split(chunks)
        word_offsets = lengths_to_offsets(
            np.fromiter(map(len, words), np.int64, len(words))
        )
        is_word_end = np.zeros(word_offsets[-1], bool)
        is_word_end[word_offsets[1:] - 1] = True
        code_points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols = self._symbol_ids[is_word_end.view(np.uint8), code_points]
        symbols[word_offsets[list(added_token_ids)]] = list(added_token_ids.values())
        tokens = self._merges.apply(symbols, is_word_end)
        positions = np.flatnonzero(tokens >= 0)
        return list_array(
            np.searchsorted(positions, word_offsets[chunk_offsets]), tokens[positions]
        )

    def _split(self, chunks: pa.Array) -> tuple[list[str], dict[int, int], list[int]]:
        """Pre-tokenize chunks. Return the words, added token ids by word index, and chunk offsets into the words."""
        normalize = self._normalizer.normalize_str if self._normalizer else str
        words = []
        added_token_ids = {}
        chunk_offsets = [0]
        for chunk in chunks.to_numpy(zero_copy_only=False):
            for part in self._added_pattern.split(chunk.decode(errors="replace")):
                if part in self._added_ids:
                    added_token_ids[len(words)] = self._added_ids[part]
                    words.append("?")
                else:
                    words += [
                        word
                        for word, _ in self._pre_tokenizer.pre_tokenize_str(
                            normalize(part)
                        )
                    ]
            chunk_offsets.append(len(words))
        return words, added_token_ids, chunk_offsets


def _check_supported(config: dict) -> None:
    model = config["model"]
    if model["type"] != "BPE" or '"ByteLevel"' not in json.dumps(
        config["pre_tokenizer"]
    ):
        raise ValueError("The tokenizer must be a BPE model over bytes")
    enabled_options = chain(
        (
            option
            for option in ("dropout", "continuing_subword_prefix", "ignore_merges")
            if model.get(option)
        ),
        (
            option
            for option in ("single_word", "lstrip", "rstrip", "normalized")
            if any(token[option] for token in config["added_tokens"])
        ),
    )
    if unsupported := ", ".join(enabled_options):
        raise ValueError(f"These tokenizer options are not supported: {unsupported}")


def _chunk_offsets(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """Return chunk offsets, splitting at text boundaries and before each space not preceded by whitespace."""
    max_whitespace_bytes = max(map(len, _WHITESPACE))
    padded = np.frombuffer(bytes(max_whitespace_bytes) + data + b" ", np.uint8)
    is_boundary = padded[max_whitespace_bytes:] == ord(" ")
    space_positions = np.flatnonzero(is_boundary)
    preceding_bytes = np.zeros(len(space_positions), np.int32)
    for length in range(1, max_whitespace_bytes + 1):
        preceding_bytes |= padded[
            space_positions + max_whitespace_bytes - length
        ].astype(np.int32) << 8 * (length - 1)
        whitespace_codes = [
            int.from_bytes(char_bytes)
            for char_bytes in _WHITESPACE
            if len(char_bytes) == length
        ]
        is_boundary[space_positions[np.isin(preceding_bytes, whitespace_codes)]] = False
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)
