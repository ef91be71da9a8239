"""Vectorized word splitting for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from partsflow.llm.arrays import lengths_to_offsets
from partsflow.llm.batches import binary_array

_BYTES = [bytes([value]) for value in range(256)]

# Tables for bytes.translate that map every delimiter byte to a space. Lowercasing applies only to A-Z.
NON_SPACE = b"".join(b" " if byte.isspace() else byte for byte in _BYTES)
NON_SPACE_LOWER = NON_SPACE.lower()
ALPHANUMERIC_LOWER = b"".join(
    byte if byte.isalnum() or not byte.isascii() else b" " for byte in _BYTES
).lower()


class Words(NamedTuple):
    """Flattened words of a batch of texts, with each word's byte offset and each text's word offset."""

    values: pa.LargeBinaryArray
    starts: np.ndarray
    offsets: np.ndarray


def split_words(data: bytes, offsets: np.ndarray, translation_table: bytes) -> Words:
    """Split the texts concatenated in ``data`` into words. Words never cross text boundaries."""
    data = data.translate(translation_table)
    in_word = np.frombuffer(b" " + data + b" ", np.uint8) != ord(" ")
    prev_in_word = in_word[:-1]
    next_in_word = in_word[1:]
    is_boundary = prev_in_word != next_in_word
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary & next_in_word)
    ends = np.flatnonzero(is_boundary & prev_in_word)
    values = binary_array(lengths_to_offsets(ends - starts), data.translate(None, b" "))
    return Words(values, starts, np.searchsorted(starts, offsets))


def tokenize_text(text: str, translation_table: bytes) -> list[bytes]:
    return text.encode().translate(translation_table).split()
