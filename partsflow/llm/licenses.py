"""Licence notice detection using automata compiled from templates.

A template is text with markup modelled on the SPDX licence list:

- ``<<beginOptional>> ... <<endOptional>>`` marks an optional section. These can be nested.
- ``<<var;name="holder";match=".{1,8}">>`` matches any one to eight words.
- ``<<var;name="verb";match="licensed|made available">>`` matches one of the alternatives.

All other words are required and must appear consecutively. A word is a run of ASCII letters,
digits and non-ASCII characters with A-Z lower-cased, so whitespace and punctuation are ignored.
"""

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partsflow.llm.arrays import find_sequence_indices, concat_ranges, run_start_mask
from partsflow.llm.batches import flatten_bytes, list_array, map_bounded_batches
from partsflow.llm.documents import select_texts
from partsflow.llm.license_templates import NOTICES, PHRASES, LicenseTemplate
from partsflow.llm.words import ALPHANUMERIC_LOWER, Words, split_words, tokenize_text

_TAG = re.compile(r"<<(.*?)>>", re.DOTALL)
_VARIABLE = re.compile(r'var;.*\bmatch="([^"]*)".*', re.DOTALL)
_ANY_WORDS = re.compile(r"\.\{(\d+),(\d+)\}")

_MATCH_ARRAY_TYPE = "array<struct<label: string, first_word: long, n_words: long>>"

_START_STATE = 0
_NO_TEMPLATE = -1
# Wildcard and out-of-vocabulary symbols. Vocabulary words are numbered from 0.
_ANY, _OTHER = -1, -2


def scan_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = (*PHRASES, *NOTICES)
) -> DataFrame:
    """Find all licence template matches in the ``text`` of each row.

    Returns ``doc_id``, ``n_words``, the ``matches`` ordered by their first word (zero-based),
    their distinct sorted ``labels``, and ``score``, the fraction of words covered by a match: near
    1 for a licence file, near 0 for a text with only a licence footer.

    Rows are scanned independently without a shuffle, so duplicate rows and null ids are preserved.
    A null or empty text has no matches and scores 0. Matches of different templates may overlap.
    When matches of the same template start or end at the same word, only the longest is reported.
    """
    automaton = compile_templates(templates)

    def scan_batch(batch: pa.RecordBatch) -> list:
        words = split_words(*flatten_bytes(batch["text"]), ALPHANUMERIC_LOWER)
        starts, ends, labels = automaton.find(words)
        first_words = (
            starts - words.offsets[find_sequence_indices(starts, words.offsets)]
        )
        matches = pa.StructArray.from_arrays(
            [labels, first_words, ends - starts], ["label", "first_word", "n_words"]
        )
        n_covered = np.diff(
            np.searchsorted(
                np.unique(concat_ranges(starts, ends - starts)), words.offsets
            )
        )
        n_words = np.diff(words.offsets)
        matches_per_doc = list_array(np.searchsorted(starts, words.offsets), matches)
        return [
            batch["doc_id"],
            n_words,
            matches_per_doc,
            n_covered / np.maximum(n_words, 1),
        ]

    scanned = map_bounded_batches(
        select_texts(docs),
        scan_batch,
        f"doc_id long, n_words long, matches {_MATCH_ARRAY_TYPE}, score double",
    )
    return scanned.withColumn(
        "labels", F.expr("array_sort(array_distinct(matches.label))")
    )


@dataclass(frozen=True)
class TokenAutomaton:
    """A word-level nondeterministic finite automaton (NFA) for all templates. Edges are sorted by state and symbol."""

    vocabulary: pa.Array
    edge_keys: np.ndarray
    edge_targets: np.ndarray
    accepted_template: np.ndarray
    labels: pa.Array

    def find(self, words: Words) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return the start word index, exclusive end index and label of each match, ordered by start.

        Matching starts at every word that can begin a template, and all partial matches advance one word at a time.
        """
        symbols = (
            pc.index_in(words.values, self.vocabulary).fill_null(_OTHER).to_numpy()
        )
        starts = np.arange(len(symbols))
        states = np.full(len(starts), _START_STATE)
        matches, length = [np.zeros((3, 0), np.int64)], 0
        while len(starts):
            starts, states = self._advance(starts, states, symbols[starts + length])
            length += 1
            template_ids = self.accepted_template[states]
            matches.append(
                np.stack([starts, starts + length, template_ids])[
                    :, template_ids != _NO_TEMPLATE
                ]
            )
            within_text = (
                starts + length
                < words.offsets[find_sequence_indices(starts, words.offsets) + 1]
            )
            starts = starts[within_text]
            states = states[within_text]
        starts, ends, template_ids = _keep_longest_matches(np.hstack(matches))
        return starts, ends, self.labels.take(template_ids)

    def _advance(
        self, starts: np.ndarray, states: np.ndarray, symbols: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        n_states = len(self.accepted_template)
        successors = []
        for keys in (_edge_key(states, symbols), _edge_key(states, _ANY)):
            first_edge = np.searchsorted(self.edge_keys, keys)
            active = np.flatnonzero(
                self.edge_keys.take(first_edge, mode="clip") == keys
            )
            counts = (
                np.searchsorted(self.edge_keys, keys[active], side="right")
                - first_edge[active]
            )
            successors.append(
                np.repeat(starts[active], counts) * n_states
                + self.edge_targets[concat_ranges(first_edge[active], counts)]
            )
        return np.divmod(np.unique(np.concatenate(successors)), n_states)


def _edge_key(state: np.ndarray, symbol: np.ndarray | int) -> np.ndarray:
    return (state << 32) + symbol


def _keep_longest_matches(matches: np.ndarray) -> np.ndarray:
    """Keep the longest of a template's matches that share a start or end. Array rows are start, end and template id."""
    for boundary_row in (1, 0):
        matches = matches[
            :, np.lexsort([matches[0] - matches[1], matches[2], matches[boundary_row]])
        ]
        matches = matches[:, run_start_mask(matches[boundary_row], matches[2])]
    return matches


def compile_templates(templates: Sequence[LicenseTemplate]) -> TokenAutomaton:
    """Compile templates into an NFA. Raises ``ValueError`` for invalid markup or a template that matches empty text."""
    if not templates:
        raise ValueError("At least one template is needed")
    builder = _AutomatonBuilder()
    accepting_states = [builder.add_template(template.markup) for template in templates]
    accepted_template = np.full(builder.n_states, _NO_TEMPLATE)
    for template_id, states in enumerate(accepting_states):
        accepted_template[list(states)] = template_id
    sources, symbols, targets = np.array(sorted(builder.edges)).T
    return TokenAutomaton(
        pa.array(list(builder.symbols), pa.large_binary()),
        _edge_key(sources, symbols),
        targets,
        accepted_template,
        pa.array([template.label for template in templates]),
    )


class _AutomatonBuilder:
    """Builds an NFA without epsilon transitions: each word adds an edge from every state that can precede it."""

    def __init__(self) -> None:
        self.symbols: dict[bytes, int] = {}
        self.edges: list[tuple[int, int, int]] = []
        self.n_states = 1

    def add_template(self, markup: str) -> set[int]:
        literal, *rest = _TAG.split(markup)
        states = self._add_wording({_START_STATE}, literal)
        optional_stack = []
        for tag, literal in zip(rest[::2], rest[1::2]):
            if tag == "beginOptional":
                optional_stack.append(states)
            elif tag == "endOptional" and optional_stack:
                states = states | optional_stack.pop()
            elif variable := _VARIABLE.fullmatch(tag):
                states = self._add_replaceable(states, variable[1])
            else:
                raise ValueError(f"Unexpected <<{tag}>> in the template {markup!r}")
            states = self._add_wording(states, literal)
        if optional_stack:
            raise ValueError(
                f"An optional region is left open in the template {markup!r}"
            )
        if _START_STATE in states:
            raise ValueError(f"The template {markup!r} has no mandatory wording")
        return states

    def _add_replaceable(self, states: set[int], pattern: str) -> set[int]:
        if bounds := _ANY_WORDS.fullmatch(pattern):
            states_by_length = [states]
            for _ in range(int(bounds[2])):
                states_by_length.append(self._add_step(states_by_length[-1], _ANY))
            return set().union(*states_by_length[int(bounds[1]) :])
        if set(pattern) & set("*+?[]{}()\\"):
            raise ValueError(
                f"{pattern!r} is neither .{{least,most}} nor wordings between vertical bars"
            )
        return set().union(
            *(
                self._add_wording(states, alternative)
                for alternative in pattern.split("|")
            )
        )

    def _add_wording(self, states: set[int], literal: str) -> set[int]:
        for word in tokenize_text(literal, ALPHANUMERIC_LOWER):
            states = self._add_step(
                states, self.symbols.setdefault(word, len(self.symbols))
            )
        return states

    def _add_step(self, states: Iterable[int], symbol: int) -> set[int]:
        self.edges += [(state, symbol, self.n_states) for state in states]
        self.n_states += 1
        return {self.n_states - 1}
