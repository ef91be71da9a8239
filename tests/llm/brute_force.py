"""Brute-force reference implementations of the operators."""

import math
import re
from collections import Counter
from collections.abc import Iterable
from itertools import combinations


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text))


def find_connected_components(
    ids: Iterable[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    component_ids = {node: node for node in ids}
    while unmerged_edges := [
        edge for edge in edges if component_ids[edge[0]] != component_ids[edge[1]]
    ]:
        for left, right in unmerged_edges:
            component_ids[left] = component_ids[right] = min(
                component_ids[left], component_ids[right]
            )
    return component_ids


def near_copy_classes(texts: dict[int, str | None]) -> dict[int, tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        tokens = words(text)
        shingles[doc_id] = {
            tuple(tokens[start : start + 5])
            for start in range(max(len(tokens) - 4, min(len(tokens), 1)))
        }
    edges = [
        (left, right)
        for left, right in combinations(shingles, 2)
        if (overlap := len(shingles[left] & shingles[right]))
        and 100 * overlap >= 75 * len(shingles[left] | shingles[right])
    ]
    return {
        doc: (doc, len(shingles[doc]), root, doc == root)
        for doc, root in find_connected_components(shingles, edges).items()
    }


def remove_duplicate_spans(
    texts: Iterable[str | None], window: int
) -> list[tuple[list[tuple[int, int]], bytes]]:
    """Return the duplicate byte spans and remaining bytes of each text, processing texts in order."""
    seen, results = set(), []
    for data in ((text or "").encode() for text in texts):
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        remaining_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results.append(
            (
                [match.span() for match in re.finditer(b"x+", duplicate_mask)],
                remaining_bytes,
            )
        )
    return results


def search_top_k(
    docs: list[tuple[int, str | None]], queries: list[tuple[int, str | None]], k: int
) -> list[tuple]:
    doc_term_counts = [(doc_id, Counter(terms(text))) for doc_id, text in docs]
    doc_freq = Counter(term for _, term_freq in doc_term_counts for term in term_freq)
    avg_doc_length = sum(term_freq.total() for _, term_freq in doc_term_counts) / len(
        docs
    )
    hits = []
    for query_id, text in queries:
        query_terms, scored = set(terms(text)), []
        for doc_id, term_freq in doc_term_counts:
            saturation = 1.2 * (0.25 + 0.75 * term_freq.total() / avg_doc_length)
            score = math.fsum(
                math.log((len(docs) + 1) / (doc_freq[term] + 0.5))
                * term_freq[term]
                * 2.2
                / (term_freq[term] + saturation)
                for term in query_terms & term_freq.keys()
            )
            scored += [(-score, doc_id)] * (score > 0)
        hits += [
            (query_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(sorted(scored)[:k], start=1)
        ]
    return hits


def compute_mix_targets(
    sizes: dict, weights: dict, budget: float, max_copies: int
) -> dict:
    targets, remaining_budget, uncapped = {}, budget * sum(sizes.values()), set(sizes)
    while uncapped:
        shares = {
            source: remaining_budget
            * weights[source]
            / sum(weights[other] for other in uncapped)
            for source in uncapped
        }
        capped = {
            source: max_copies * sizes[source]
            for source in uncapped
            if shares[source] > max_copies * sizes[source]
        }
        if not capped:
            return targets | shares
        targets, remaining_budget, uncapped = (
            targets | capped,
            remaining_budget - sum(capped.values()),
            uncapped - set(capped),
        )
    return targets
