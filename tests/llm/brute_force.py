"""Brute-force reference implementations used to verify the operators."""

import re
from collections import Counter
from collections.abc import Sequence
from itertools import groupby

import numpy as np
import xxhash


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def removed_spans(
    texts: Sequence[Sequence], window: int
) -> list[list[tuple[int, int]]]:
    """Return each text's maximal spans covered by duplicate n-grams of length `window`."""
    ngram_counts = Counter(
        t[i : i + window] for t in texts for i in range(len(t) - window + 1)
    )
    result = []
    for text in texts:
        spans: list[tuple[int, int]] = []
        for i in range(len(text) - window + 1):
            if ngram_counts[text[i : i + window]] > 1:
                start = spans.pop()[0] if spans and spans[-1][1] >= i else i
                spans.append((start, i + window))
        result.append(spans)
    return result


def remove_spans(text: Sequence, spans: Sequence[tuple[int, int]]) -> Sequence:
    for start, end in reversed(spans):
        text = text[:start] + text[end:]
    return text


def simhash(text: str | None, shingle_size: int = 3) -> int:
    tokens = [word.encode().lower() for word in words(text)]
    offsets = range(max(len(tokens) - shingle_size + 1, 1)) if tokens else ()
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(tokens[i : i + shingle_size]), 42)
        for i in offsets
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))


def connected_components(nodes: Sequence, edges: Sequence[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            parent[node] = node = parent[parent[node]]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def hamming_pairs(fingerprints: dict, radius: int) -> list[tuple]:
    items = list(fingerprints.items())
    return [
        (a, b)
        for a, x in items
        for b, y in items
        if ((x ^ y) % 2**64).bit_count() <= radius
    ]


def top_k(
    vectors: dict[int, np.ndarray], query_ids: Sequence[int], k: int, score_fn
) -> list[tuple]:
    """Return each query's top `k` neighbors as (query id, rank, neighbor id, score) tuples."""
    result = []
    for query_id in sorted(query_ids):
        ranked = sorted(
            (-score_fn(vectors[query_id], v), n)
            for n, v in vectors.items()
            if n != query_id
        )
        result += [
            (query_id, rank, n, -neg_score)
            for rank, (neg_score, n) in enumerate(ranked[:k], start=1)
        ]
    return result


def integer_product(a: np.ndarray, b: np.ndarray) -> int:
    return int(np.floor(64 * a).astype(np.int64) @ np.floor(64 * b).astype(np.int64))


def cosine(a: np.ndarray, b: np.ndarray) -> float:
    return float(a @ b / np.sqrt(a @ a) / np.sqrt(b @ b))


def allocate_budget(sizes: dict, weights: dict, budget: float, max_copies: int) -> dict:
    """Allocate the budget by weight, cap sources at `max_copies`, and redistribute the excess."""
    capped: dict = {}
    while True:
        remaining_budget = budget * sum(sizes.values()) - sum(capped.values())
        remaining_weight = sum(
            w for source, w in weights.items() if source not in capped
        )
        shares = {
            s: remaining_budget * w / remaining_weight
            for s, w in weights.items()
            if s not in capped
        }
        newly_capped = {
            s: max_copies * sizes[s]
            for s in shares
            if shares[s] > max_copies * sizes[s]
        }
        if not newly_capped:
            return capped | shares
        capped |= newly_capped


def group_by_key(rows: Sequence, key) -> dict:
    sorted_rows = sorted(rows, key=lambda row: repr(key(row)))
    return {value: list(group) for value, group in groupby(sorted_rows, key)}
