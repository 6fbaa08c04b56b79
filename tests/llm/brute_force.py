"""Brute-force reference for near-duplicate clustering, using full pairwise edit distance."""

import itertools
from collections import Counter

import numpy as np


def edit_distance(source, target) -> int:
    offsets = np.arange(len(target) + 1)
    row, target = offsets, np.array(target)
    for value in source:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (target != value))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row[-1])


def classes_by_brute_force(docs: list[tuple[int, str]]) -> dict[int, int]:
    shingles = {}
    for doc_id, text in docs:
        tokens = text.lower().split()
        shingles[doc_id] = [
            hash(tuple(tokens[i : i + 5])) for i in range(max(1, len(tokens) - 4))
        ]
    shingle_counts = {doc_id: Counter(hashes) for doc_id, hashes in shingles.items()}
    labels = {doc_id: doc_id for doc_id in shingles}
    for a, b in itertools.combinations(shingles, 2):
        if labels[a] == labels[b] or shingle_counts[a].keys().isdisjoint(
            shingle_counts[b]
        ):
            continue
        max_length = max(len(shingles[a]), len(shingles[b]))
        is_candidate = (
            5 * (shingle_counts[a] & shingle_counts[b]).total() >= 4 * max_length
        )
        if is_candidate and 5 * edit_distance(shingles[a], shingles[b]) <= max_length:
            low, high = sorted((labels[a], labels[b]))
            labels = {
                doc_id: low if label == high else label
                for doc_id, label in labels.items()
            }
    return labels
