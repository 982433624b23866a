"""Brute-force reference implementations of the operators."""

import base64
import re
from collections import Counter, defaultdict
from itertools import combinations
from pathlib import Path

import numpy as np
import tiktoken

from reelfolio.llm.bpe import SPLIT_PATTERN


def find_connected_components(ids, edges):
    """Return the minimum id in each row's connected component, given edges between row indices."""
    parent = list(range(len(ids)))

    def find_root(row):
        while parent[row] != row:
            parent[row] = row = parent[parent[row]]
        return row

    for a, b in edges:
        parent[find_root(a)] = find_root(b)
    components = defaultdict(list)
    for row, node_id in enumerate(ids):
        components[find_root(row)] += [] if node_id is None else [node_id]
    min_ids = {
        root: min(member_ids, default=None) for root, member_ids in components.items()
    }
    return [min_ids[find_root(row)] for row in range(len(ids))]


def shingle_set(text, width=5):
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return frozenset(b" ".join(words[start : start + width]) for start in starts)


def find_similar_pairs(shingle_sets, threshold_pct=80):
    """Return the row index pairs whose exact Jaccard similarity is at least `threshold_pct`%."""
    inverted_index = defaultdict(list)
    for row, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(row)
    overlaps = Counter()
    for rows, shingles in Counter(map(tuple, inverted_index.values())).items():
        for pair in combinations(rows, 2):
            overlaps[pair] += shingles
    return {
        (a, b)
        for (a, b), overlap in overlaps.items()
        if 100 * overlap
        >= threshold_pct * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    }


def compute_contamination(texts, benchmark_items, width=10):
    """Yield each text's word count, contaminated word count and matching benchmark item ids."""

    def tokenize(text):
        return tuple(
            re.findall(
                rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
            )
        )

    ngram_index = defaultdict(set)
    for item_id, text in benchmark_items:
        words = tokenize(text)
        for start in range(max(len(words) - width + 1, 1) if words else 0):
            ngram_index[words[start : start + width]].add(item_id)
    lengths = {len(ngram) for ngram in ngram_index}
    for words in map(tokenize, texts):
        matched_positions, matched_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in ngram_index:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= ngram_index[words[start : start + length]]
        yield len(words), len(matched_positions), sorted(map(str, matched_ids - {None}))


def find_base_pii_spans(text):
    """Return `(kind, start, end)` for each email, IP address, card number and phone number."""

    def extract_digits(value):
        return [int(char) for char in value if char.isdigit()]

    def is_valid_card(value):
        luhn_table = [0, 2, 4, 6, 8, 1, 3, 5, 7, 9]
        checksum = sum(
            luhn_table[d] if i % 2 else d
            for i, d in enumerate(reversed(extract_digits(value)))
        )
        return 16 <= len(extract_digits(value)) <= 19 and checksum % 10 == 0

    detectors = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        (
            "ip",
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        ("card", r"[0-9]([\x20-]?[0-9])+", is_valid_card),
        (
            "phone",
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    ]
    return [
        (kind, *match.span())
        for kind, pattern, is_valid in detectors
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def read_ranks(path):
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def build_tiktoken_encoder(ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoding.encode_ordinary


def find_vector_duplicates(rows, threshold=0.98):
    """Return `(vec_id, n_links, component_id, kept)` for each `(vec_id, embedding, label)` row."""
    groups, edges = defaultdict(list), []
    for row, (_, vector, label) in enumerate(rows):
        if label is not None and vector and None not in vector:
            if np.isfinite(vector).all() and any(vector):
                groups[label, len(vector)].append(row)
    for members in groups.values():
        matrix = np.array([rows[row][1] for row in members], np.float64)
        squared_norms = (matrix * matrix).sum(axis=1)
        adjacency = np.triu(
            matrix @ matrix.T / np.sqrt(np.outer(squared_norms, squared_norms))
            >= threshold,
            1,
        )
        edges += [(members[a], members[b]) for a, b in zip(*np.nonzero(adjacency))]
    ids = [row[0] for row in rows]
    degrees = Counter(row for edge in edges for row in edge)
    component_ids = find_connected_components(ids, edges)
    return [
        (vec_id, degrees[row], component_ids[row], vec_id == component_ids[row])
        for row, vec_id in enumerate(ids)
    ]
