"""Plain Python reference implementations that share no code with the operators under test."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import xxhash


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def simhash(text, shingle_words=3):
    words = split_on_whitespace(ascii_lower(text))
    starts = range(max(len(words) - shingle_words, 0) + 1) if words else []
    hashes = [
        xxhash.xxh64(
            " ".join(words[i : i + shingle_words]).encode(), seed=42
        ).intdigest()
        for i in starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    adjacency, component_ids = defaultdict(list), {}
    for left, right in edges:
        adjacency[left].append(right)
        adjacency[right].append(left)
    for start in sorted(nodes):
        frontier = [start]
        while frontier:
            if (node := frontier.pop()) not in component_ids:
                component_ids[node] = start
                frontier += adjacency[node]
    return component_ids


def find_near_duplicate_pairs(fingerprints, max_distance):
    """Return the pairs of keys whose 64-bit fingerprints have a Hamming distance of at most `max_distance`."""
    keys = list(fingerprints)
    values = np.array([value % 2**64 for value in fingerprints.values()], np.uint64)
    return [
        (keys[i], keys[j])
        for i, j in np.argwhere(
            np.bitwise_count(values[:, None] ^ values) <= max_distance
        )
    ]


def contamination(texts, items, window_words=10):
    """Return the word count, matched word positions and matching benchmark item ids for each text."""

    def tokenize(text):
        return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text)))

    ngram_index = defaultdict(set)
    for item_id, text in items:
        if words := tokenize(text):
            for start in range(max(len(words) - window_words, 0) + 1):
                ngram_index[words[start : start + window_words]].add(item_id)
    lengths = {len(ngram) for ngram in ngram_index}
    reports = []
    for words in map(tokenize, texts):
        matched_positions, matched_ids = set(), set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := ngram_index.get(words[start : start + length]):
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids
        reports.append(
            (
                len(words),
                sorted(matched_positions),
                sorted(map(str, matched_ids - {None})),
            )
        )
    return reports


def get_retained_words(rows, min_words, keep_first):
    """Map each document id to the words that remain after removing duplicate spans."""
    texts = {
        doc_id: tuple(split_on_whitespace(text))
        for doc_id, text in sorted(rows, key=lambda row: row[0])
    }

    def iter_ngrams(words):
        return (
            words[start : start + min_words]
            for start in range(len(words) - min_words + 1)
        )

    counts = Counter(ngram for words in texts.values() for ngram in iter_ngrams(words))
    seen, retained_words = set(), {}
    for doc_id, words in texts.items():
        removed_positions = set()
        for start, ngram in enumerate(iter_ngrams(words)):
            if counts[ngram] > 1:
                if ngram in seen or not keep_first:
                    removed_positions.update(range(start, start + min_words))
                seen.add(ngram)
        retained_words[doc_id] = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
    return retained_words


def nearest(query_id, vectors, k=10):
    """Return (distance, id) pairs for the `k` nearest neighbours of `query_id` by Euclidean distance."""
    ids = list(vectors)
    matrix = np.array(list(vectors.values()), np.float64)
    distances = np.sqrt(
        ((matrix - np.array(vectors[query_id], np.float64)) ** 2).sum(axis=1)
    )
    return sorted(pair for pair in zip(distances.tolist(), ids) if pair[1] != query_id)[
        :k
    ]
