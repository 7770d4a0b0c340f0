"""Simple single-machine reference implementations of the features and models, used to verify the jobs."""

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np

from tests.tables import read_rows


def tokens(text: str | None) -> list[str]:
    return [token.lower() for token in re.findall("[A-Za-z]+", text or "")]


def parse_year(review_time: str | None) -> int | None:
    match = re.search(r"[0-9]{4}\Z", review_time or "")
    return int(match[0]) or None if match else None


def is_rated(row: dict) -> bool:
    return row["overall"] is not None and math.isfinite(row["overall"])


def bucket(word: str) -> int:
    """Return the word's hash bucket: MurmurHash3 (x86, 32-bit, seed 42) modulo 2^20."""

    def rotate_left(value: int, bits: int) -> int:
        value %= 2**32
        return (value << bits | value >> (32 - bits)) % 2**32

    state = 42
    for start in range(0, len(word), 4):
        block = word[start : start + 4].encode()
        state ^= (
            rotate_left(int.from_bytes(block, "little") * 0xCC9E2D51, 15)
            * 0x1B873593
            % 2**32
        )
        if len(block) == 4:
            state = (rotate_left(state, 13) * 5 + 0xE6546B64) % 2**32
    state ^= len(word)
    for shift, factor in (16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1):
        state = (state ^ state >> shift) * factor % 2**32
    return state % 2**20


def word_vectors(folder: str) -> dict[str, np.ndarray]:
    return {
        row["word"]: np.array(row["vector"])
        for row in read_rows(folder, "word_vectors")
    }


def count_corpus_words(folder: str) -> Counter:
    return Counter(
        word
        for row in read_rows(folder, "review_corpus")
        for word in tokens(row["review_text"])
    )


@dataclass
class Examples:
    """Dense features for reviews with a valid year and rating; `columns` holds the feature ids."""

    x: np.ndarray
    y: np.ndarray
    years: np.ndarray
    columns: list[int]

    def split(self, cutoff_year: int = 2014) -> tuple["Examples", "Examples"]:
        masks = self.years < cutoff_year, self.years >= cutoff_year
        return tuple(
            Examples(self.x[mask], self.y[mask], self.years[mask], self.columns)
            for mask in masks
        )

    def rmse(self, weights: np.ndarray) -> float:
        return float(np.sqrt(np.mean((self.x @ weights - self.y) ** 2)))


def _build_examples(folder: str, featurize) -> Examples:
    reviews = [
        row
        for row in read_rows(folder, "reviews")
        if is_rated(row) and parse_year(row["review_time"])
    ]
    featurized = [(row, featurize(tokens(row["review_text"]))) for row in reviews]
    featurized = [
        (row, features) for row, features in featurized if features is not None
    ]
    columns = sorted({column for _, features in featurized for column in features})
    return Examples(
        np.array(
            [
                [features.get(column, 0.0) for column in columns]
                for _, features in featurized
            ]
        ),
        np.array([row["overall"] for row, _ in featurized]),
        np.array([parse_year(row["review_time"]) for row, _ in featurized]),
        columns,
    )


def build_tfidf_examples(folder: str, unit: bool) -> Examples:
    stop_words = {row["word"] for row in read_rows(folder, "stop_words")}
    texts = [tokens(row["review_text"]) for row in read_rows(folder, "reviews")]
    doc_freq = Counter(
        index
        for words in texts
        for index in {bucket(word) for word in set(words) - stop_words}
    )

    def featurize(words):
        counts = Counter(bucket(word) for word in words if word not in stop_words)
        tfidf = {
            index: count * math.log((len(texts) + 1) / (doc_freq[index] + 1))
            for index, count in counts.items()
        }
        norm = math.hypot(*tfidf.values()) if unit else 1
        return {index: value / (norm or 1) for index, value in tfidf.items()}

    return _build_examples(folder, featurize)


def mean_vector(words: list[str], vectors: dict[str, np.ndarray]) -> np.ndarray | None:
    known_vectors = [vectors[word] for word in words if word in vectors]
    return np.mean(known_vectors, axis=0) if known_vectors else None


def build_embedding_examples(folder: str, vectors: dict[str, np.ndarray]) -> Examples:
    def featurize(words):
        mean = mean_vector(words, vectors)
        return None if mean is None else dict(enumerate(mean))

    return _build_examples(folder, featurize)


def histogram_examples(folder: str) -> Examples:
    clusters = {
        row["word"]: row["cluster_index"] for row in read_rows(folder, "word_clusters")
    }

    def featurize(words):
        counts = Counter(clusters[word] for word in words if word in clusters)
        return {
            cluster: count / counts.total() for cluster, count in counts.items()
        } or None

    return _build_examples(folder, featurize)


def compute_gradient_descent_path(
    x: np.ndarray, y: np.ndarray, step: float, max_iterations: int
) -> list[np.ndarray]:
    """Run full-batch gradient descent and return the weights after each iteration."""
    weights, path = np.zeros(x.shape[1]), []
    for iteration in range(1, max_iterations + 1):
        update = step / math.sqrt(iteration) * (x @ weights - y) @ x / len(y)
        weights = weights - update
        path.append(weights)
        norm = np.linalg.norm(weights)
        if norm > 1e12 or (
            iteration > 1 and np.linalg.norm(update) < 0.001 * max(norm, 1)
        ):
            break
    return path


def compute_holdout_error(
    examples: Examples, step: float, max_iterations: int = 5000, cutoff_year: int = 2014
) -> tuple:
    """Return (n_train, n_validation, rmse) for a train/validation split at `cutoff_year`."""
    train, validation = examples.split(cutoff_year)
    error = None
    if len(train.y) and len(validation.y):
        weights = compute_gradient_descent_path(train.x, train.y, step, max_iterations)[
            -1
        ]
        error = validation.rmse(weights) if np.linalg.norm(weights) <= 1e12 else None
    return len(train.y), len(validation.y), error


def nearest(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    distances = np.array([np.square(centroids - point).sum(axis=1) for point in points])
    labels = distances.round(9).argmin(axis=1)
    return labels, distances[np.arange(len(points)), labels]


def run_lloyd_kmeans(
    points: np.ndarray, centroids: np.ndarray, iterations: int
) -> np.ndarray:
    for _ in range(iterations):
        labels, _ = nearest(points, centroids)
        updated = [
            points[labels == i].mean(axis=0) if i in labels else old
            for i, old in enumerate(centroids)
        ]
        centroids = np.array(updated)
    return centroids


def find_nearest_neighbours(vectors: dict[str, np.ndarray], k: int) -> list[tuple]:
    """Return (word, rank, neighbour, similarity) rows for each word's top `k` neighbours by cosine similarity."""
    words = sorted(word for word, vector in vectors.items() if vector.any())
    unit_vectors = np.array(
        [vectors[word] / np.linalg.norm(vectors[word]) for word in words]
    )
    rows = []
    for i, word in enumerate(words):
        similarities = unit_vectors @ unit_vectors[i]
        top_k = [
            j
            for j in np.argsort(-similarities.round(9), kind="stable")[: k + 1]
            if j != i
        ][:k]
        rows += [
            (word, rank, words[j], float(similarities[j]))
            for rank, j in enumerate(top_k, 1)
        ]
    return rows


def predict_with_forest(nodes: list[dict], examples: Examples) -> np.ndarray:
    by_id = {node["node_id"]: node for node in nodes}
    roots = [node for node in nodes if node["node_depth"] == 0]

    def predict_tree(node, features):
        while node["leaf_value"] is None:
            node = by_id[
                node[
                    (
                        "left_id"
                        if features.get(node["cluster_index"], 0) <= node["threshold"]
                        else "right_id"
                    )
                ]
            ]
        return node["leaf_value"]

    feature_rows = (dict(zip(examples.columns, row)) for row in examples.x)
    return np.array(
        [
            np.mean([predict_tree(root, features) for root in roots])
            for features in feature_rows
        ]
    )
