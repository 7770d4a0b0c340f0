"""Small input tables covering edge cases. All reviews and malformed lines are synthetic test data."""

import json
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

LONG = pa.int64()
INT = pa.int32()
DOUBLE = pa.float64()
TEXT = pa.string()
TIME = pa.timestamp("us")
REVIEW_COLUMNS = {
    "review_id": LONG,
    "product_id": TEXT,
    "overall": DOUBLE,
    "review_text": TEXT,
    "review_time": TEXT,
}
COLUMNS = {
    "reviews": REVIEW_COLUMNS,
    "review_corpus": {"corpus_id": LONG, "review_text": TEXT},
    "review_lines": {"line_id": LONG, "file_name": TEXT, "raw_line": TEXT},
    "review_feed": {
        "event_id": LONG,
        **REVIEW_COLUMNS,
        "posted_at": TIME,
        "received_at": TIME,
    },
    "stop_words": {"word": TEXT},
    "word_vectors": {"word": TEXT, "vector": pa.list_(pa.float32())},
    "word_clusters": {"word": TEXT, "cluster_index": INT},
    "cluster_centres": {"centre_id": LONG, "centre": pa.list_(DOUBLE)},
    "linear_weights": {"model_name": TEXT, "feature_index": INT, "weight": DOUBLE},
    "forest_nodes": {
        "node_id": LONG,
        "tree_id": LONG,
        "node_depth": INT,
        "cluster_index": INT,
        "threshold": DOUBLE,
        "left_id": LONG,
        "right_id": LONG,
        "leaf_value": DOUBLE,
    },
}
GROWING_TABLES = ("reviews", "review_corpus", "review_lines", "review_feed")

NAN, INFINITY = float("nan"), float("inf")
WORDS = "the the the a dog dog cat pet good good bad toy bowl leash broke love zero twin unheard".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "123 !!!",
    "the a THE",
    "unheard unheard",
    "zero",
    "Don't buy!! 5-stars<br />café İt Kelvin \U0001f436dog\nGOOD",
    "good dog " * 1500 + "broke",
]
EDGE_CASE_RATINGS = [None, NAN, INFINITY, -INFINITY, -1.0, 0.0, 4.5, 10.0]
EDGE_CASE_TIMES = [
    None,
    "",
    "junk",
    "2014-01-01",
    "14",
    "2013",
    "01 1, 2013 ",
    "01 1, 2013\n",
    "1 1, 0000",
    "9999",
]
EDGE_CASE_TIMES += ["２０１３", "x-201", "+201", "12 31, 2013", "01 1, 2014", "0001"]
EDGE_CASE_LINES = [
    "",
    " \t ",
    "{}",
    "[]",
    "42",
    "null",
    '"text"',
    "export interrupted",
    "{'overall': 5}",
    '{"overall": 5',
    '{"overall": 5} trailing',
    '{"overall": 5}{"overall": 4}',
    '{"overall": 5},{"overall": 4}',
    '{"overall": 5}]}',
    '[{"overall": 5}]',
    '{"overall": 5,}',
    '{"overall": NaN}',
    '{"overall": 05}',
    "{overall: 5}",
    '{"reviewText": "raw\ttab"}',
    '{"reviewText": "cut at a tab\t}',
    '{"reviewText": "bad escape \\q, "overall": 5}',
    '{"skipped": [1, ], "overall": 5}',
    ' \t{"overall": 4, "reviewText": "", "reviewTime": "01 2, 2014"} ',
    '{"overall": 1, "overall": "4.5", "reviewText": "bad", "reviewText": "good\\u0020dog\\n", "reviewTime": 2013}',
    '{"overall": 5, "overall": null, "Overall": 3, "REVIEWTEXT": "dog"}',
    '{"\\u006fverall": 2, "reviewText": false, "reviewTime": "2011", "": "\\"quoted\\" \\\\"}',
    '{"overall": "five", "reviewText": ["good","dog"], "style": {"overall": 1, "overall": 2}}',
    '{"overall": true, "reviewText": {"cat":1}, "a.b`c": "true", "damage": "{", "items": "[1]", "seal": -1.5}',
    '{"overall": [5], "reviewTime": null}',
    '{"overall": "4d", "reviewTime": "2012"}',
    '{"overall": "NaN", "reviewTime": "2012"}',
    '{"overall": 3e0, "reviewTime": "2012"}',
    '{"overall": 3, "reviewText": "dog", "reviewTime": "2012-01-01"}',
]
FILE_NAMES = ["b.json", "a b+c%20=.json", "_hidden.json", "007", "é.json", "Z.json"]


def generate_edge_case_tables() -> dict[str, list[tuple]]:
    """Generate deterministic rows for every input table."""
    rng = random.Random(7)

    def generate_text() -> str:
        return " ".join(rng.choices(WORDS, k=rng.randint(1, 12)))

    def generate_review() -> tuple:
        review_text = generate_text()
        rating = float(
            min(
                5,
                max(
                    1,
                    4
                    + review_text.count("good")
                    - 2 * review_text.count("bad")
                    - rng.randint(0, 1),
                ),
            )
        )
        product_id = rng.choice(
            ["hit", "hit", "Hit", "", None, f"p{rng.randint(0, 9)}"]
        )
        return product_id, rating, review_text, f"03 7, {rng.randint(2009, 2015)}"

    reviews = [generate_review() for _ in range(120)]
    reviews += [
        ("hit", 5.0, review_text, review_time)
        for review_text in EDGE_CASE_TEXTS
        for review_time in ("2012", "2015")
    ]
    reviews += [
        ("odd", rating, generate_text(), review_time)
        for rating in EDGE_CASE_RATINGS
        for review_time in ("2012", "2015")
    ]
    reviews += [
        ("dated", 2.0, generate_text(), review_time) for review_time in EDGE_CASE_TIMES
    ]
    reviews += reviews[:3] * 4

    export_records = (
        dict(
            zip(["productID", "overall", "reviewText", "reviewTime"], generate_review())
        )
        for _ in range(30)
    )
    lines = [json.dumps(record) for record in export_records] + EDGE_CASE_LINES * 2

    vectors = {
        word: [rng.randint(-8, 8) / 16 for _ in range(6)]
        for word in sorted({*WORDS, "unused"})
    }
    vectors |= {"zero": [0.0] * 6, "twin": vectors["dog"]}
    del vectors["unheard"]
    clusters = {
        "the": 0,
        "dog": 7,
        "cat": 7,
        "twin": 7,
        "good": 10,
        "love": 10,
        "bad": 1999,
        "broke": 1999,
    }
    clusters |= {
        "toy": 100,
        "zero": 3,
        "unused": 4,
        "Dog": 7,
        "d": 7,
        "do": 7,
        "é": 7,
        "novector": 5,
    }
    centres = [
        (9, vectors["dog"]),
        (4, vectors["dog"]),
        (-3, vectors["bad"]),
        (1 << 40, [0.1] * 6),
        (5, [90.0] * 6),
    ]
    weights = [
        ("tfidf", 54556, 2.5),
        ("tfidf", 899864, 2.5),
        ("tfidf", 669668, -3.0),
        ("tfidf", 5, 9.0),
    ]
    weights += [("embedding", dim, dim - 1.5) for dim in (0, 1, 2, 4, 5)]
    weights += [
        ("histogram", 0, 4.0),
        ("histogram", 7, 4.5),
        ("histogram", 1999, -2.0),
        ("other", 7, 99.0),
    ]
    forest = [
        (50, 8, 0, 1999, 0.0, 12, 11, None),
        (11, 8, 1, None, None, None, None, 1.5),
        (12, 8, 1, 7, 0.5, 13, 14, None),
        (13, 8, 2, None, None, None, None, 4.0),
        (14, 8, 2, None, None, None, None, 5.0),
        (1, 30, 0, None, None, None, None, 4.2),
        (2, -1, 0, 10, 1 / 3, 3, 4, None),
        (3, -1, 1, None, None, None, None, 3.0),
        (4, -1, 1, None, None, None, None, 4.9),
        # Malformed tree: missing a cluster index, a threshold, two children and a leaf value.
        (70, -5, 0, None, 0.0, 71, None, None),
        (71, -5, 1, 0, None, 72, 73, None),
        (72, -5, 2, None, None, None, None, 1.0),
        (73, -5, 2, 0, 0.3, 74, None, None),
        (74, -5, 3, 7, 0.0, 75, 76, None),
        (75, -5, 4, None, None, None, None, None),
        (76, -5, 4, None, None, None, None, 2.0),
    ]
    return {
        "reviews": [(3 * i - 5, *row) for i, row in enumerate(reviews)],
        "review_corpus": list(
            enumerate(
                [generate_text().replace("leash", "") for _ in range(60)]
                + EDGE_CASE_TEXTS * 2
            )
        ),
        "review_lines": [
            (1000 - 7 * i, rng.choice(FILE_NAMES), line) for i, line in enumerate(lines)
        ],
        "review_feed": _generate_feed(rng, reviews),
        "stop_words": [
            ("the",),
            ("the",),
            ("a",),
            ("",),
            ("DOG",),
            (" cat",),
            ("don't",),
        ],
        "word_vectors": list(vectors.items()),
        "word_clusters": list(clusters.items()),
        "cluster_centres": centres,
        "linear_weights": weights,
        "forest_nodes": forest,
    }


def _generate_feed(rng: random.Random, payloads: list[tuple]) -> list[tuple]:
    """Generate edit events with tied or null timestamps, early arrivals, delays of a week or just over, and duplicates."""
    week = timedelta(hours=168)
    delays = [
        timedelta(seconds=5),
        timedelta(seconds=5),
        timedelta(hours=-3),
        week,
        week + timedelta(microseconds=1),
    ]
    events = []
    for event_id, payload in enumerate(rng.sample(payloads, 150), -10):
        posted_at = datetime(2015, 7, rng.randint(1, 4), 23, 59, 58)
        received_at = posted_at + rng.choice(delays)
        review_id = rng.choice([1, rng.randint(-5, 90), rng.randint(-5, 90)])
        events.append(
            (
                event_id,
                review_id,
                *payload,
                None if rng.random() < 0.15 else posted_at,
                received_at,
            )
        )
    events += rng.choices(events, k=20) + events[:1] * 60
    rng.shuffle(events)
    return events


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    """Write rows to a Parquet file using the named input table's schema."""
    path.parent.mkdir(parents=True, exist_ok=True)
    records = [dict(zip(COLUMNS[name], row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(COLUMNS[name])), path)


def write_tables(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write each table as a Parquet file in the folder and return the folder path."""
    for name, rows in tables.items():
        write_table(folder / f"{name}.parquet", name, rows)
    return str(folder)


def read_rows(folder: str, name: str) -> list[dict]:
    """Read a Parquet table from a data folder as a list of dicts."""
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()
