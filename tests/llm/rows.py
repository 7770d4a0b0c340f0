"""Helpers for building and reading small test tables. All generated text is synthetic."""

import random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from stargauge.runtime.arrays import create_small_dataframe

# Column names that the operators use internally.
CLASHING_NAMES = """anchor component_id count cut doc fingerprint grade group host id ids key length n_words offset
    part place position prior rank repeated report row salt score sequence_id shard sites start vector
    version""".split()


def table(spark, rows, schema):
    """Create a multi-partition DataFrame with extra columns that collide with the operators' internal names."""
    clashing_columns = dict.fromkeys(CLASHING_NAMES, F.lit("clash"))
    return (
        create_small_dataframe(spark, rows, schema)
        .withColumns(clashing_columns)
        .repartition(3)
    )


def documents(spark, rows):
    return table(spark, rows, "doc_id bigint, text string")


def read_parquet_rows(folder, name, *columns):
    return list(
        zip(
            *pq.read_table(f"{folder}/{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def collect_sorted_rows(df, *columns):
    """Collect rows as tuples in a deterministic, null-safe order."""
    return sort_rows(map(tuple, df.select(*columns or "*").collect()))


def sort_rows(rows):
    return sorted(rows, key=repr)


def generate_text(seed, n_words, vocabulary=5000):
    """Generate text from uniformly sampled alphabetic words."""
    word_ids = random.Random(seed).choices(range(vocabulary), k=n_words)
    return " ".join(f"w{word_id}" for word_id in word_ids).translate(
        str.maketrans("0123456789", "abcdefghij")
    )
