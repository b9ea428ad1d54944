"""Small synthetic test corpora and helpers for brute-force checks."""

import hashlib
import random
import re

from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string"
# Names that collide with the operators' internal and output columns.
CONFLICTING_COLUMNS = [
    "doc",
    "tag",
    "row",
    "spans",
    "KEPT",
    "n_words",
    "size",
    "shard",
    "bucket",
    "ids",
    "input_0",
    "a.b`c",
]
CONFLICTING_COLUMNS += ["seal", "share"]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def random_text(seed, n_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(
        f"w{rng.randrange(vocabulary)}{'é' * rng.randrange(2)}" for _ in range(n_words)
    )


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def edge_case_rows():
    """Return rows covering null and duplicate ids, duplicate rows, and null, empty, blank, non-ASCII or long texts."""
    body = random_text("odd", 80)
    return [
        (None, body),
        (None, None),
        # Texts with colliding CRC-32 values, and the maximum id, which sorts next to null ids.
        (None, f"plumless {body}"),
        (None, f"buckeroo {body}"),
        (None, "plumless"),
        (None, "buckeroo"),
        (2**63 - 1, "buckeroo"),
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (903, body),
        (903, body),
        (903, random_text("twin", 60) + "\n" + body),
        (-5, "一二三 \x00 🙂 x y ▁z <s> <|endoftext|> İß"),
        (904, "x" * 3000),
        (905, random_text("long", 120_000)),
    ]


def create_documents_df(spark, rows, partitions=3):
    return spark.createDataFrame(rows, DOCUMENTS_SCHEMA).repartition(partitions)


def with_conflicting_columns(df):
    return df.select(
        "*", *[lit(f"extra {name}").alias(name) for name in CONFLICTING_COLUMNS]
    )


def place(row):
    """Return a document's sort key: id (nulls last), then text digest."""
    return (
        row[0] is None,
        row[0] or 0,
        hashlib.sha256((row[1] or "").encode()).digest(),
    )


def sorted_rows(rows):
    return sorted(map(tuple, rows), key=repr)


def find_repeated_units(rows, split_units, window):
    """Map each distinct row to its units and a mask of the units covered by a previously seen window."""
    seen, result = set(), {}
    for row in sorted(set(rows), key=place):
        units = split_units(row[1])
        removed = [False] * len(units)
        for start in range(len(units) - window + 1):
            ngram = units[start : start + window]
            if ngram in seen:
                removed[start : start + window] = [True] * window
            seen.add(ngram)
        result[row] = units, removed
    return result
