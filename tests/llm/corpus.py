"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
import string

import pyarrow.parquet as pq

# Names that operators use for their output and temporary columns.
CONFLICTING_COLUMNS = [
    "score",
    "leaks",
    "row",
    "key",
    "component_id",
    "_fields",
    "_hash",
    "_salt",
    "_doc",
    "_leaks",
    "a.b",
]


def random_text(seed, num_words):
    """Generate `num_words` words, random enough that no phrase repeats by chance."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 11)))
        for _ in range(num_words)
    )


def replace_random_words(text, seed, num_replacements):
    """Return `text` with `num_replacements` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_replacements):
        words[i] = random_text(rng.random(), 1)
    return " ".join(words)


def make_documents_df(spark, texts):
    """Build a documents DataFrame from texts, with IDs starting at 0, or from `(doc_id, text)` pairs."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(rows, "doc_id long, text string").coalesce(3)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def assert_input_columns_preserved(result_df, *replaced_columns):
    rows = result_df.collect()
    assert rows and len(set(result_df.columns)) == len(result_df.columns)
    assert all(
        row[name] == "mine"
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in replaced_columns
    )


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}


def read(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def normalize_alphanumeric(text):
    return " ".join(re.findall(r"[^\W_]+", text.lower()))
