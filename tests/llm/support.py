"""Helpers for building small edge-case corpora. All texts are synthetic."""

import itertools
import random

import duckdb
from pyspark import TaskContext
from pyspark.sql import functions as F

from shelfmill.llm.corpus import Corpus
from tests.support import assert_rows, frame

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "address hash kept keep_id score words key place start ids size value path level set_id node parts".split()
WORDS = [
    "".join(syllables)
    for n in (2, 3)
    for syllables in itertools.product("ba ko mi ne ru sa té lö".split(), repeat=n)
]
BLANK_TEXTS = {-(2**63): None, -2: "", 2**63 - 1: " \t\n"}


def generate_text(seed, n_words):
    return " ".join(random.Random(seed).choices(WORDS, k=n_words))


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(WORDS[:3])
    return " ".join(words)


def make_edge_case_corpus(spark, texts, lang=None, source=None):
    """Build a DataFrame from texts keyed by id, adding a null id, duplicate rows, an id conflict and colliding column names."""
    rows = [
        (doc_id, text, (lang or {}).get(doc_id), (source or {}).get(doc_id))
        for doc_id, text in texts.items()
    ]
    if rows:
        rows += [
            (None, "a row without an id", None, None),
            *rows[:2],
            (rows[-1][0], None, *rows[-1][2:]),
        ]
    extra_columns = {name: F.lit(name) for name in CONFLICTING_COLUMNS} | {
        "a.b": F.create_map(F.lit(1), F.lit(2))
    }
    return frame(spark, DOCUMENT_SCHEMA, rows).withColumns(extra_columns).repartition(3)


def corpus(spark, texts, **columns):
    return Corpus.of(make_edge_case_corpus(spark, texts, **columns))


def fail_first_attempt(func):
    """Wrap `func` to run and then raise on the first attempt of each task."""

    def wrapper(*args):
        result = func(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is lost")
        return result

    return wrapper


def assert_matches_sql(actual_df, data_dir, sql):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(sql)
        assert actual_df.columns == expected.columns
        assert_rows(actual_df, expected.fetchall())
