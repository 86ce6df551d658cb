"""Tests for the secret scanner on held-out lines. All credentials are randomly generated test data."""

import hashlib
import random
import string

import pytest
from pyspark.sql import functions as F

from shelfmill.llm.secret_scan import (
    FeatureExtractor,
    SecretForest,
    find_common_words,
    find_candidates,
    scan_for_secrets,
)
from tests.llm.support import BLANK_TEXTS, corpus, generate_text
from tests.support import assert_rows, frame, get_physical_plan

DICTIONARY = "your token here change please sample value place holder".split()
CANDIDATE_SCHEMA = "value string, path string, before string, after string"


def planted(seed):
    """Generate a (line, path, secret or None) example. Each negative case differs from a positive in one feature group."""
    rng = random.Random(seed)
    key = "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 30))
    )
    line, path, secret = [
        (f"password = '{key}'", "app/config", key),
        (f"token: {key}", None, key),
        (f"commit: {key}", "app/config", None),
        (f"password = '{key}'", "app/tests", None),
        (f"password = '{''.join(rng.choices(DICTIONARY, k=5))}'", "app/config", None),
    ][seed % 5]
    return f"{generate_text(seed, 8)} {line} {generate_text(-seed, 8)}", path, secret


def lines(spark, seeds, **kwargs):
    texts, paths, secrets = (
        dict(zip(seeds, column)) for column in zip(*map(planted, seeds))
    )
    return (
        corpus(spark, BLANK_TEXTS | texts | kwargs.get("texts", {}), source=paths),
        texts,
        secrets,
    )


@pytest.fixture(scope="module")
def forest(spark):
    candidates_df = find_candidates(lines(spark, range(300))[0])
    labelled_df = candidates_df.withColumn(
        "is_secret", F.when(F.col("doc_id") > 3, F.col("doc_id") % 5 < 2)
    )
    return SecretForest.train(labelled_df, DICTIONARY)


def test_reports_secret_offsets_and_drops_false_positives(spark, forest):
    long_text = f"😀\x01 {generate_text(0, 100_000)} {planted(1)[0]}"
    held_out, texts, secrets = lines(spark, range(1_000, 1_100), texts={1: long_text})
    texts[1], secrets[1] = long_text, planted(1)[2]
    expected = [
        (
            doc_id,
            texts[doc_id].index(secret),
            len(secret),
            secret[:4],
            hashlib.sha256(secret.encode()).hexdigest(),
        )
        for doc_id, secret in secrets.items()
        if secret
    ]
    assert_rows(scan_for_secrets(held_out, forest).drop("score"), expected)


def test_scoring_uses_no_python_udfs(spark, forest):
    plan = get_physical_plan(forest.score(find_candidates(corpus(spark, {1: "x"}))))
    assert not any(name in plan for name in ("Python", "Pandas", "InArrow", "UDF"))


def test_features_match_hand_computed_values(spark):
    candidates_df = frame(
        spark, CANDIDATE_SCHEMA, [("9yourTOKEN_x", "a/Tests", "one apiKey = '", None)]
    )
    features_df, _ = FeatureExtractor(
        ["your", "our", "token", "it's"], ["key", "one"], ["tests"]
    ).add_to(candidates_df)
    expected = {
        "length": 12,
        "coverage": 9 / 12,
        "changes": 4 / 12,
        "upper_to_upper": 4 / 12,
        "digit_to_lower": 1 / 12,
        "lower_to_digit": 0,
        "is_assigned": 1,
        "path_depth": 1,
        "near_key": 1,
        "near_one": 0,
        "in_path_tests": 1,
    }
    assert features_df.select(*expected).first().asDict() == pytest.approx(expected)


def test_untrained_forest_reports_every_candidate_occurrence(spark):
    untrained_forest = SecretForest.train(
        frame(spark, f"{CANDIDATE_SCHEMA}, is_secret boolean", []), []
    )
    findings_df = scan_for_secrets(
        corpus(spark, {1: "a=abcdef b=abcdef c=abc http://short.example"}),
        untrained_forest,
    )
    assert_rows(
        findings_df.select("start", "length", "score"), [(2, 6, 1.0), (11, 6, 1.0)]
    )


def test_forest_trained_only_on_negatives_scores_zero(spark):
    labelled_df = frame(
        spark,
        f"{CANDIDATE_SCHEMA}, is_secret boolean",
        [("abcdef", None, None, None, False)],
    )
    assert SecretForest.train(labelled_df, []).score(labelled_df).first().score == 0


def test_find_common_words_returns_most_frequent_short_words(spark):
    documents = corpus(
        spark, BLANK_TEXTS | {1: "The cat, the dog; of of once", 2: "dog THE cat"}
    )
    assert find_common_words(documents, 2) == ["the", "cat"]
