"""Tests for GRU gradients and held-out toxicity accuracy on texts with synthetic slurs."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shelfmill.llm import gru
from shelfmill.llm.toxicity import ToxicityModel, TrainingConfig, sample_training_data
from tests.llm.support import BLANK_TEXTS, WORDS, corpus, generate_text
from tests.support import as_dict, frame, values


def text(seed, suffixes):
    """Generate a text, inserting three synthetic slurs with a shared prefix for every fourth seed."""
    rng = random.Random(seed)
    words = generate_text(seed, rng.randint(5, 150)).split()
    for _ in range(3 * (seed % 4 == 0)):
        words.insert(rng.randrange(len(words)), f"grumpf{rng.choice(suffixes)}")
    return " ".join(words)


def labels(spark, rows):
    return frame(spark, "doc_id long, toxic int", rows)


@pytest.fixture(scope="module")
def model(spark):
    label_rows = [(n, int(n % 4 == 0)) for n in range(300)] + [
        (None, 1),
        (1, None),
        (4, 0),
        (-2, 1),
        (9_999, 1),
    ]
    documents_df = corpus(
        spark, BLANK_TEXTS | {n: text(n, WORDS[:32]) for n in range(300)}
    )
    return ToxicityModel.train(documents_df, labels(spark, label_rows))


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(size=array.shape)
        for name, array in gru.init_weights(3, 2, rng).items()
    }
    inputs = rng.normal(size=(5, 3, 4))
    word_mask = np.arange(5)[:, None] < [5, 1, 3, 5]
    d_outputs = rng.normal(size=4)
    gradients, d_inputs = gru.run(weights, inputs, word_mask, training=True)[1](
        d_outputs
    )
    for array, gradient in [
        (inputs, d_inputs),
        *((weights[name], gradients[name]) for name in weights),
    ]:
        for index in np.ndindex(array.shape):
            losses = []
            for step in (1e-6, -1e-6):
                array[index] += step
                losses.append(gru.run(weights, inputs, word_mask)[0] @ d_outputs)
            assert (losses[0] - losses[1]) / 1e-6 == pytest.approx(
                gradient[index], abs=1e-4
            )


def test_detects_unseen_slur_variants_at_any_position_without_false_positives(
    spark, model
):
    long_texts = {
        2_000: f"{generate_text(1, 50_000)} GRUMPFIG! Grumpfling.",
        2_001: generate_text(1, 50_000),
    }
    held_out = {n: text(n, WORDS[32:64]) for n in range(1_000, 1_200)} | long_texts
    scores = as_dict(
        model.score(corpus(spark, BLANK_TEXTS | held_out)), "doc_id", "score"
    )
    assert [scores.pop(n) for n in BLANK_TEXTS] == [0, 0, 0]
    assert {n: score >= 0.5 for n, score in scores.items()} == {
        n: n % 4 == 0 for n in held_out
    }


def test_windows_overlap_and_scores_are_batch_independent(model):
    texts = [generate_text(n, n) for n in (0, 1, 48, 49, 80, 81)]
    scores, n_windows = model.score_texts(pa.array(texts))
    assert n_windows.tolist() == [0, 1, 1, 2, 2, 3]
    assert scores == pytest.approx(
        [model.score_texts(pa.array([document]))[0][0] for document in texts], abs=1e-6
    )


def test_model_learns_word_order():
    def make_dataset(seeds):
        texts = [
            f"{generate_text(n, 3)} {'you are' if n % 2 else 'are you'} {generate_text(-n, 3)}"
            for n in seeds
        ]
        return pa.table({"text": texts, "toxic": [n % 2 for n in seeds]})

    held_out = make_dataset(range(1_000, 1_100))
    scores, _ = ToxicityModel.fit(make_dataset(range(600))).score_texts(
        held_out["text"].combine_chunks()
    )
    assert (scores >= 0.5).tolist() == held_out["toxic"].to_pylist()


@pytest.mark.parametrize("toxic", [[], [0], [1]])
def test_scores_are_zero_when_training_data_lacks_a_class(toxic):
    sample = pa.table(
        {
            "text": pa.array(["a b"] * len(toxic), pa.string()),
            "toxic": pa.array(toxic, pa.int32()),
        }
    )
    assert ToxicityModel.fit(sample).score_texts(pa.array(["a b", ""]))[0].tolist() == [
        0,
        0,
    ]


def test_training_sample_respects_document_and_byte_limits(spark):
    documents_df = corpus(spark, {n: "x" * (10 if n % 2 else 40) for n in range(30)})
    sample_df = sample_training_data(
        documents_df,
        labels(spark, [(n, n % 2) for n in range(30)]),
        TrainingConfig(10, max_bytes=200),
    )
    assert values(sample_df, "toxic") == [0, 0, 1, 1, 1, 1, 1]
