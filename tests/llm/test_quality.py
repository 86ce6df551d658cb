"""Tests for the Kneser-Ney model against a recursive reference, and for the quality filter on synthetic text."""

import math
import random
import string
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from shelfmill.llm import kneser_ney, lexicon
from shelfmill.llm.kneser_ney import NgramModel
from shelfmill.llm.lexicon import BEGIN, END, FIRST_SHAPE_ID, FIRST_WORD_ID
from shelfmill.llm.quality import score_quality
from tests.llm.support import BLANK_TEXTS, WORDS, corpus, generate_text
from tests.support import frame


def generate_markov_text(seed, n_words, choices=3, words=WORDS[:300]):
    """Generate text from a Markov chain in which each word has only `choices` possible successors."""
    rng, index = random.Random(seed), 0
    return " ".join(
        words[index := (7 * index + rng.randint(1, choices)) % len(words)]
        for _ in range(n_words)
    )


def generate_zipf_text(seed, n_words):
    return " ".join(
        random.Random(seed).choices(
            WORDS, [1 / (rank + 1) for rank in range(len(WORDS))], k=n_words
        )
    )


def ngrams(tokens, order):
    padded = [BEGIN] * (order - 1) + tokens + [END]
    return [tuple(padded[n : n + order]) for n in range(len(tokens) + 1)]


def build_reference_ngram_model(counts, vocab_size):
    """Return a function giving the conditional probability of an n-gram's last token, from counts of that order."""
    if () in counts:
        return lambda _: 1 / vocab_size
    lower_order_model = build_reference_ngram_model(
        Counter(ngram[1:] for ngram in counts), vocab_size
    )
    n = Counter(counts.values())
    discounts = [0, 0.5, 1, 1.5]
    if n[1] and n[2] and n[3] and n[4]:
        y = n[1] / (n[1] + 2 * n[2])
        estimates = [
            1 - 2 * y * n[2] / n[1],
            2 - 3 * y * n[3] / n[2],
            3 - 4 * y * n[4] / n[3],
        ]
        discounts = [0, *estimates] if min(estimates) > 0 else discounts
    counts_by_context = defaultdict(list)
    for ngram, count in counts.items():
        counts_by_context[ngram[:-1]].append(count)

    def probability(ngram):
        successor_counts = counts_by_context[ngram[:-1]]
        backoff_mass = sum(
            discounts[min(count, 3)] for count in successor_counts
        ) * lower_order_model(ngram[1:])
        return (
            (counts[ngram] - discounts[min(counts[ngram], 3)] + backoff_mass)
            / sum(successor_counts)
            if successor_counts
            else lower_order_model(ngram[1:])
        )

    return probability


def build_rare_word_model(counts, get_token):
    """Return a function giving a word's probability among words mapped to the same token, using absolute discounting."""
    counts_by_token = defaultdict(list)
    for word, count in counts.items():
        counts_by_token[get_token(word)].append(count)

    def probability(word):
        word_counts = counts_by_token[get_token(word)]
        return (
            (
                max(counts[word] - 0.75, 0)
                + 0.75 * len(word_counts) / (len(word_counts) + 1)
            )
            / sum(word_counts)
            if word_counts
            else 1
        )

    return probability


@pytest.mark.parametrize(
    ("order", "words_per_shard", "token_words", "broadcast_words"),
    [(2, 10**6, 10_000, 10_000), (3, 300, 200, 400), (4, 1_000, 10_000, 450)],
)
def test_perplexities_match_reference_regardless_of_sharding(
    spark, few_tasks, monkeypatch, order, words_per_shard, token_words, broadcast_words
):
    monkeypatch.setattr(kneser_ney, "_WORDS_PER_SHARD", words_per_shard)
    monkeypatch.setattr(lexicon, "_WORDS_PER_SHARD", words_per_shard // 10)
    monkeypatch.setattr(lexicon, "_MAX_BROADCAST_WORDS", broadcast_words)
    train_texts = {doc_id: generate_zipf_text(doc_id, 300) for doc_id in range(20)}
    eval_texts = BLANK_TEXTS | {
        1: train_texts[1],
        2: generate_zipf_text(99, 400),
        3: "Unheard-of 42 words, words words words!",
    }
    model = NgramModel.train(corpus(spark, train_texts).texts(), order, token_words)
    assert len(model.lexicon.common.value) <= broadcast_words

    def tokenize(text):
        return model.lexicon.read(pa.array([text or ""])).tokens.tolist()

    def extract_ngrams(text):
        return ngrams(tokenize(text), order)

    vocab_size = model.lexicon.n_tokens
    probability = build_reference_ngram_model(
        Counter(sum(map(extract_ngrams, train_texts.values()), [])), vocab_size
    )
    context = extract_ngrams(train_texts[1])[9][:-1]
    assert sum(
        probability((*context, token)) for token in range(1, vocab_size + 1)
    ) == pytest.approx(1)
    rare_word_probability = build_rare_word_model(
        Counter(" ".join(train_texts.values()).split()), lambda word: tokenize(word)[0]
    )

    scores = {
        row.doc_id: row
        for row in model.perplexities(corpus(spark, eval_texts).texts()).collect()
    }
    assert scores.keys() == eval_texts.keys()
    for doc_id, text in eval_texts.items():
        neg_log_probs = [
            -math.log(probability(ngram)) for ngram in extract_ngrams(text)
        ]
        words = (text or "").split()
        rare_words = [
            word
            for word, token in zip(words, tokenize(text))
            if FIRST_SHAPE_ID <= token < FIRST_WORD_ID
        ]
        neg_log_likelihood = sum(neg_log_probs) - sum(
            math.log(rare_word_probability(word)) for word in rare_words
        )
        assert scores[doc_id].n_words == len(words)
        assert scores[doc_id].token_perplexity == pytest.approx(
            math.exp(sum(neg_log_probs) / len(neg_log_probs)), rel=1e-5
        )
        assert scores[doc_id].perplexity == pytest.approx(
            math.exp(neg_log_likelihood / len(neg_log_probs)), rel=1e-5
        )


def test_drops_gibberish_despite_low_token_perplexity(spark, monkeypatch):
    monkeypatch.setattr(lexicon, "_MAX_BROADCAST_WORDS", 50)
    rng = random.Random(0)
    gibberish = " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(200)
    )
    documents = corpus(
        spark,
        {doc_id: generate_zipf_text(doc_id, 300) for doc_id in range(60)}
        | {99: gibberish},
    )
    trusted_df = frame(spark, "doc_id long", zip(range(50)))
    scores = {row.doc_id: row for row in score_quality(documents, trusted_df).collect()}
    assert scores[99].token_perplexity < scores[55].token_perplexity
    assert {doc_id for doc_id in scores if not scores[doc_id].kept} == {99}


def test_drops_low_quality_documents_using_per_language_thresholds(spark):
    high_entropy = {
        doc_id: generate_markov_text(doc_id, 300, choices=12, words=WORDS[300:400])
        for doc_id in range(100, 190)
    }
    high_quality = (
        {doc_id: generate_markov_text(doc_id, 300) for doc_id in range(90)}
        | high_entropy
        | {
            200: generate_markov_text(0.5, 100_000),
            201: generate_markov_text(0.5, 4) + " a@b.c",
        }
    )
    low_quality = {
        300: generate_text(0, 200),
        301: generate_markov_text(0, 200).upper(),
        302: f"{WORDS[1]} " * 200,
        303: high_entropy[189],
    }
    unknown_language = {400: generate_text(1, 200), 401: generate_text(2, 200)}
    languages = dict.fromkeys(high_quality | low_quality, "plain") | dict.fromkeys(
        high_entropy, "rich"
    )
    trusted_df = frame(
        spark, "doc_id long", zip([None, 1, 9_999, *range(80), *range(100, 180)])
    )

    documents = corpus(
        spark,
        BLANK_TEXTS | high_quality | low_quality | unknown_language,
        lang=languages,
    )
    scores = {row.doc_id: row for row in score_quality(documents, trusted_df).collect()}
    assert {
        doc_id for doc_id in scores if scores[doc_id].kept
    } == high_quality.keys() | unknown_language.keys()
    assert {
        doc_id for doc_id in scores if scores[doc_id].perplexity is None
    } == BLANK_TEXTS.keys()
    assert scores[303].perplexity == pytest.approx(scores[189].perplexity)


def test_keeps_all_documents_when_trusted_set_is_empty(spark):
    documents = corpus(spark, {1: "a b", 2: "### ***"})
    assert (
        score_quality(documents, frame(spark, "doc_id long", []), margin=1)
        .filter("kept")
        .count()
        == 2
    )
