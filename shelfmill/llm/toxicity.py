"""Toxicity scoring using a bidirectional GRU with attention pooling over word and character features.

The network runs on sliding windows of words. Each word's embedding is concatenated with the sum of its character
n-gram and prefix embeddings, so that unseen variants of a slur are also recognised. A document's score is its maximum
window score, which keeps one abusive passage from being diluted by a long text. Labels are per document, so training
alternates between selecting each document's highest-scoring window and fitting that window to the document's label.
"""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmill.llm.arrays import (
    lengths_to_offsets,
    slice_batches_by_bytes,
    splitmix64,
    lengths_to_segment_ids,
    concat_ranges,
)
from shelfmill.llm.corpus import Corpus, broadcast_if_small
from shelfmill.llm.gru import Adam, Weights, init_weights, run, sigmoid
from shelfmill.llm.shingle_sets import compute_shingles
from shelfmill.llm.words import Words
from shelfmill.runtime import broadcast_object, materialize

_WINDOW, _STRIDE = 48, 32
_NGRAM_BYTES = 5
_EMBEDDING, _HIDDEN = 8, 12
_WINDOWS_PER_BATCH = 256
_SKETCH_SIZE = 16
# Vocabulary size limits for the most frequent features and for features associated with toxic documents.
_COMMON_FEATURES = 2_000
_TELLING_FEATURES = 20_000


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training on the driver.

    Whole documents are sampled by id hash, up to `max_documents` and `max_bytes` of text, with half of each limit
    allocated to each label. Each of the `passes` reselects the training windows and runs `steps` gradient steps.
    `label_noise` is the probability that a non-toxic document is labelled toxic. Modelling this noise keeps the
    network from attributing such labels to benign words.
    """

    max_documents: int = 8_000
    max_bytes: int = 32 * 2**20
    passes: int = 3
    steps: int = 70
    batch_windows: int = 64
    learning_rate: float = 0.02
    label_noise: float = 0.1
    seed: int = 0


class _Reading(NamedTuple):
    """Texts encoded as word ids, with the n-gram, prefix and whole-word features of each distinct word."""

    word_numbers: np.ndarray
    text_bounds: np.ndarray
    features: np.ndarray
    feature_bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Reading":
        words = Words.of(pc.utf8_lower(texts), separators=string.punctuation.encode())
        word_ids, hashes = pd.factorize(words.hashes())
        word_positions = np.empty(len(hashes), np.int64)
        word_positions[word_ids] = np.arange(len(word_ids))
        starts = words.starts[word_positions]
        lengths = (words.ends - words.starts)[word_positions]

        # Store each distinct word once, padded with spaces, so that n-grams capture word boundaries.
        word_offsets = lengths_to_offsets(lengths + 1)
        padded = np.append(
            words.data[concat_ranges(starts - 1, lengths + 1)], np.zeros(8, np.uint8)
        )
        padded[word_offsets] = ord(" ")
        counts = np.maximum(lengths + 3 - _NGRAM_BYTES, 1)
        widths = np.repeat(np.minimum(lengths + 2, _NGRAM_BYTES), counts)
        ngrams = splitmix64(
            words._replace(data=padded).bytes_at(
                concat_ranges(word_offsets[:-1], counts), widths
            )
        )
        # Cumulative sums of a word's n-gram hashes identify its prefixes; the final sum identifies the whole word.
        sums = np.cumsum(ngrams)
        offsets = lengths_to_offsets(counts)
        prefixes = splitmix64(sums - np.repeat((sums - ngrams)[offsets[:-1]], counts))
        # The lowest bit distinguishes subword features (1) from whole-word features (0).
        features = np.stack([ngrams, prefixes], axis=1).ravel() | 1
        offsets = 2 * offsets
        features[offsets[1:] - 1] ^= 1
        return cls(word_ids.astype(np.int32), words.bounds, features, offsets)

    def within(self, vocabulary: pd.Index) -> "_Reading":
        """Return a copy with features mapped to vocabulary indices, dropping out-of-vocabulary features."""
        indices = vocabulary.get_indexer(self.features)
        known = np.flatnonzero(indices >= 0)
        return self._replace(
            features=indices[known].astype(np.int32),
            feature_bounds=np.searchsorted(known, self.feature_bounds),
        )

    def followed_by(self, other: "_Reading") -> "_Reading":
        return _Reading(
            np.append(
                self.word_numbers, other.word_numbers + len(self.feature_bounds) - 1
            ),
            np.append(self.text_bounds, other.text_bounds[1:] + self.text_bounds[-1]),
            np.append(self.features, other.features),
            np.append(
                self.feature_bounds, other.feature_bounds[1:] + self.feature_bounds[-1]
            ),
        )

    def windows(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's text index and a (step, window) array of word ids, padded with -1.

        The last window of each text is aligned to the end of that text.
        """
        lengths = np.diff(self.text_bounds)
        last_start = np.maximum(lengths - _WINDOW, 0)
        counts = (lengths > 0) + (last_start + _STRIDE - 1) // _STRIDE
        text_ids = lengths_to_segment_ids(counts)
        starts = self.text_bounds[text_ids] + np.minimum(
            _STRIDE * concat_ranges(0, counts), last_start[text_ids]
        )
        word_ids = np.full((_WINDOW, len(text_ids)), -1, np.int32)
        for step, row in enumerate(word_ids):
            is_word = step < lengths[text_ids]
            row[is_word] = self.word_numbers[starts[is_word] + step]
        return text_ids, word_ids


@dataclass(frozen=True)
class ToxicityModel:
    """A toxicity classifier's vocabulary, embeddings and network weights, under one megabyte in total."""

    vocabulary: pd.Index
    embeddings: np.ndarray
    weights: Weights

    @classmethod
    def train(
        cls,
        corpus: Corpus,
        labels: DataFrame,
        config: TrainingConfig = TrainingConfig(),
    ) -> "ToxicityModel":
        """Train on a sample of the documents labelled 0 or 1 in `labels` (doc_id, toxic).

        Null labels and labels for unknown documents are ignored. A document with multiple labels is toxic if any is 1.
        Unless the sample contains both classes, the model scores every document as non-toxic.
        """
        sample = (
            sample_training_data(corpus, labels, config).toArrow().sort_by("doc_id")
        )
        return cls.fit(sample.select(["text", "toxic"]), config)

    @classmethod
    def fit(
        cls, sample: pa.Table, config: TrainingConfig = TrainingConfig()
    ) -> "ToxicityModel":
        """Fit a model on a local Arrow table with text and toxic columns."""
        rng = np.random.default_rng(config.seed)
        sample = _deduplicate_sample(sample.combine_chunks())
        batches = list(slice_batches_by_bytes(sample.to_batches()))
        feature_scores = _select_features(batches)
        embeddings = rng.normal(0, 0.01, (len(feature_scores), _EMBEDDING)).astype(
            np.float32
        )
        embeddings[:, 0] += feature_scores.to_numpy()
        model = cls(
            feature_scores.index, embeddings, init_weights(2 * _EMBEDDING, _HIDDEN, rng)
        )

        encoded = _Reading.of(pa.array([], pa.string())).within(model.vocabulary)
        for batch in batches:
            encoded = encoded.followed_by(
                _Reading.of(batch["text"]).within(model.vocabulary)
            )
        text_ids, windows = encoded.windows()
        labels = sample["toxic"].to_numpy().astype(np.float32)[text_ids]
        if len(np.unique(labels)) < 2:
            model.weights["output_bias"][:] = -np.inf
        else:
            model._learn(encoded, text_ids, windows, labels, config, rng)
        return model

    def score(self, corpus: Corpus) -> DataFrame:
        """Return doc_id, score (0 to 1) and n_windows for every document. The score depends only on the text.

        All overlapping windows are scored, regardless of text length. Null, empty or wordless texts have no windows
        and score 0. An empty corpus returns no rows. See `Corpus` for null ids, duplicate rows and extra columns.
        """
        model_bc = broadcast_object(corpus.rows.sparkSession, self)
        return corpus.texts().mapInArrow(
            partial(_score_batches, model_bc),
            "doc_id long, score double, n_windows long",
        )

    def score_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the score and window count for each text."""
        encoded = _Reading.of(texts).within(self.vocabulary)
        text_ids, windows = encoded.windows()
        max_logits = np.full(len(texts), -np.inf)
        np.maximum.at(
            max_logits, text_ids, self._logits(self._all_vectors(encoded), windows)
        )
        return sigmoid(max_logits), np.bincount(text_ids, minlength=len(texts))

    def _learn(
        self,
        encoded: _Reading,
        text_ids: np.ndarray,
        windows: np.ndarray,
        labels: np.ndarray,
        config: TrainingConfig,
        rng: np.random.Generator,
    ) -> None:
        optimiser = Adam(self.weights, decay=0.05)
        for epoch in range(config.passes):
            vectors = self._all_vectors(encoded)
            # The network is untrained on the first pass, so rank windows by their words' feature scores instead.
            scores = (
                self._logits(vectors, windows)
                if epoch
                else vectors[:, ::_EMBEDDING].sum(1)[windows].sum(0)
            )
            top_windows = pd.Series(scores).groupby(text_ids).idxmax().to_numpy()
            learning_rate = config.learning_rate * (1 - epoch / config.passes)
            noise = config.label_noise if epoch else 0
            for batch in rng.choice(top_windows, (config.steps, config.batch_windows)):
                is_word = windows[:, batch] >= 0
                word_ids, inverse = np.unique(
                    windows[:, batch][is_word], return_inverse=True
                )
                vectors, update_embeddings = self._vectors(encoded, word_ids)
                inputs = np.zeros((*is_word.shape, vectors.shape[1]), np.float32)
                inputs[is_word] = vectors[inverse]
                logits, backward = run(self.weights, inputs.mT, is_word, training=True)
                probs = sigmoid(logits)
                targets = labels[batch] * probs / (probs + (1 - probs) * noise + 1e-9)
                gradients, d_inputs = backward((probs - targets) / len(batch))
                optimiser.step(gradients, learning_rate)
                # Use plain SGD for the embeddings: Adam would let a rare feature overfit to a single document.
                update_embeddings(
                    10
                    * learning_rate
                    * _sum_rows_by_group(inverse, d_inputs.mT[is_word], len(word_ids))
                )

    def _vectors(
        self, encoded: _Reading, word_ids: np.ndarray
    ) -> tuple[np.ndarray, Callable[[np.ndarray], None]]:
        """Return input vectors for distinct `word_ids` and a callback that applies their gradient to the embeddings."""
        counts = encoded.feature_bounds[word_ids + 1] - encoded.feature_bounds[word_ids]
        features = encoded.features[
            concat_ranges(encoded.feature_bounds[word_ids], counts)
        ]
        group_ids = 2 * lengths_to_segment_ids(counts) + (
            self.vocabulary.to_numpy()[features] & 1
        ).astype(np.int64)
        vectors = np.tanh(
            _sum_rows_by_group(group_ids, self.embeddings[features], 2 * len(word_ids))
        ).reshape(-1, 2 * _EMBEDDING)

        def update_embeddings(d_vectors: np.ndarray) -> None:
            d_sums = (d_vectors * (1 - vectors**2)).reshape(-1, _EMBEDDING)
            self.embeddings[:] -= _sum_rows_by_group(
                features, d_sums[group_ids], len(self.embeddings)
            )

        return vectors, update_embeddings

    def _all_vectors(self, encoded: _Reading) -> np.ndarray:
        """Return input vectors for all distinct words, followed by a zero vector for padding."""
        n_words = len(encoded.feature_bounds) - 1
        vectors = np.zeros((n_words + 1, 2 * _EMBEDDING), np.float32)
        for word_ids in np.array_split(np.arange(n_words), n_words // 2**14 + 1):
            vectors[word_ids] = self._vectors(encoded, word_ids)[0]
        return vectors

    def _logits(self, vectors: np.ndarray, windows: np.ndarray) -> np.ndarray:
        batches = np.array_split(
            windows, windows.shape[1] // _WINDOWS_PER_BATCH + 1, axis=1
        )
        return np.concatenate(
            [run(self.weights, vectors[batch].mT, batch >= 0)[0] for batch in batches]
        )


def _sum_rows_by_group(
    group_ids: np.ndarray, rows: np.ndarray, n_groups: int
) -> np.ndarray:
    return np.stack(
        [np.bincount(group_ids, column, n_groups) for column in rows.T], axis=1
    ).astype(np.float32)


def sample_training_data(
    corpus: Corpus, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Return a sample of doc_id, text and toxic. Sampling uses ids and sizes, so only sampled texts are transferred."""
    labels_df = labels.select(
        F.col("doc_id").cast("long"), F.col("toxic").cast("int")
    ).where(F.col("toxic").isin(0, 1))
    matched_df = (
        labels_df.groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(corpus.texts(), "doc_id", "left_semi")
    )
    hashed_df = materialize(matched_df).withColumn(
        "draw", F.xxhash64(F.lit(config.seed), "doc_id")
    )
    clean_df, toxic_df = (
        hashed_df.where(F.col("toxic") == label)
        .orderBy("draw")
        .limit(config.max_documents // 2)
        for label in (0, 1)
    )
    size = F.octet_length("text").alias("n_bytes")
    byte_limit = config.max_bytes // 2
    sample_df = materialize(
        corpus.texts().join(broadcast_if_small(clean_df.union(toxic_df)), "doc_id")
    ).where(size <= byte_limit)

    sizes = (
        sample_df.select("toxic", "draw", size)
        .toArrow()
        .to_pandas()
        .sort_values("draw")
    )
    over_limit = sizes[
        sizes.astype(np.int64).groupby("toxic")["n_bytes"].cumsum() > byte_limit
    ]
    for label, cutoff in over_limit.groupby("toxic")["draw"].min().items():
        sample_df = sample_df.where(
            (F.col("toxic") != label) | (F.col("draw") < cutoff)
        )
    return sample_df


def _deduplicate_sample(sample: pa.Table) -> pa.Table:
    """Drop near-duplicate texts, keeping the first occurrence.

    Duplicates of a toxic text would make all its rare words look predictive. A text is a near-duplicate if at least
    half of its smallest shingle hashes appear in the sketches of earlier texts with the same label.
    """
    seen, is_original = set(), []
    for batch in slice_batches_by_bytes(sample.to_batches()):
        shingles, offsets = compute_shingles(batch["text"], width=5)
        for doc_shingles, toxic in zip(
            np.split(shingles, offsets[1:-1]), batch["toxic"].to_pylist()
        ):
            sketch = {
                (toxic, shingle) for shingle in doc_shingles[:_SKETCH_SIZE].tolist()
            }
            is_original.append(2 * len(sketch & seen) < len(sketch))
            seen |= sketch
    return sample.filter(pa.array(is_original, pa.bool_()))


def _select_features(batches: list[pa.RecordBatch]) -> pd.Series:
    """Select the vocabulary and return each feature's toxicity score, which initialises embedding dimension 0."""
    counts = pd.DataFrame(
        index=pd.Index([], np.uint64), columns=["all", "toxic"], dtype=np.float32
    )
    for batch in batches:
        encoded = _Reading.of(batch["text"])
        pairs = pd.unique(
            lengths_to_segment_ids(np.diff(encoded.text_bounds)) << 32
            | encoded.word_numbers
        )
        word_ids = pairs & (2**32 - 1)
        is_toxic = batch["toxic"].to_numpy()[pairs >> 32]
        word_counts = np.stack(
            [np.bincount(word_ids), np.bincount(word_ids, is_toxic)], axis=1
        ).astype(np.float32)
        batch_counts = pd.DataFrame(
            word_counts[lengths_to_segment_ids(np.diff(encoded.feature_bounds))],
            encoded.features,
            counts.columns,
        )
        counts = pd.concat([counts, batch_counts]).groupby(level=0, sort=False).sum()

    n = counts["all"].to_numpy()
    n_toxic = counts["toxic"].to_numpy()
    base_rate = (n_toxic.sum() + 1) / (n.sum() + 2)
    rate = np.clip(n_toxic / n, 1e-6, 1 - 1e-6)
    llr = n * (
        rate * np.log(rate / base_rate)
        + (1 - rate) * np.log((1 - rate) / (1 - base_rate))
    )
    purity = np.maximum(rate - base_rate, 0) / (1 - base_rate)
    # Correct for multiple comparisons: among N features, chance alone gives a log-likelihood ratio of about log(N).
    significance = np.clip(llr / np.log(len(counts) + 2) - 0.6, 0, None)
    feature_scores = pd.Series(purity**4 * np.tanh(significance), counts.index)
    predictive_features = (
        feature_scores[feature_scores > 0.01].nlargest(_TELLING_FEATURES).index
    )
    return feature_scores[
        predictive_features.union(counts["all"].nlargest(_COMMON_FEATURES).index)
    ]


def _score_batches(
    model: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches_by_bytes(batches):
        scores, n_windows = model.value.score_texts(batch["text"])
        yield pa.record_batch(
            {"doc_id": batch["doc_id"], "score": scores, "n_windows": n_windows}
        )
