"""A text classifier based on subword embeddings (see Joulin et al., "Bag of Tricks", 2016).

Words, word bigrams and character n-grams are hashed to learned embeddings. A document is represented by its mean
embedding, from which a softmax layer predicts the class. The model is fitted on a bounded sample and then scores
every text without a shuffle.
"""

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from knotwork.llm.texts import make_text_udf, to_utf8_bytes

NUM_CLASSES = 2
CHAR_NGRAM_SIZES = range(3, 5)
WORDS_PER_CHUNK = 2**16
# An odd multiplier near 2**32 divided by the golden ratio, which mixes every input bit into the high bits.
HASH_MULTIPLIER = np.uint32(2654435761)
REPEATED_WORD_FEATURE = 1
MIN_SCORE = 0.3


@dataclass(frozen=True)
class TrainingConfig:
    """Model hyperparameters and training sample limits.

    Labelled texts are sampled in a seeded random order, up to `max_examples` texts and `max_sample_bytes` in
    total. An id with more than `max_example_bytes` of text is skipped rather than truncated.
    """

    bucket_bits: int = 18
    dimensions: int = 8
    epochs: int = 5
    learning_rate: float = 0.3
    max_examples: int = 5000
    max_sample_bytes: int = 12 * 2**20
    max_example_bytes: int = 2**18
    seed: int = 0


def hash_features(text: bytes, bucket_bits: int) -> Iterator[np.ndarray]:
    """Yield the hash buckets of all features in a text, including duplicates, one chunk of words at a time.

    A feature belongs to the chunk it ends in, so each chunk uses the preceding word and characters as context.
    """
    all_words, left_context = text.split(), " "
    for start in range(0, len(all_words), WORDS_PER_CHUNK):
        words = all_words[start : start + WORDS_PER_CHUNK]
        unigrams = np.fromiter(
            map(zlib.crc32, all_words[max(start - 1, 0) : start] + words), np.uint32
        )
        # All repeated-word bigrams share one feature, so the learned weights generalize to unseen words.
        bigrams = np.where(
            unigrams[:-1] == unigrams[1:],
            REPEATED_WORD_FEATURE,
            unigrams[:-1] * HASH_MULTIPLIER + unigrams[1:],
        )
        hashes = [unigrams[-len(words) :], bigrams]
        chunk_text = b" ".join([*words, b""]).decode(errors="replace")
        ngrams = code_points = np.frombuffer(
            (left_context + chunk_text).encode("utf-32-le"), "<u4"
        )
        for size in range(2, CHAR_NGRAM_SIZES.stop):
            ngrams = ngrams[:-1] * HASH_MULTIPLIER + code_points[size - 1 :]
            if size in CHAR_NGRAM_SIZES:
                hashes.append(ngrams[-len(chunk_text) :])
        left_context = (left_context + chunk_text)[-CHAR_NGRAM_SIZES.stop :]
        yield np.concatenate(hashes) * HASH_MULTIPLIER >> (32 - bucket_bits)


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max())
    return weights / weights.sum()


@dataclass(frozen=True)
class SubwordModel:
    """A subword classifier. `embeddings` has one row per hash bucket, and `output` has one row per class."""

    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(
        cls,
        texts: Sequence[bytes],
        labels: Sequence[int],
        config: TrainingConfig = TrainingConfig(),
    ) -> "SubwordModel":
        """Fit with SGD on the cross-entropy loss, one text per step, decaying the learning rate linearly to zero."""
        rng = np.random.default_rng(config.seed)
        embeddings = np.zeros((2**config.bucket_bits, config.dimensions), np.float32)
        output = rng.normal(
            0, config.dimensions**-0.5, (NUM_CLASSES, config.dimensions)
        ).astype(np.float32)
        bias = np.zeros(NUM_CLASSES, np.float32)
        # Viewing each row as a single item makes writes several times faster than element-wise assignment.
        row_view = embeddings.view(np.dtype((np.void, embeddings[0].nbytes))).ravel()
        feature_bags = [_build_feature_bag(text, config.bucket_bits) for text in texts]
        order = np.concatenate(
            [rng.permutation(len(feature_bags)) for _ in range(config.epochs)]
        )
        for step, example_index in enumerate(order):
            learning_rate = config.learning_rate * (1 - step / len(order))
            buckets, frequencies = feature_bags[example_index]
            vectors = embeddings.take(buckets, axis=0)
            mean = frequencies @ vectors
            logit_grad = _softmax(output @ mean + bias)
            logit_grad[labels[example_index]] -= 1
            # Divide by the squared norm of the frequencies so the update to the mean is independent of text length.
            vectors -= np.dot(
                (frequencies / (frequencies @ frequencies or 1))[:, None],
                (learning_rate * logit_grad @ output)[None, :],
            )
            row_view.put(buckets, vectors.view(row_view.dtype))
            output -= learning_rate * np.outer(logit_grad, mean) / (1 + mean @ mean)
            bias -= learning_rate * logit_grad / config.dimensions
        return cls(embeddings, output, bias)

    def table(self) -> pa.Table:
        """Serialize the weights to a single-row Arrow table, with each matrix flattened."""
        return pa.table(
            {name: [weights.ravel()] for name, weights in vars(self).items()}
        )

    @classmethod
    def from_table(cls, table: pa.Table) -> "SubwordModel":
        embeddings, output, bias = (
            table[name][0].values.to_numpy()
            for name in ("embeddings", "output", "bias")
        )
        dimensions = len(output) // NUM_CLASSES
        return cls(
            embeddings.reshape(-1, dimensions), output.reshape(-1, dimensions), bias
        )

    def score(self, text: str | Column) -> Column:
        """Return the probability of label 1. Averaging commutes with the output layer, so tasks get per-bucket logits."""
        return make_text_udf(
            partial(_score_texts, self.output @ self.embeddings.T, self.bias), "double"
        )(text)


def _build_feature_bag(text: bytes, bucket_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a text's distinct hash buckets and their relative frequencies."""
    features = np.concatenate(
        [np.empty(0, np.uint32), *hash_features(text, bucket_bits)]
    )
    buckets, counts = np.unique(features, return_counts=True)
    return buckets, (counts / max(len(features), 1)).astype(np.float32)


def _score_texts(
    bucket_logits: np.ndarray, bias: np.ndarray, texts: pa.Array
) -> list[float]:
    def score_text(text: bytes) -> float:
        logit_sums, n_features = np.zeros(NUM_CLASSES), 0
        for features in hash_features(text, bucket_logits.shape[1].bit_length() - 1):
            logit_sums += bucket_logits.take(features, axis=1).sum(
                axis=1, dtype=np.float64
            )
            n_features += len(features)
        return _softmax(logit_sums / max(n_features, 1) + bias)[1]

    return [score_text(text) for text in to_utf8_bytes(texts)]


def sample_training_data(
    documents_df: DataFrame,
    labels_df: DataFrame,
    config: TrainingConfig = TrainingConfig(),
) -> DataFrame:
    """Sample `(text, label)` rows within `config` limits. Selection uses ids and sizes to avoid shuffling texts."""
    sort_keys = [F.xxhash64("doc_id", F.lit(config.seed)), "doc_id"]
    texts_df = documents_df.selectExpr("doc_id", "coalesce(text, '') AS text")
    valid_labels_df = (
        labels_df.where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"))
    )
    candidates_df = (
        valid_labels_df.join(texts_df, "doc_id", "left_semi")
        .orderBy(*sort_keys)
        .limit(config.max_examples)
    )
    cumulative_window = Window.orderBy(*sort_keys)
    selected_df = (
        texts_df.join(F.broadcast(candidates_df), "doc_id")
        .groupBy("doc_id", "label")
        .agg(
            F.count("*").alias("n_texts"),
            F.sum(F.octet_length("text")).alias("n_bytes"),
        )
        .where(
            (F.col("n_bytes") <= config.max_example_bytes)
            & (F.col("n_texts") <= config.max_examples)
        )
        .withColumns(
            {
                name: F.sum(name).over(cumulative_window)
                for name in ("n_texts", "n_bytes")
            }
        )
        .where(
            (F.col("n_bytes") <= config.max_sample_bytes)
            & (F.col("n_texts") <= config.max_examples)
        )
    )
    return texts_df.join(F.broadcast(selected_df), "doc_id").select("text", "label")


def train_classifier(
    documents_df: DataFrame,
    labels_df: DataFrame,
    config: TrainingConfig = TrainingConfig(),
) -> SubwordModel:
    """Fit a model on `(doc_id, text)` rows and `(doc_id, label)` rows. Features come from the text only.

    Labels other than 0 and 1, null ids and other columns are ignored. Conflicting labels resolve to 0. Null text is
    treated as empty, so its score depends only on the bias. With no training examples, every text scores 0.5.
    """
    sample = sample_training_data(documents_df, labels_df, config).toArrow()
    sample = sample.sort_by([("text", "ascending"), ("label", "ascending")])
    return SubwordModel.fit(
        to_utf8_bytes(sample["text"]), sample["label"].to_pylist(), config
    )


def score_documents(documents_df: DataFrame, model: SubwordModel) -> DataFrame:
    """Return `(doc_id, score)` for every row, computed from its full text.

    Null text is scored as empty. Duplicate rows and null ids pass through, other columns are ignored, and empty
    input gives an empty result.
    """
    return documents_df.select("doc_id", model.score("text").alias("score"))


def filter_by_score(
    documents_df: DataFrame, model: SubwordModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows scoring at least `min_score`, with all columns and no shuffle. Empty input gives an empty result."""
    return documents_df.where(model.score("text") >= min_score)
