import zlib
from collections import Counter
from functools import reduce
from itertools import pairwise

import numpy as np
import pytest
from knotwork.llm.classifier import (
    REPEATED_WORD_FEATURE,
    HASH_MULTIPLIER,
    WORDS_PER_CHUNK,
    SubwordModel,
    TrainingConfig,
    filter_by_score,
    hash_features,
    score_documents,
    train_classifier,
    sample_training_data,
)
from knotwork.plans.frames import create_local_dataframe
from tests.llm.corpus import make_documents, edge_case_rows, prose
from tests.support import collect_rows

LABEL_COLUMNS = "doc_id bigint, label int"


def junk(seed, n_words: int) -> str:
    """Generate deliberately corrupted text for the tests."""
    return prose(seed, n_words).replace(" ", "$$ ")


def labelled(spark, n_docs: int):
    rows = [(n, (prose if n % 2 else junk)(n, 60)) for n in range(n_docs)]
    labels = [
        *((n, n % 2) for n in range(n_docs)),
        (0, 1),
        (900, 0),
        (901, None),
        (903, 7),
        (None, 1),
    ]
    return rows, create_local_dataframe(spark, labels, LABEL_COLUMNS)


def reference_features(text: str | None, bucket_bits: int) -> Counter:
    def polynomial_hash(values) -> int:
        return reduce(
            lambda acc, value: (acc * int(HASH_MULTIPLIER) + value) % 2**32, values
        )

    words = (text or "").encode().split()
    unigrams = [zlib.crc32(word) for word in words]
    bigrams = [
        REPEATED_WORD_FEATURE if first == second else polynomial_hash([first, second])
        for first, second in pairwise(unigrams)
    ]
    code_points = [
        ord(character) for character in b" ".join([b"", *words, b""]).decode()
    ]
    char_ngrams = [
        polynomial_hash(code_points[start : start + size])
        for size in (3, 4)
        for start in range(len(code_points) - size + 1)
    ]
    return Counter(
        polynomial_hash([feature, 0]) >> 32 - bucket_bits
        for feature in unigrams + bigrams + char_ngrams
    )


def reference_shares_and_probabilities(
    model: SubwordModel, text: str | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fraction of a text's features in each hash bucket, and the class probabilities."""
    counts = reference_features(text, len(model.embeddings).bit_length() - 1)
    frequencies = np.array(
        [counts[bucket] for bucket in range(len(model.embeddings))]
    ) / max(counts.total(), 1)
    exp_logits = np.exp(model.output @ (frequencies @ model.embeddings) + model.bias)
    return frequencies, exp_logits / exp_logits.sum()


@pytest.mark.parametrize("n_words", [0, 1, 2, WORDS_PER_CHUNK, WORDS_PER_CHUNK + 1])
def test_hash_features_matches_reference_at_boundary_lengths(n_words):
    text = "é " * (n_words > 0) + prose(n_words, max(n_words - 1, 0))
    actual = Counter(
        bucket
        for chunk in hash_features(text.encode(), 24)
        for bucket in chunk.tolist()
    )
    assert actual == reference_features(text, 24)


def test_training_and_scoring_match_reference(spark):
    config = TrainingConfig(bucket_bits=7, dimensions=3, epochs=2)
    texts = [prose(1, 9), junk(2, 30), "", prose(3, 20)]
    labels = [1, 0, 0, 1]
    rng = np.random.default_rng(config.seed)
    reference = SubwordModel(
        np.zeros((2**7, 3)), rng.normal(0, 3**-0.5, (2, 3)), np.zeros(2)
    )
    for step, example_idx in enumerate([*rng.permutation(4), *rng.permutation(4)]):
        frequencies, probabilities = reference_shares_and_probabilities(
            reference, texts[example_idx]
        )
        error = (
            config.learning_rate
            * (1 - step / 8)
            * (probabilities - np.eye(2)[labels[example_idx]])
        )
        mean_embedding = frequencies @ reference.embeddings
        reference = SubwordModel(
            reference.embeddings
            - np.outer(frequencies, error @ reference.output)
            / (frequencies @ frequencies or 1),
            reference.output
            - np.outer(error, mean_embedding) / (1 + mean_embedding @ mean_embedding),
            reference.bias - error / 3,
        )
    model = SubwordModel.fit([text.encode() for text in texts], labels, config)
    assert all(
        getattr(model, name) == pytest.approx(weights, abs=1e-5)
        for name, weights in vars(reference).items()
    )
    scores = collect_rows(
        score_documents(make_documents(spark, edge_case_rows()), model)
    )
    assert [score for _, score in scores] == pytest.approx(
        [
            reference_shares_and_probabilities(reference, text)[1][1]
            for _, text in edge_case_rows()
        ]
    )


def test_scores_unseen_and_edge_case_texts_without_truncation(spark):
    rows, labels = labelled(spark, 80)
    unseen = [
        (-1, prose(-1, 60)),
        (-2, junk(-2, 60)),
        (-3, f"{prose(-3, 70_000)} {junk(-3, 300_000)}"),
    ]
    documents = make_documents(spark, [*rows, *unseen, *edge_case_rows()])
    model = train_classifier(documents, labels)
    scores = collect_rows(score_documents(documents, model))
    assert len(scores) == documents.count() and all(
        0 <= score <= 1 for _, score in scores
    )
    score_by_id = dict(scores)
    assert (
        score_by_id[-1] > 0.8
        and score_by_id[-2] < 0.2
        and score_by_id[-3] < 0.3
        and score_by_id[900] == score_by_id[901]
    )
    filtered_df = filter_by_score(documents, model)
    assert filtered_df.columns == documents.columns and filtered_df.count() == sum(
        score >= 0.3 for _, score in scores
    )


def test_training_sample_respects_limits_regardless_of_partitioning(spark):
    rows, labels = labelled(spark, 80)
    documents = make_documents(spark, rows * 2)
    assert (
        sample_training_data(documents, labels, TrainingConfig(max_examples=10)).count()
        == 10
    )
    config = TrainingConfig(max_sample_bytes=4000, max_example_bytes=900)
    sample = collect_rows(sample_training_data(documents, labels, config))
    assert sorted(sample) == sorted(
        collect_rows(sample_training_data(documents.repartition(2), labels, config))
    )
    assert 3100 < sum(len(text.encode()) for text, _ in sample) <= 4000 and {
        label for _, label in sample
    } == {1}


def test_empty_training_set_yields_neutral_scores(spark):
    model = train_classifier(
        make_documents(spark, []), create_local_dataframe(spark, [], LABEL_COLUMNS)
    )
    assert collect_rows(
        score_documents(make_documents(spark, [(1, "any text")]), model)
    ) == [(1, 0.5)]
    assert score_documents(make_documents(spark, []), model).count() == 0
