"""Test the toxicity model on held-out texts."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    random_text,
    table,
)
from velotally.llm.toxicity import (
    ToxicityModel,
    TrainingConfig,
    extract_hashed_features,
    score_toxicity,
    train,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
N_TRAINING = 1_200


def collect_scores(spark, texts, model):
    scores_df = documents(spark, texts).select(
        "doc_id", score_toxicity(spark, col("text"), model).alias("score")
    )
    return np.array([row.score for row in collect_sorted_by_id(scores_df)])


@pytest.fixture(scope="module")
def examples():
    """Generate texts and labels using made-up insults, two of which differ from non-toxic phrases only in word order."""
    rng = random.Random(12)
    vocabulary = random_text(rng, 2_000).split()
    texts = []
    labels = [int(rng.random() < 0.2) for _ in range(N_TRAINING + 400)]
    for label in labels:
        words = rng.choices(vocabulary, k=rng.randrange(10, 300))
        phrases = (
            ["Zorblat!", "wet snarf", "you {} grue"]
            if label
            else ["snarf wet", "grue {} you"]
        )
        words.insert(
            rng.randrange(len(words)),
            rng.choice(phrases).format(rng.choice(vocabulary)),
        )
        texts.append(" ".join(words))
    return texts, labels


@pytest.fixture(scope="module")
def model(spark, examples):
    texts, labels = examples
    labels_df = table(spark, list(enumerate(labels[:N_TRAINING])), LABELS_SCHEMA)
    return train(
        documents(spark, texts), labels_df, TrainingConfig(examples_per_shard=500)
    )


def test_learns_unigrams_bigrams_and_skip_grams_with_sparse_weights(
    spark, examples, model
):
    texts, labels = examples
    assert (
        np.mean(
            (collect_scores(spark, texts[N_TRAINING:], model) >= 0.5)
            == labels[N_TRAINING:]
        )
        > 0.99
    )
    assert len(model.features) < 0.001 * len(
        set(extract_hashed_features(pa.array(texts)).values)
    )


def test_scores_untruncated_long_texts_and_edge_cases(spark, model):
    long_text = random_text(random.Random(13), 100_000)
    scores = collect_scores(
        spark, [long_text, f"{long_text} zorblat", *EDGE_CASE_TEXTS], model
    )
    assert (scores >= 0.5).tolist() == [False, True] + [False] * len(EDGE_CASE_TEXTS)
    assert scores[2] == scores[3] == pytest.approx(1 / (1 + np.exp(-model.bias)))


def test_model_is_unchanged_by_partitioning_duplicate_or_invalid_labels_and_round_trip(
    spark, examples, model
):
    texts, labels = examples
    rows = list(enumerate(labels[:N_TRAINING]))
    noisy_df = table(
        spark,
        [
            *rows,
            *rows[:50],
            (N_TRAINING, None),
            (N_TRAINING + 1, 7),
            (None, 1),
            (-1, 1),
        ],
        LABELS_SCHEMA,
    )
    retrained_model = train(
        documents(spark, texts).repartition(5),
        noisy_df,
        TrainingConfig(examples_per_shard=500),
    )
    restored_model = ToxicityModel.from_table(retrained_model.to_table(spark))
    assert all(
        np.array_equal(actual, expected)
        for actual, expected in zip(restored_model, model)
    )


def test_empty_training_set_scores_every_text_one_half(spark):
    model = train(
        documents(spark, []), table(spark, [], LABELS_SCHEMA), TrainingConfig(epochs=1)
    )
    assert collect_scores(spark, ["anything", None], model).tolist() == [0.5, 0.5]
    assert collect_scores(spark, [], model).tolist() == []
