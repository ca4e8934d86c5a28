"""A toxicity classifier: logistic regression over hashed word n-grams and skip-grams, trained by FTRL-proximal.

FTRL-proximal (McMahan et al., "Ad click prediction: a view from the trenches", 2013) uses per-feature learning
rates, and its L1 penalty sets most weights to exactly zero. The result is a sparse model: a short list of
features and weights, which is broadcast for scoring.

A single insult makes a long text toxic, so features are presence-based and not normalized by length. Each is scaled
by its log-count ratio between the classes (Wang and Manning, "Baselines and bigrams", 2012), minus a noise margin.

Training is distributed over shards of examples. In each epoch every shard runs FTRL from the shared state, and the
states are averaged. Shard assignment and order are derived from the ids, so the model is independent of partitioning.
Texts are never truncated, each row is scored independently, and other columns are ignored.
"""

import math
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    lit,
    pmod,
    size,
    xxhash64,
    zeroifnull,
)

from velotally.llm.ragged import Ragged, run_start_mask
from velotally.llm.tables import (
    deduplicate_by_doc_id,
    store,
    materialize_result,
    select_text_columns,
)
from velotally.llm.text import (
    ALPHANUMERIC,
    Texts,
    iter_chunk_slices,
    iter_chunks,
    hash_word_ngrams,
)
from velotally.session import pickle_module_by_value

pickle_module_by_value(__name__)

# Size of the hashed feature space, which bounds everything that is collected or broadcast.
FEATURE_BITS = 22
N_FEATURES = 1 << FEATURE_BITS
# Unigrams, bigrams, and skip-grams with a gap of one word.
NGRAM_OFFSETS = ((0,), (0, 1), (0, 2))

_NOISE_MARGIN = 1.5
_BIAS_VALUE = 3.0
_MINI_BATCH_SIZE = 16
_FEATURES_PER_SHARD = 5_000_000
_VECTOR_BLOCKS = 64
# State updates are quantized to integer multiples of this step, so their sum is order-independent.
_QUANTIZATION_STEP = 2.0**-12
_EXAMPLE_SCHEMA = pa.schema({"toxic": pa.int32(), "slots": pa.list_(pa.int32())})


class TrainingConfig(NamedTuple):
    """Training hyperparameters. Labels are deterministically downsampled to at most ``max_examples``.

    Toxic texts are rare, so they get a class weight of ``toxic_weight``.
    """

    max_examples: int = 200_000
    examples_per_shard: int = 10_000
    epochs: int = 5
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 4.0
    l2: float = 1.0
    toxic_weight: float = 3.0

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute the weights from the adjusted gradient sums ``z`` and the sums of squared gradients ``n``."""
        return (
            -np.sign(z)
            * np.maximum(np.abs(z) - self.l1, 0)
            / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)
        )


class ToxicityModel(NamedTuple):
    """A sparse linear model: hashed ``features``, their nonzero ``weights``, and the ``bias``."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model as rows of ``feature`` and ``weight``. The bias is stored as feature -1."""
        features = np.append(-1, self.features)
        weights = np.append(self.bias, self.weights)
        return spark.createDataFrame(pa.table({"feature": features, "weight": weights}))

    @classmethod
    def from_table(cls, table: DataFrame) -> "ToxicityModel":
        """Load a model from the output of ``to_table``."""
        rows = table.toArrow().sort_by("feature")
        return cls(
            rows["feature"].to_numpy()[1:],
            rows["weight"].to_numpy()[1:],
            rows["weight"][0].as_py(),
        )


def train(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the ``text`` of the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    Other label values are ignored, and a document is toxic if any of its labels is 1. Documents are deduplicated
    with ``tables.deduplicate_by_doc_id``. With no training examples, every text scores 0.5.
    """
    examples = deduplicate_by_doc_id(select_text_columns(documents)).join(
        broadcast(_sample_labels(labels, config.max_examples)), "doc_id"
    )
    feature_values = _compute_feature_values(examples)
    features = np.flatnonzero(feature_values)
    feature_values = np.append(feature_values[features], _BIAS_VALUE)
    shards = materialize_result(
        documents.sparkSession,
        lambda: _build_shards(_encode_examples(examples, features), config),
        "shards",
    )
    n_shards = max(shards.count(), 1)
    state = np.zeros((2, len(feature_values)))
    for _ in range(config.epochs):
        state += _sum_shard_updates(shards, state, feature_values, config) / n_shards
    weights = config.weights(*state) * feature_values
    nonzero_indices = np.flatnonzero(weights[:-1])
    return ToxicityModel(
        features[nonzero_indices], weights[nonzero_indices], float(weights[-1])
    )


def score_toxicity(spark: SparkSession, text: Column, model: ToxicityModel) -> Column:
    """Return a toxicity score from 0 to 1. Null texts and texts without words are scored from the bias alone."""
    broadcast_model = spark.sparkContext.broadcast((model.features, model.weights))
    bias = model.bias

    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        weights = np.bincount(*broadcast_model.value, minlength=N_FEATURES)
        has_weight = weights != 0
        for batch in batches:
            feature_chunks = [
                extract_hashed_features(batch[row_slice], has_weight)
                for row_slice in iter_chunk_slices(batch)
            ]
            margins = [
                np.bincount(chunk.owners, weights[chunk.values], len(chunk.sizes))
                for chunk in feature_chunks
            ]
            yield pa.array(_sigmoid(np.concatenate(margins) + bias))

    return arrow_udf(score, "double")(text.cast("string"))


def extract_hashed_features(
    texts: pa.Array, feature_mask: np.ndarray | None = None
) -> Ragged:
    """Return the distinct hashed features of each text, optionally filtered by ``feature_mask``."""
    words = Texts.of(texts).lowered().words(ALPHANUMERIC)
    pair_arrays = []
    for word_offsets in NGRAM_OFFSETS:
        ngrams = hash_word_ngrams(words, word_offsets)
        ngrams = Ragged(
            (ngrams.values >> np.uint64(64 - FEATURE_BITS)).view(np.int64),
            ngrams.offsets,
        )
        ngrams = (
            ngrams
            if feature_mask is None
            else ngrams.where(feature_mask[ngrams.values])
        )
        pair_arrays.append(ngrams.owners * N_FEATURES + ngrams.values)
    pairs = np.sort(np.concatenate(pair_arrays))
    pairs = pairs[run_start_mask(pairs)]
    return Ragged.from_owners(
        pairs & (N_FEATURES - 1), pairs >> FEATURE_BITS, len(texts)
    )


def _sample_labels(labels: DataFrame, max_examples: int) -> DataFrame:
    """Return a deterministic sample of at most ``max_examples`` rows of ``doc_id`` and ``toxic``."""
    valid_labels = (
        labels.where(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    sample_key = pmod(xxhash64(lit("sample"), "doc_id"), lit(1 << 53)) / (1 << 53)
    sampled_labels = valid_labels.where(
        sample_key * valid_labels.count() < max_examples
    )
    return store(
        sampled_labels.orderBy(sample_key, "doc_id").limit(max_examples),
        "toxicity_labels",
    )


def _compute_feature_values(examples: DataFrame) -> np.ndarray:
    """Compute each feature's absolute log-count ratio minus a noise margin, clipped at 0. Most values are 0."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        counts = np.zeros(2 * N_FEATURES, np.int32)
        for chunk in iter_chunks(batches):
            features = extract_hashed_features(chunk["text"])
            np.add.at(
                counts,
                chunk["toxic"].to_numpy()[features.owners] * N_FEATURES
                + features.values,
                np.int32(1),
            )
        return counts

    totals = _sum_partition_vectors(
        examples, count_features, np.zeros(2 * N_FEATURES, np.int32)
    ).astype(np.float32)
    clean_counts, toxic_counts = totals.reshape(2, N_FEATURES)
    toxic_fraction = float(
        (toxic_counts.sum(dtype=float) + 1) / (totals.sum(dtype=float) + 2)
    )
    clean_counts = clean_counts + 2 * (1 - toxic_fraction)
    toxic_counts = toxic_counts + 2 * toxic_fraction
    log_ratio = np.log(
        toxic_counts / clean_counts * ((1 - toxic_fraction) / toxic_fraction)
    )
    return np.maximum(
        np.abs(log_ratio)
        - _NOISE_MARGIN * np.sqrt(1 / toxic_counts + 1 / clean_counts),
        0,
    )


def _encode_examples(examples: DataFrame, features: np.ndarray) -> DataFrame:
    """Encode each example as ``slots``, the indices of its features in ``features``."""
    broadcast_features = examples.sparkSession.sparkContext.broadcast(features)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        feature_mask = np.zeros(N_FEATURES, bool)
        feature_mask[broadcast_features.value] = True
        for chunk in iter_chunks(batches):
            hashes = extract_hashed_features(chunk["text"], feature_mask)
            indices = Ragged(
                np.searchsorted(broadcast_features.value, hashes.values).astype(
                    np.int32
                ),
                hashes.offsets,
            )
            yield chunk.select(["doc_id", "toxic"]).append_column(
                "slots", indices.to_arrow()
            )

    return examples.mapInArrow(encode, "doc_id bigint, toxic int, slots array<int>")


def _build_shards(encoded: DataFrame, config: TrainingConfig) -> DataFrame:
    """Serialize each shard's ``examples`` in hash order into one row of Arrow data, to avoid a shuffle per epoch."""

    def serialize_shard(shard: pa.Table) -> pa.Table:
        (examples,) = (
            shard.sort_by("draw")
            .select(_EXAMPLE_SCHEMA.names)
            .cast(_EXAMPLE_SCHEMA)
            .combine_chunks()
            .to_batches()
        )
        return pa.table({"examples": [examples.serialize().to_pybytes()]})

    encoded = store(encoded, "toxicity_examples")
    n_examples, n_entries = encoded.select(
        count("*"), zeroifnull(F.sum(size("slots")))
    ).first()
    n_shards = math.ceil(
        max(n_examples / config.examples_per_shard, n_entries / _FEATURES_PER_SHARD, 1)
    )
    id_hash = xxhash64("doc_id")
    by_shard = encoded.withColumns(
        {"draw": id_hash, "shard": pmod(id_hash, lit(n_shards))}
    ).groupBy("shard")
    return by_shard.applyInArrow(serialize_shard, "examples binary")


def _sum_shard_updates(
    shards: DataFrame,
    state: np.ndarray,
    feature_values: np.ndarray,
    config: TrainingConfig,
) -> np.ndarray:
    """Run one FTRL pass over each shard, starting from ``state``, and return the sum of the state updates."""
    broadcast_inputs = shards.sparkSession.sparkContext.broadcast(
        (state, feature_values)
    )

    def train_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        initial_state, feature_values = broadcast_inputs.value
        total_update = np.zeros(initial_state.shape, np.int64)
        for serialized in (shard for batch in batches for shard in batch["examples"]):
            final_state = _run_ftrl(
                pa.ipc.read_record_batch(serialized.as_py(), _EXAMPLE_SCHEMA),
                initial_state.copy(),
                feature_values,
                config,
            )
            total_update += np.rint(
                (final_state - initial_state) / _QUANTIZATION_STEP
            ).astype(np.int64)
        return total_update.ravel()

    return (
        _sum_partition_vectors(
            shards, train_partition, np.zeros(state.size, np.int64)
        ).reshape(state.shape)
        * _QUANTIZATION_STEP
    )


def _sum_partition_vectors(
    df: DataFrame,
    compute_vector: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    total: np.ndarray,
) -> np.ndarray:
    """Compute an integer vector for each partition and add them all to ``total`` in place.

    The vectors are long and their values small, so they are shuffled as compressed blocks and summed in parallel.
    """
    dtype = total.dtype

    def compress_block(block_id: int, values: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {"block": [block_id], "numbers": [zlib.compress(values, level=1)]}
        )

    def decompress_block(payload: bytes) -> np.ndarray:
        return np.frombuffer(zlib.decompress(payload), dtype)

    def emit_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = enumerate(np.array_split(compute_vector(batches), _VECTOR_BLOCKS))
        return (
            compress_block(block_id, values)
            for block_id, values in blocks
            if values.any()
        )

    def sum_blocks(
        key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield compress_block(
            key[0].as_py(),
            sum(
                decompress_block(payload.as_py())
                for batch in batches
                for payload in batch["numbers"]
            ),
        )

    schema = "block bigint, numbers binary"
    blocks = np.array_split(total, _VECTOR_BLOCKS)
    sums = store(
        df.mapInArrow(emit_blocks, schema)
        .groupBy("block")
        .applyInArrow(sum_blocks, schema),
        "vector_sums",
    )
    for block_id, payload in sums.collect():
        blocks[block_id] += decompress_block(payload)
    return total


def _run_ftrl(
    examples: pa.RecordBatch,
    state: np.ndarray,
    feature_values: np.ndarray,
    config: TrainingConfig,
) -> np.ndarray:
    """Update ``state`` in place with mini-batch FTRL. The last feature is the bias, present in every example."""
    z, n = state
    for start in range(0, len(examples), _MINI_BATCH_SIZE):
        batch = examples[start : start + _MINI_BATCH_SIZE]
        batch_features = Ragged.from_arrow(batch["slots"])
        row_indices = np.append(batch_features.owners, np.arange(len(batch)))
        active, inverse = np.unique(
            np.append(batch_features.values, np.full(len(batch), len(z) - 1)),
            return_inverse=True,
        )
        weights = config.weights(z[active], n[active])
        labels = batch["toxic"].to_numpy()
        errors = (
            _sigmoid(
                np.bincount(row_indices, (weights * feature_values[active])[inverse])
            )
            - labels
        )
        errors *= np.where(labels, config.toxic_weight, 1)
        gradient = np.bincount(inverse, errors[row_indices]) * feature_values[active]
        z[active] += (
            gradient
            - (np.sqrt(n[active] + gradient**2) - np.sqrt(n[active]))
            / config.alpha
            * weights
        )
        n[active] += gradient**2
    return state


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
