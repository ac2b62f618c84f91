"""A hashed maximum-entropy language model with a class-factored softmax (Goodman, 2001; Mikolov et al., 2011).

Each word is predicted by three 16-way softmaxes: superclass, class and subclass. Classes are lexicographic ranges.
Each of the most frequent words (the anchors) has its own subclass. The words between two anchors share a subclass,
where a final softmax over unigram features distinguishes them; its optimal weights are given by the smoothed counts.
Every word in the corpus therefore has its own probability, as does one out-of-vocabulary (OOV) word per range.

Features are n-grams and skip-grams of the preceding words and their subclasses. Each (feature, softmax) pair is hashed
to one row of the weight table. Weights are initialized to 0, which is equivalent to the unigram model.

Training runs for one epoch using iterative parameter mixing (McDonald et al., 2010). In each round, every task runs SGD
on its partition starting from the current weights, and the updates are averaged. Text is never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from sharetrail.llm.arrays import binary_column, get_bytes_and_offsets, expand_ranges
from sharetrail.llm.documents import select_text_columns
from sharetrail.llm.tasks import iter_groups, rebatch_by_bytes
from sharetrail.llm.word_counts import (
    LOOKUP_SCHEMA,
    SMOOTHING,
    WordCounts,
    count_words,
    look_up_frequent_words,
    tokenize_texts,
)
from sharetrail.operators.batches import Batches, Columns, map_batches
from sharetrail.runtime import get_shuffle_partitions

_BRANCHING_FACTOR = 16
_NUM_SUBCLASSES = _BRANCHING_FACTOR**3
# For each of the three levels: the bit position of its label in the subclass id, and the index of its first softmax.
_SHIFTS = np.array([[8], [4], [0]], np.uint32)
_SOFTMAX_OFFSETS = np.array([[0], [1], [1 + _BRANCHING_FACTOR]], np.uint32)
_CUMSUM_MATRIX = np.triu(np.ones((_BRANCHING_FACTOR, _BRANCHING_FACTOR), np.float32))
# Memory access dominates the runtime, so weights are stored as 16-bit fixed-point integers with this scale.
_FIXED_POINT_SCALE = 1024
_EXP_TABLE = np.exp(np.arange(-(2**15), 2**15) / _FIXED_POINT_SCALE).astype(np.float32)

_BATCH_BYTES = 4 * 2**20
_TOKENS_PER_STEP = 2048
_TOKENS_PER_ROW = 512
# Minimum tokens that justify a training task, and maximum tokens per task, both per row of the weight table it emits.
_TRAINER_TOKENS_PER_ROW = 0.5, 32
_ROWS_PER_SHARD = 2**11
_CHANGES_PER_MERGE = 256
_ARRAY_TYPES = {"priors": np.float32, "table": np.int16, "uses": np.float32}
_UPDATE_DTYPE = np.dtype([("uses", "<f4"), ("weights", "<i2", _BRANCHING_FACTOR)])
_UPDATE_SCHEMA = "trainer bigint, shard bigint, change binary"
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class TrainingConfig:
    """Feature templates and training hyperparameters.

    Attributes:
        word_features, class_features: For each feature, the distances back to its context words or their subclasses.
            ``(1, 2)`` forms a trigram with the predicted word, and ``(2,)`` is a skip-gram that skips one word.
        table_bits, max_table_bits: Log2 of the minimum and maximum number of rows in the weight table, at 32 bytes per
            row. The table grows with the corpus in powers of two; the maximum bounds the broadcast size.
        rounds: Maximum number of rounds. A task emits its update after a number of tokens proportional to the table
            size. Each round rescans the documents to select its subset, so larger corpora use more tasks per round.
        learning_rate, inertia: A row's step size is ``learning_rate / sqrt(inertia + update count)``.
    """

    word_features: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,))
    class_features: tuple[tuple[int, ...], ...] = ((1,), (2,))
    table_bits: int = 18
    max_table_bits: int = 21
    rounds: int = 4
    learning_rate: float = 0.3
    inertia: float = 5.0

    def __post_init__(self) -> None:
        distances = [
            distance
            for feature in self.word_features + self.class_features
            for distance in feature
        ]
        if (
            min(distances, default=0) < 1
            or self.rounds < 1
            or min(self.learning_rate, self.inertia) <= 0
        ):
            raise ValueError(
                "there must be features, and their distances, the rounds and the rates must be positive"
            )
        if not _ROWS_PER_SHARD <= 2**self.table_bits <= 2**self.max_table_bits <= 2**24:
            raise ValueError(
                f"the weight table has from {_ROWS_PER_SHARD} to {2**24} rows"
            )


@dataclass(frozen=True)
class WordClasses:
    """Word-to-subclass mapping: odd ids for the sorted ``anchors``, and even ids for the ranges around them."""

    anchors: pa.Array

    def of(self, words: pa.Array) -> np.ndarray:
        """Return each word's subclass. Non-anchor words are assigned to a range by their first eight bytes."""
        anchor_idx = pc.index_in(words, self.anchors).fill_null(-1).to_numpy()
        return np.where(
            anchor_idx < 0,
            2
            * np.searchsorted(
                _encode_word_prefixes(self.anchors), _encode_word_prefixes(words)
            ),
            2 * anchor_idx + 1,
        )


@dataclass(frozen=True)
class MiniBatch:
    """A sparse batch with three examples per token, each with a softmax index, a target label and feature rows."""

    places: slice
    softmaxes: np.ndarray
    choices: np.ndarray
    rows: np.ndarray


@dataclass(frozen=True)
class Weights:
    """The model state that is broadcast to tasks.

    Attributes:
        priors: Prior probabilities from the smoothed counts, indexed by softmax and label.
        table: Feature weights that are added to the log priors, indexed by row and label.
        uses: Update count of each row.
    """

    training: TrainingConfig
    classes: WordClasses
    priors: np.ndarray
    table: np.ndarray
    uses: np.ndarray

    def copy(self) -> "Weights":
        """Return a task-local copy with canonical dtypes, since unpickled dtype objects miss NumPy's fast paths."""
        return replace(
            self,
            **{
                name: getattr(self, name).copy().view(dtype)
                for name, dtype in _ARRAY_TYPES.items()
            },
        )

    def steps(
        self, tokens: pa.DictionaryArray, offsets: np.ndarray
    ) -> Iterator[MiniBatch]:
        """Yield mini-batches of a few thousand tokens each, covering all tokens."""
        words = tokens.dictionary
        token_ids = tokens.indices.to_numpy()
        subclasses = self.classes.of(words).astype(np.uint32)
        hashes = np.fromiter(
            map(xxh32_intdigest, words.cast(pa.binary()).to_numpy(False)),
            np.uint32,
            len(words),
        )
        features = [
            *product([0], self.training.word_features),
            *product([1], self.training.class_features),
        ]
        values_by_kind = np.stack([hashes, subclasses + 1])
        max_distance = max(max(distances) for _, distances in features)
        context_lengths = np.minimum(
            expand_ranges(0, np.diff(offsets)), max_distance
        ).astype(np.min_scalar_type(max_distance))
        for start in range(0, len(token_ids), _TOKENS_PER_STEP):
            span = slice(start, min(start + _TOKENS_PER_STEP, len(token_ids)))
            window = values_by_kind.take(
                token_ids.take(np.arange(start - max_distance, span.stop), mode="clip"),
                axis=1,
            )
            contexts = np.empty((len(features), 1, span.stop - start), np.uint32)
            for feature_idx, (kind, distances) in enumerate(features):
                keys = np.uint32((feature_idx + 1) << 16)
                for distance in distances:
                    keys = (
                        keys
                        + window[kind, max_distance - distance : -distance]
                        * (context_lengths[span] >= distance)
                    ) * _HASH_MULTIPLIER
                    keys ^= keys >> 15
                contexts[feature_idx] = keys
            paths = (window[1, max_distance:] - 1) >> _SHIFTS
            softmaxes = paths // _BRANCHING_FACTOR + _SOFTMAX_OFFSETS
            rows = (
                (contexts + softmaxes) * _HASH_MULTIPLIER
                >> (33 - len(self.table).bit_length())
            ).reshape(len(features), -1)
            labels = paths & (_BRANCHING_FACTOR - 1)
            yield MiniBatch(
                span,
                softmaxes.ravel().astype(np.intp),
                labels.ravel().astype(np.intp),
                rows.astype(np.intp),
            )

    def odds(self, batch: MiniBatch) -> np.ndarray:
        """Return unnormalized probabilities, indexed by example and label."""
        logits = np.full(
            (len(batch.choices), _BRANCHING_FACTOR), len(_EXP_TABLE) // 2, np.int32
        )
        for rows in batch.rows:
            logits += self.table.take(rows, axis=0)
        scores = _EXP_TABLE.take(logits, mode="clip")
        scores *= self.priors.take(batch.softmaxes, axis=0)
        return scores

    def learn(self, batch: MiniBatch, uniform_samples: np.ndarray) -> None:
        """Take one gradient ascent step on the batch's log-likelihood, given one uniform sample per example.

        The gradient is the one-hot target minus the predicted distribution. Replacing that distribution with a label
        sampled from it gives an unbiased estimate that updates only two weights per row.
        """
        cumulative = self.odds(batch) @ _CUMSUM_MATRIX
        sampled_labels = (
            cumulative
            > uniform_samples.astype(np.float32)[:, None] * cumulative[:, -1:]
        ).argmax(axis=1)
        mismatches = np.flatnonzero(sampled_labels != batch.choices)
        rows = batch.rows.take(mismatches, axis=1)
        np.add.at(self.uses, rows.ravel(), np.float32(1))
        step_sizes = (
            _FIXED_POINT_SCALE
            * self.training.learning_rate
            / np.sqrt(self.training.inertia + self.uses.take(rows.ravel()))
        )
        step_sizes = np.ceil(step_sizes).astype(np.int16)
        np.add.at(
            self.table.ravel(),
            (rows * _BRANCHING_FACTOR + batch.choices[mismatches]).ravel(),
            step_sizes,
        )
        np.subtract.at(
            self.table.ravel(),
            (rows * _BRANCHING_FACTOR + sampled_labels[mismatches]).ravel(),
            step_sizes,
        )

    def context_gains(
        self, tokens: pa.DictionaryArray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return the log10 ratio of each token's probability in context to its unigram probability."""
        gains = np.empty(len(tokens))
        for batch in self.steps(tokens, offsets):
            scores = self.odds(batch)
            target_probs = scores.take(
                np.arange(0, scores.size, _BRANCHING_FACTOR) + batch.choices
            ) / (scores @ _CUMSUM_MATRIX[0])
            ratios = target_probs / self.priors.take(
                batch.softmaxes * _BRANCHING_FACTOR + batch.choices
            )
            gains[batch.places] = ratios.reshape(3, -1).prod(axis=0, dtype=float)
        return np.log10(gains)


@dataclass(frozen=True)
class MaxentModel:
    """A trained model: the word ``counts``, which stay distributed in Spark, and the context feature ``weights``."""

    counts: WordCounts
    weights: Weights


def train_maxent(
    docs: DataFrame, training: TrainingConfig = TrainingConfig()
) -> MaxentModel:
    """Train on all tokens of every document, including duplicate rows. Null or empty text is a single end token.

    As with any parallel SGD, the weights depend slightly on the input partitioning; the counts do not. Document ids
    may be null and are only used to assign documents to rounds. Empty input produces a model containing only the OOV
    word. Other columns are ignored.
    """
    docs = select_text_columns(docs)
    sc = docs.sparkSession.sparkContext
    counts = count_words(docs)
    weights = _init_weights(counts, training)
    max_tasks, min_tasks = (
        math.ceil((counts.tokens + 1) / (len(weights.table) * tokens_per_row))
        for tokens_per_row in _TRAINER_TOKENS_PER_ROW
    )
    num_rounds = min(training.rounds, math.ceil(min_tasks / sc.defaultParallelism))
    num_trainers = max(
        math.ceil(min_tasks / num_rounds), min(max_tasks, sc.defaultParallelism)
    )
    for round_number in range(num_rounds):
        round_docs = docs.filter(
            F.pmod(F.xxhash64("doc_id"), F.lit(num_rounds)) == round_number
        ).select("text")
        broadcast_weights = sc.broadcast(weights)
        updates = map_batches(
            round_docs.coalesce(num_trainers),
            _UPDATE_SCHEMA,
            _train,
            broadcast_weights,
            round_number,
        )
        if len(
            mean_update := _average_updates(
                updates, num_trainers, len(weights.uses) // _ROWS_PER_SHARD
            )
        ):
            update_counts = weights.uses + mean_update["uses"] / num_trainers
            weights = replace(
                weights,
                table=weights.table + mean_update["weights"],
                uses=update_counts,
            )
        broadcast_weights.destroy()
    return MaxentModel(counts, weights)


def score_documents(docs: DataFrame, model: MaxentModel) -> DataFrame:
    """Compute each document's log probability over all of its words and the end token.

    Null or empty text is a single end token. Every input row produces a result, including duplicates and rows with a
    null id. Empty input produces no rows. Other columns are ignored.

    Returns:
        ``doc_id``; ``n_tokens``; ``n_known``, the number of tokens seen in training; ``base_score``, the log10
        probability under the smoothed unigram model; and ``score``, the log10 probability under the full model.
    """
    weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    counts = model.counts
    schema = f"doc_id bigint, gain double, {LOOKUP_SCHEMA}"
    scored = counts.finish(
        map_batches(select_text_columns(docs), schema, _score, weights, counts.frequent)
    )
    # Renormalize: the unigram model has a single OOV word, whereas the full model has one per range.
    oov_correction = math.log10(
        counts.smoothed_tokens()
        / counts.smoothed_tokens(len(model.weights.classes.anchors) + 1)
    )
    score = F.col("base_score") + F.col("n_tokens") * oov_correction + F.col("gain")
    return scored.select(
        "doc_id", "n_tokens", "n_known", "base_score", score.alias("score")
    )


def _encode_word_prefixes(words: pa.Array) -> np.ndarray:
    data, offsets = get_bytes_and_offsets(words)
    byte_windows = np.ndarray(
        len(data) + 1, ">u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    excess_bits = 8 * np.maximum(8 - np.diff(offsets), 0).astype(np.uint64)
    return byte_windows[offsets[:-1]] >> excess_bits << excess_bits


def _init_weights(counts: WordCounts, training: TrainingConfig) -> Weights:
    top_words = counts.frequent.value.sort_by(
        [("count", "descending"), ("word", "ascending")]
    )[: _NUM_SUBCLASSES // 2 - 1]
    classes = WordClasses(top_words["word"].combine_chunks().sort())
    partial_counts = map_batches(
        counts.table,
        "subclass int, count bigint, words bigint",
        _count_subclasses,
        classes,
    )
    masses = np.full(_NUM_SUBCLASSES, 1e-20)
    masses[: 2 * len(classes.anchors) + 1 : 2] = SMOOTHING
    for subclass, num_tokens, num_words in (
        partial_counts.groupBy("subclass").sum("count", "words").collect()
    ):
        masses[subclass] += num_tokens + SMOOTHING * num_words
    label_masses = np.concatenate(
        [
            masses.reshape(-1, _BRANCHING_FACTOR, 1 << shift).sum(axis=2)
            for shift in _SHIFTS.ravel()
        ]
    )
    priors = (label_masses / label_masses.sum(axis=1, keepdims=True)).astype(np.float32)
    num_rows = 2 ** min(
        max((counts.tokens // _TOKENS_PER_ROW).bit_length(), training.table_bits),
        training.max_table_bits,
    )
    return Weights(
        training,
        classes,
        priors,
        np.zeros((num_rows, _BRANCHING_FACTOR), np.int16),
        np.zeros(num_rows, np.float32),
    )


def _count_subclasses(batches: Batches, classes: WordClasses) -> Columns:
    totals = np.zeros((2, _NUM_SUBCLASSES), np.int64)
    for batch in batches:
        np.add.at(
            totals[0],
            subclasses := classes.of(batch["word"]),
            batch["count"].to_numpy(),
        )
        np.add.at(totals[1], subclasses, 1)
    yield np.arange(_NUM_SUBCLASSES), *totals


def _train(batches: Batches, current: Broadcast[Weights], round_number: int) -> Columns:
    initial_weights = current.value
    partition_id = TaskContext.get().partitionId()
    local_weights = initial_weights.copy()
    rng = np.random.default_rng([round_number, partition_id])
    for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
        for mini_batch in local_weights.steps(*tokenize_texts(batch["text"])):
            local_weights.learn(
                mini_batch, rng.random(len(mini_batch.choices), np.float32)
            )
    update = np.empty(len(local_weights.uses), _UPDATE_DTYPE)
    update["uses"], update["weights"] = (
        local_weights.uses - initial_weights.uses,
        local_weights.table - initial_weights.table,
    )
    shards = binary_column(update, np.arange(0, len(update) + 1, _ROWS_PER_SHARD))
    yield np.full(len(shards), partition_id), np.arange(len(shards)), shards


def _average_updates(updates: DataFrame, num_trainers: int, shards: int) -> np.ndarray:
    """Average the trainers' updates using tree aggregation, which limits each task's fan-in to a few hundred."""
    num_partitions = get_shuffle_partitions(updates.sparkSession)
    while num_trainers > 1:
        num_trainers = math.ceil(num_trainers / _CHANGES_PER_MERGE)
        keyed = updates.withColumn(
            "group",
            F.floor(F.col("trainer") / _CHANGES_PER_MERGE) * shards + F.col("shard"),
        )
        partitioned = keyed.repartitionById(
            min(num_partitions, num_trainers * shards),
            (F.col("group") % num_partitions).cast("int"),
        )
        updates = map_batches(
            partitioned.sortWithinPartitions("group", "trainer"),
            _UPDATE_SCHEMA,
            _merge,
            shards,
        )
    return get_bytes_and_offsets(
        updates.toArrow().sort_by("shard")["change"].combine_chunks()
    )[0].view(_UPDATE_DTYPE)


def _merge(batches: Batches, shards: int) -> Columns:
    """Average each row's updates, weighted by update count so trainers that never saw a feature do not dilute it."""
    for group in iter_groups(batches, "group"):
        updates = (
            get_bytes_and_offsets(group["change"])[0]
            .view(_UPDATE_DTYPE)
            .reshape(len(group), -1)
        )
        merged = np.empty(updates.shape[1], _UPDATE_DTYPE)
        merged["uses"] = updates["uses"].sum(axis=0)
        mixing_weights = updates["uses"] / np.maximum(merged["uses"], 1)
        merged["weights"] = (
            (updates["weights"] * mixing_weights[:, :, None]).sum(axis=0).round()
        )
        yield *([index] for index in divmod(group["group"][0].as_py(), shards)), [
            merged.tobytes()
        ]


def _score(
    batches: Batches, weights: Broadcast[Weights], frequent: Broadcast[pa.Table]
) -> Columns:
    local_weights = weights.value.copy()
    for batch in rebatch_by_bytes(batches, "text", _BATCH_BYTES):
        tokens, offsets = tokenize_texts(batch["text"])
        gains = np.add.reduceat(
            local_weights.context_gains(tokens, offsets), offsets[:-1]
        )
        yield batch["doc_id"], gains, *look_up_frequent_words(
            tokens, offsets, frequent.value
        )
