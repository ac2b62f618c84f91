"""Language identification with support for multilingual documents.

Each language is a distribution over hashed byte n-grams, counted over all labelled text. A document is split into short
spans, each assumed to be in one language. Expectation-maximisation (EM) estimates the language proportions from the
span likelihoods, and the language set is selected to maximise the likelihood after a per-language penalty. An extra
background component, uniform over all n-grams, absorbs text that fits no trained language.

Only counts are shuffled, and prediction needs no shuffle. The model is sparse: a language stores only the buckets seen
in its text, at most a megabyte. Tasks materialize dense tables for only a few languages at a time.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sharetrail.llm.arrays import (
    lengths_to_offsets,
    get_bytes_and_offsets,
    expand_ranges,
)
from sharetrail.llm.documents import select_text_columns, text_or_empty
from sharetrail.llm.tasks import rebatch_by_bytes, slice_by_bytes
from sharetrail.operators.batches import Batches, Columns, map_batches
from sharetrail.operators.validation import require_columns
from sharetrail.runtime import ship_package

UNDETERMINED = "und"

_NGRAM_ORDERS = (2, 4)
_BUCKET_BITS = 16
_NUM_BUCKETS = 2**_BUCKET_BITS
_SPAN_BYTES = 32
_SMOOTHING_WEIGHT = 0.05
_BATCH_BYTES = 2**19
_BATCH_CELLS = 2**22
_LANGUAGES_PER_SHARD = 16
_PREDICTION_TYPE = (
    "struct<lang_pred: string, score: double, languages: map<string, double>>"
)
# Translation table that maps every non-letter ASCII character to a space.
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else ord(" ") for byte in range(256)
)


@dataclass(frozen=True, eq=False)
class LanguageModel:
    """Trained language profiles and the settings for selecting a document's languages.

    Attributes:
        languages: Language labels, in code point order.
        profiles: For each language, the observed buckets, indexed across all n-gram orders, and their relative
            frequencies.
        penalty: Log-likelihood gain required of each additional language, on top of half the log of the span count.
        tolerance: EM stops once an iteration improves the log-likelihood by less than this. The likelihood is
            non-decreasing and bounded above, so convergence is guaranteed.
    """

    languages: tuple[str, ...]
    profiles: tuple[tuple[np.ndarray, np.ndarray], ...]
    penalty: float = 12.0
    tolerance: float = 1e-5


def train_language_model(docs: DataFrame) -> LanguageModel:
    """Train on the full ``text`` of every row with a ``lang``. Duplicate rows each count; other columns are ignored.

    Any number of labels is supported. Without labelled rows the model has no languages.
    """
    require_columns(docs, ["text", "lang"], "documents")
    labelled = docs.select(
        F.col("lang").cast("string").alias("lang"), text_or_empty().alias("text")
    ).dropna()
    partial_counts = map_batches(
        labelled, "lang string, feature int, count bigint", _count_ngrams
    )
    totals = partial_counts.groupBy("lang", "feature").agg(
        F.sum("count").alias("count")
    )
    by_lang = totals.groupBy("lang").agg(
        F.collect_list(F.struct("feature", "count")).alias("counts")
    )
    by_lang = by_lang.toArrow().sort_by("lang")
    return LanguageModel(
        tuple(by_lang["lang"].to_pylist()),
        tuple(_build_profile(row.values) for row in by_lang["counts"]),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each document's languages from its full text alone.

    A text that is null or has no letters is labelled ``und`` with a score of 0, as is every text if the model has no
    languages. Ties go to the first language in code point order. Every input row gets a result, including duplicates
    and rows with a null id. Empty input returns no rows. Other columns are ignored.

    Returns:
        ``doc_id``; ``lang_pred``, the trained language with the largest proportion; ``score``, that proportion or, for
        monolingual text, the language's posterior probability; and ``languages``, the selected languages' proportions.
    """
    prediction = _prediction_column(docs.sparkSession, model).alias("prediction")
    return (
        select_text_columns(docs)
        .select("doc_id", prediction)
        .select("doc_id", "prediction.*")
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep rows, with all columns, for which :func:`identify_languages` finds a language scoring ``min_score`` or more.

    A model without languages cannot score text, so in that case only texts with no letters are dropped.
    """
    if not model.languages:
        return docs.filter(text_or_empty().rlike(r"\p{L}"))
    prediction = _prediction_column(docs.sparkSession, model)
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


def infer_mixtures(
    log_likelihoods: np.ndarray, offsets: np.ndarray, model: LanguageModel
) -> np.ndarray:
    """Estimate (component, document) mixture proportions from (component, span) log-likelihoods."""
    totals = np.add.reduceat(log_likelihoods, offsets[:-1], axis=1)
    span_counts = np.diff(offsets)
    proportions = (np.arange(len(totals))[:, None] == totals.argmax(axis=0)).astype(
        float
    )
    best_scores = totals.max(axis=0)
    penalties = model.penalty + np.log(span_counts) / 2
    # Assigning every span its best component is an upper bound for any mixture, which lets most documents skip EM.
    span_maxima = log_likelihoods.max(axis=0)
    upper_bounds = np.add.reduceat(span_maxima, offsets[:-1])
    ambiguous = np.flatnonzero(upper_bounds - penalties > best_scores)
    if not len(ambiguous):
        return proportions

    span_indices = expand_ranges(offsets[ambiguous], span_counts[ambiguous])
    likelihoods = np.exp(log_likelihoods[:, span_indices] - span_maxima[span_indices])
    selected = proportions[:, ambiguous] > 0
    proportions[:, ambiguous] = _select_components(
        likelihoods,
        span_counts[ambiguous],
        selected,
        penalties[ambiguous],
        model.tolerance,
    )
    return proportions


def _select_components(
    likelihoods: np.ndarray,
    span_counts: np.ndarray,
    selected: np.ndarray,
    penalties: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Run stepwise selection by penalised log-likelihood, starting from ``selected``, and return the proportions.

    Forward selection tries components in order of their proportion in the full mixture, whose likelihood also shows
    when no further component can outweigh the penalty. Backward elimination then drops those that became redundant.
    """
    starts = lengths_to_offsets(span_counts)[:-1]
    full_mixture, upper_bounds = _run_em(
        likelihoods, span_counts, np.ones_like(selected), tolerance
    )
    proportions, best_scores = _run_em(likelihoods, span_counts, selected, tolerance)

    def try_toggle(components: np.ndarray, doc_mask: np.ndarray) -> None:
        doc_indices = np.flatnonzero(doc_mask)
        allowed = selected[:, doc_indices] ^ (
            np.arange(len(selected))[:, None] == components[doc_indices]
        )
        span_indices = expand_ranges(starts[doc_indices], span_counts[doc_indices])
        fitted, log_lik = _run_em(
            likelihoods[:, span_indices], span_counts[doc_indices], allowed, tolerance
        )
        scores = log_lik - (allowed.sum(axis=0) - 1) * penalties[doc_indices]
        improved = doc_indices[is_better := scores > best_scores[doc_indices]]
        best_scores[improved], selected[:, improved], proportions[:, improved] = (
            scores[is_better],
            allowed[:, is_better],
            fitted[:, is_better],
        )

    ranked_components = np.argsort(-full_mixture, axis=0, kind="stable")
    all_docs = np.arange(len(span_counts))
    for components in ranked_components:
        try_toggle(
            components,
            ~selected[components, all_docs]
            & (upper_bounds - selected.sum(axis=0) * penalties > best_scores),
        )
    for components in ranked_components[::-1]:
        try_toggle(
            components, selected[components, all_docs] & (selected.sum(axis=0) > 2)
        )
    return proportions


def _run_em(
    likelihoods: np.ndarray,
    span_counts: np.ndarray,
    allowed: np.ndarray,
    tolerance: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Run EM over each document's allowed components and return the proportions and log-likelihoods."""
    proportions = allowed / allowed.sum(axis=0)
    log_lik = np.full(len(span_counts), -np.inf)
    active = np.arange(len(span_counts))
    while len(active):
        joint = likelihoods * np.repeat(proportions[:, active], span_counts, axis=1)
        starts = lengths_to_offsets(span_counts)[:-1]
        new_log_lik = np.add.reduceat(np.log(marginal := joint.sum(axis=0)), starts)
        improving, log_lik[active] = (
            new_log_lik - log_lik[active] > tolerance,
            new_log_lik,
        )
        proportions[:, active[improving]] = (
            np.add.reduceat(joint / marginal, starts, axis=1) / span_counts
        )[:, improving]
        likelihoods = likelihoods[:, np.repeat(improving, span_counts)]
        span_counts = span_counts[improving]
        active = active[improving]
    return proportions, log_lik


def _extract_spans(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 4-byte window at each position of each span as a uint32, and the span offsets of each text."""
    pad_width = max(_NGRAM_ORDERS) - 1
    lowercased = pc.utf8_lower(text.cast(pa.large_string()))
    sizes = pc.binary_length(lowercased).to_numpy() + pad_width
    span_counts = -(-sizes // _SPAN_BYTES)
    empty, space, left_pad = pa.array(["", " ", " " * pad_width], pa.large_string())
    right_pad = pc.binary_repeat(space, pa.array(span_counts * _SPAN_BYTES - sizes))
    padded = get_bytes_and_offsets(
        pc.binary_join_element_wise(left_pad, lowercased, right_pad, empty)
    )[0]
    letters = padded.tobytes().translate(_LETTERS_ONLY) + b" " * pad_width
    return np.ndarray(
        (_SPAN_BYTES, span_counts.sum()), "<u4", letters, strides=(1, _SPAN_BYTES)
    ), lengths_to_offsets(span_counts)


def _iter_span_buckets(spans: np.ndarray, batch_size: int) -> Iterator[np.ndarray]:
    """Yield n-gram hash buckets indexed by (order, position, span), ``batch_size`` spans at a time."""
    masks = np.array([256**order - 1 for order in _NGRAM_ORDERS], np.uint32)[
        :, None, None
    ]
    for start in range(0, spans.shape[1], batch_size):
        buckets = spans[:, start : start + batch_size].copy() & masks
        buckets *= np.uint32(0x9E3779B1)
        buckets >>= 32 - _BUCKET_BITS
        yield buckets


def _count_ngrams(batches: Batches) -> Columns:
    counts: dict[str, np.ndarray] = {}

    def flush_counts(language: str) -> tuple:
        features = np.flatnonzero(language_counts := counts.pop(language))
        return pa.repeat(language, len(features)), features, language_counts[features]

    for batch in rebatch_by_bytes(batches, "text", 4 * _BATCH_BYTES):
        for language in batch["lang"].unique().to_pylist():
            spans, _ = _extract_spans(
                batch["text"].filter(pc.equal(batch["lang"], language))
            )
            for buckets in _iter_span_buckets(spans, _BATCH_CELLS // _SPAN_BYTES):
                new_counts = np.concatenate(
                    [
                        np.bincount(order.ravel(), minlength=_NUM_BUCKETS)
                        for order in buckets
                    ]
                )
                counts[language] = counts.pop(language, 0) + new_counts
            if len(counts) > 4 * _LANGUAGES_PER_SHARD:
                yield flush_counts(next(iter(counts)))
    yield from map(flush_counts, list(counts))


def _get_blank_ngram_buckets() -> np.ndarray:
    """Return the bucket of the all-space n-gram for each order. It carries no information about the language."""
    return (
        next(_iter_span_buckets(_extract_spans(pa.array([""]))[0], 1))[:, 0, 0]
        + np.arange(len(_NGRAM_ORDERS)) * _NUM_BUCKETS
    )


def _build_profile(entries: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    features, counts = (column.to_numpy() for column in entries.flatten())
    counts = np.where(np.isin(features, _get_blank_ngram_buckets()), 0, counts)
    orders = features // _NUM_BUCKETS
    return features, (
        counts / np.maximum(np.bincount(orders, counts), 1)[orders]
    ).astype(np.float32)


@lru_cache(maxsize=1)
def _compute_log_ratios(model: LanguageModel, first: int) -> np.ndarray:
    """Return log(bucket probability / uniform probability) for a language shard, by (order, bucket, language)."""
    profiles = model.profiles[first : first + _LANGUAGES_PER_SHARD]
    table = np.full(
        (len(_NGRAM_ORDERS) * _NUM_BUCKETS, len(profiles)),
        np.log(_SMOOTHING_WEIGHT),
        np.float32,
    )
    for column, (features, frequencies) in enumerate(profiles):
        table[features, column] = np.log(
            (1 - _SMOOTHING_WEIGHT) * _NUM_BUCKETS * frequencies + _SMOOTHING_WEIGHT
        )
    table[_get_blank_ngram_buckets()] = 0
    # Each byte appears in sum(_NGRAM_ORDERS) n-grams, so divide to count its evidence only once.
    return table.reshape(len(_NGRAM_ORDERS), _NUM_BUCKETS, len(profiles)) / sum(
        _NGRAM_ORDERS
    )


def _prediction_column(spark: SparkSession, model: LanguageModel) -> Column:
    ship_package(spark)
    model_bc = spark.sparkContext.broadcast(model)
    batch_bytes = min(
        _BATCH_BYTES, _BATCH_CELLS * _SPAN_BYTES // (len(model.languages) + 1)
    )

    @F.arrow_udf(_PREDICTION_TYPE)
    def predict_languages(text: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _predict(text[chunk], model_bc.value)
                for chunk in slice_by_bytes(text, batch_bytes)
            ]
        )

    return predict_languages(text_or_empty())


def _compute_span_log_likelihoods(
    text: pa.Array, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    """Return (component, span) log-likelihoods, with the uniform component last, and the span offsets of each text.

    Spans without letters are dropped, except for the first span of each text.
    """
    spans, offsets = _extract_spans(text)
    log_likelihoods = np.zeros((len(model.languages) + 1, offsets[-1]))
    for first in range(0, len(model.languages), _LANGUAGES_PER_SHARD):
        tables = _compute_log_ratios(model, first)
        blocks = [
            sum(
                table.take(order, axis=0).sum(axis=0)
                for table, order in zip(tables, buckets, strict=True)
            )
            for buckets in _iter_span_buckets(
                spans, _BATCH_CELLS // (_SPAN_BYTES * tables.shape[2])
            )
        ]
        log_likelihoods[first : first + tables.shape[2]] = np.concatenate(blocks).T
    keep_mask = log_likelihoods.any(axis=0)
    keep_mask[offsets[:-1]] = True
    return (
        log_likelihoods.take(np.flatnonzero(keep_mask), axis=1),
        lengths_to_offsets(keep_mask)[offsets],
    )


def _predict(text: pa.Array, model: LanguageModel) -> pa.StructArray:
    log_likelihoods, offsets = _compute_span_log_likelihoods(text, model)
    proportions = infer_mixtures(log_likelihoods, offsets, model)
    totals = np.add.reduceat(log_likelihoods, offsets[:-1], axis=1)
    posteriors = np.exp(totals - totals.max(axis=0))
    scores = np.where(
        np.count_nonzero(proportions, axis=0) > 1,
        proportions,
        posteriors / posteriors.sum(axis=0),
    )

    is_identifiable = pc.match_substring_regex(text, r"\p{L}").to_numpy(
        zero_copy_only=False
    ) & bool(model.languages)
    undetermined = len(model.languages)
    (
        proportions[undetermined],
        proportions[:, ~is_identifiable],
        scores[undetermined],
    ) = (-1, -1, 0)
    dominant = np.where(proportions == proportions.max(axis=0), totals, -np.inf).argmax(
        axis=0
    )
    predicted = np.where(is_identifiable, dominant, undetermined)
    labels = pa.array([*model.languages, UNDETERMINED])
    doc_indices, components = np.nonzero(proportions.T > 0)
    map_offsets = pa.array(
        np.searchsorted(doc_indices, np.arange(len(text) + 1)), pa.int32()
    )
    mixtures = pa.MapArray.from_arrays(
        map_offsets, labels.take(components), proportions[components, doc_indices]
    )
    score = np.minimum(scores[predicted, np.arange(len(text))], 1)
    return pa.StructArray.from_arrays(
        [labels.take(predicted), score, mixtures], ["lang_pred", "score", "languages"]
    )
