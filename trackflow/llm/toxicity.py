"""Toxicity scoring of deobfuscated text.

The classifier is a noisy-OR model: each cue has an independent probability of making a text toxic.
Unlike an average over words, this detects a single insult in a very long document.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackflow.llm.cues import CueFinder, extract_cues
from trackflow.llm.deobfuscation import (
    NUM_NGRAMS,
    Deobfuscator,
    count_ngrams,
    gram_costs,
    symbol_table,
)
from trackflow.llm.tasks import (
    KeyIndex,
    bounded_sample,
    chunk_texts,
    decode_texts,
    broadcast_model,
    aggregate_counts,
    text_bytes,
    select_encoded_texts,
    limit_arrow_batch_bytes,
)
from trackflow.operators.joins import broadcast_if_small
from trackflow.session import materialize_with_count

THRESHOLD = 0.7
# Model size limits: candidate cues (also counted in clean texts) and fitted cues.
_MAX_CANDIDATE_CUES = 1 << 18
_MAX_FITTED_CUES = 1 << 14
# Approximate number of false positives allowed by the significance test; fitting suppresses them.
_CHANCE_CUES = 25
# Gamma prior on a cue's hazard. A cue with no evidence for or against it gets a hazard of 0.1.
_PRIOR_HITS, _PRIOR_MISSES = 0.015, 0.15
_FIT_STEPS = 80


@dataclass(frozen=True)
class ToxicityModel:
    """Scores a text as ``1 - exp(-h)``, where ``h`` is the baseline plus the sum of its cue hazards."""

    gram_costs: np.ndarray
    cues: np.ndarray
    hazards: np.ndarray
    baseline: float


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and a ``score`` from 0 to 1, based only on its full text.

    Null or empty texts get the model's baseline score. Null and duplicate ids are preserved, with
    one output row per input row. Other columns are ignored; empty input gives empty output.
    """
    return docs.select("doc_id", _score(docs.sparkSession, model).alias("score"))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep rows that score strictly below ``threshold``, preserving all columns."""
    return docs.filter(_score(docs.sparkSession, model) < threshold)


def deobfuscate_texts(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return each row's ``doc_id`` and ``restored``, the lowercase deobfuscated text used for scoring."""
    get_deobfuscator = broadcast_model(
        docs.sparkSession, partial(Deobfuscator, model.gram_costs)
    )

    @F.arrow_udf("string")
    def deobfuscate(texts: pa.Array) -> pa.Array:
        restored = [""] * len(texts)
        for text_indices, segments in chunk_texts(decode_texts(texts)):
            for text_index, segment in zip(
                text_indices, get_deobfuscator().restore(segments), strict=True
            ):
                restored[text_index] += segment
        return pa.array(restored, pa.string())

    return select_encoded_texts(docs).select(
        "doc_id", deobfuscate("text").alias("restored")
    )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 100_000
) -> ToxicityModel:
    """Fit the n-gram language model on all documents and the classifier on deobfuscated examples.

    ``labels`` has ``doc_id`` and ``toxic``; at most ``max_examples`` ids are used. Label rows with
    nulls are ignored, ids with conflicting labels are treated as toxic, and toxic texts are
    deduplicated. If there are no toxic examples, the model has no toxic cues.
    """
    texts = select_encoded_texts(docs)
    symbols = symbol_table()

    def count_batch(batch: pa.RecordBatch) -> np.ndarray:
        return count_ngrams(decode_texts(batch["text"]), symbols)

    ngram_costs = gram_costs(
        aggregate_counts(texts.select("text"), count_batch, NUM_NGRAMS)
    )

    doc_labels = labels.select("doc_id", "toxic").dropna().groupBy("doc_id")
    doc_labels = doc_labels.agg((F.max(F.col("toxic").cast("int")) > 0).alias("toxic"))
    sample = broadcast_if_small(
        *materialize_with_count(bounded_sample(doc_labels, max_examples))
    )
    examples = texts.join(sample, "doc_id")
    toxic_df, toxic_count = materialize_with_count(
        _cue_sets(examples.filter("toxic"), ngram_costs)
    )

    cue_counts = toxic_df.select(F.explode("cues").alias("cue")).groupBy("cue").count()
    cue_counts = (
        cue_counts.filter("count > 1")
        .orderBy(F.desc("count"), "cue")
        .limit(_MAX_CANDIDATE_CUES)
    )
    cues, toxic_freqs = (column.to_numpy() for column in cue_counts.toArrow().columns)
    clean_freqs, clean_count = _document_frequencies(
        examples.filter("not toxic"), cues.view(np.uint64), ngram_costs
    )

    selected = _select_predictive_cues(
        toxic_freqs, clean_freqs, toxic_count, clean_count
    )
    cues = cues[selected].view(np.uint64)
    fitted_params = fit_noisy_or(
        *_occurrences(toxic_df, cues), clean_freqs[selected], clean_count
    )
    return ToxicityModel(ngram_costs, cues, *fitted_params)


def fit_noisy_or(
    rows: np.ndarray,
    columns: np.ndarray,
    weights: np.ndarray,
    clean_freqs: np.ndarray,
    clean_count: int,
) -> tuple[np.ndarray, float]:
    """Return maximum a posteriori (MAP) estimates of the cue hazards and the baseline hazard.

    Toxic text ``rows[i]`` contains cue ``columns[i]`` and represents ``weights[row]`` texts. Each
    multiplicative update moves a hazard towards the point where the evidence from toxic and clean
    texts balances. This shrinks the hazard of a benign cue that merely co-occurs with toxic cues,
    as happens in near-duplicates.
    """
    hazards = np.full(len(clean_freqs), 0.1)
    baseline = 0.01
    for _ in range(_FIT_STEPS):
        total_hazards = baseline + np.bincount(rows, hazards[columns], len(weights))
        gradients = weights / np.expm1(np.minimum(total_hazards, 50))
        support = (
            np.bincount(columns, gradients[rows], len(hazards)) + _PRIOR_HITS / hazards
        )
        hazards *= np.clip(support / (clean_freqs + _PRIOR_MISSES), 0.2, 5) ** 0.25
        baseline *= ((gradients.sum() + 0.1 / baseline) / (clean_count + 10)) ** 0.25
    return hazards, float(baseline)


def _select_predictive_cues(
    toxic_freqs: np.ndarray, clean_freqs: np.ndarray, toxic_count: int, clean_count: int
) -> np.ndarray:
    """Return the indices of cues significantly associated with toxic texts.

    A cue must occur mostly in toxic texts and pass a test corrected for multiple comparisons.
    """
    precision = toxic_freqs / (toxic_freqs + clean_freqs)
    prior = (toxic_count + 1) / (toxic_count + clean_count + 2)
    evidence = toxic_freqs * np.log(precision / prior)
    evidence += clean_freqs * np.log(np.maximum(1 - precision, 1e-12) / (1 - prior))
    is_predictive = (precision > max(0.5, prior)) & (
        evidence > np.log1p(len(precision) / _CHANCE_CUES)
    )
    cue_indices = np.flatnonzero(is_predictive)
    return cue_indices[
        np.argsort(-evidence[cue_indices], kind="stable")[:_MAX_FITTED_CUES]
    ]


def _slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Split texts into small batches, since extracted cues use far more memory than their texts."""
    return (texts.slice(start, 256) for start in range(0, len(texts), 256))


def _cue_sets(examples: DataFrame, ngram_costs: np.ndarray) -> DataFrame:
    get_deobfuscator = broadcast_model(
        examples.sparkSession, partial(Deobfuscator, ngram_costs)
    )

    def extract_cue_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in (chunk for batch in batches for chunk in _slices(batch["text"])):
            cue_sets = [
                cues.view(np.int64) for cues in extract_cues(texts, get_deobfuscator())
            ]
            yield pa.record_batch([pa.array(cue_sets, pa.list_(pa.int64()))], ["cues"])

    return (
        examples.select("text")
        .distinct()
        .mapInArrow(extract_cue_sets, "cues array<long>")
    )


def _document_frequencies(
    examples: DataFrame, cues: np.ndarray, ngram_costs: np.ndarray
) -> tuple:
    """Return the document frequency of each cue and the total number of examples."""
    get_finder = broadcast_model(
        examples.sparkSession, partial(CueFinder, cues, ngram_costs)
    )
    num_cues = len(cues)

    def count_batch(batch: pa.RecordBatch) -> np.ndarray:
        counts = np.zeros(num_cues, np.int64)
        for texts in _slices(batch["text"]):
            counts += np.bincount(get_finder().find(texts)[1], minlength=num_cues)
        return np.append(counts, batch.num_rows)

    totals = aggregate_counts(examples.select("text"), count_batch, num_cues + 1)
    return totals[:-1], int(totals[-1])


def _occurrences(toxic_df: DataFrame, cues: np.ndarray) -> tuple[np.ndarray, ...]:
    """Encode the distinct sets of ``cues`` in toxic texts as ``fit_noisy_or``'s rows, columns and weights."""
    get_index = broadcast_model(toxic_df.sparkSession, partial(KeyIndex, cues))

    @F.arrow_udf("array<int>")
    def find_cue_indices(cue_sets: pa.Array) -> pa.Array:
        cue_indices = (
            get_index().find(row.values.to_numpy().view(np.uint64)) for row in cue_sets
        )
        return pa.array(
            [row[row != get_index().absent] for row in cue_indices],
            pa.list_(pa.int32()),
        )

    cue_sets = (
        toxic_df.groupBy(find_cue_indices("cues").alias("places")).count().toArrow()
    )
    cue_indices = cue_sets["places"].combine_chunks()
    rows = np.repeat(
        np.arange(len(cue_indices)), cue_indices.value_lengths().to_numpy()
    )
    return rows, cue_indices.flatten().to_numpy(), cue_sets["count"].to_numpy()


def _score(spark: SparkSession, model: ToxicityModel) -> Column:
    limit_arrow_batch_bytes(spark)
    get_finder = broadcast_model(
        spark, partial(CueFinder, model.cues, model.gram_costs)
    )
    hazards, baseline = model.hazards, model.baseline

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        rows, cue_indices = get_finder().find(texts)
        return pa.array(
            -np.expm1(-baseline - np.bincount(rows, hazards[cue_indices], len(texts)))
        )

    return score(text_bytes())
