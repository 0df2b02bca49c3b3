"""Detect secrets in text using regex patterns and formats inferred from labelled credentials."""

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from trackflow.llm.automata import (
    END_SYMBOL,
    ALPHABET_SIZE,
    Automaton,
    bigram_automaton,
    infer_automaton,
)
from trackflow.llm.tasks import decode_texts, aggregate_counts, select_encoded_texts
from trackflow.operators.joins import prepare_lookup
from trackflow.session import materialize_table

# Maps each kind to (regex, capture group containing the credential, minimum length of that group).
BASE_PATTERNS = {
    "assign": (
        r"(?ai)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
INFERRED_KIND = "inferred"
CANDIDATE_PATTERN = r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}"

_SPAN_FIELDS = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]
_MATCH_LIST_TYPE = pa.list_(pa.struct([*_SPAN_FIELDS, ("value", pa.binary())]))
_SCANNED_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "base": _MATCH_LIST_TYPE, "candidates": _MATCH_LIST_TYPE}
)
_SCORED_SPAN_TYPE = pa.struct(
    [*_SPAN_FIELDS, ("format", pa.string()), ("log_odds", pa.float64())]
)
_SCORED_SCHEMA = pa.schema({"doc_id": pa.int64(), "spans": pa.list_(_SCORED_SPAN_TYPE)})


def scan_secrets(
    docs: DataFrame,
    credentials: DataFrame | None = None,
    min_log_odds: float = 8.0,
    examples_per_format: int = 500,
    max_example_chars: int = 256,
) -> DataFrame:
    """Return each row's ``doc_id`` and the sorted ``spans`` of its secrets, as code point offsets.

    Matches of ``BASE_PATTERNS`` are always reported. An automaton is inferred for each ``format``
    in the labelled ``credentials`` (``format``, ``value``), which default to those matches. It is
    trained on at most ``examples_per_format`` distinct values of up to ``max_example_chars``. Any
    other run of 16 or more key characters is a candidate. A candidate is reported as an
    ``inferred`` span if its log-likelihood under the best format is at least ``min_log_odds``
    above both background models: one fitted on all candidates, and one for decimal numbers.

    Each text is scanned once, in full; null or empty texts have no spans. Spans with the same start
    follow the order in which their kinds are declared. Null and duplicate ids are preserved, with
    one output row per input row, and other columns are ignored. If there are no credentials, no
    spans are inferred. The intermediate table in the shared directory contains the matched values;
    the result contains only their offsets.
    """
    texts = select_encoded_texts(docs)
    scanned = materialize_table(
        texts.mapInArrow(_scan_batches, from_arrow_schema(_SCANNED_SCHEMA))
    )
    if credentials is None:
        credentials = scanned.select(F.inline("base")).withColumnRenamed(
            "kind", "format"
        )
    formats = infer_formats(credentials, examples_per_format, max_example_chars)
    background_models = [_fit_background_model(scanned), _decimal_automaton()]

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = batch["base"].to_pylist()
            for row, span in _likely_secrets(
                batch["candidates"], formats, background_models, min_log_odds
            ):
                spans[row].append(span)
            sorted_spans = [
                sorted(row, key=lambda span: span["start"]) for row in spans
            ]
            yield pa.record_batch(
                [batch["doc_id"], sorted_spans], schema=_SCORED_SCHEMA
            )

    return scanned.mapInArrow(score_batches, from_arrow_schema(_SCORED_SCHEMA))


def infer_formats(
    credentials: DataFrame, max_examples: int, max_chars: int
) -> dict[str, Automaton]:
    """Infer an automaton per format, skipping values that are null, too long or not printable ASCII."""
    valid_df = (
        credentials.select("format", F.col("value").cast("string"))
        .where(F.col("value").rlike(rf"\A[!-~]{{1,{max_chars}}}\z"))
        .distinct()
        .withColumn("draw", F.pmod(F.xxhash64("value"), F.lit(1 << 40)) / (1 << 40))
    )
    # Oversample within each task to avoid shuffling all of a format's values to a single task.
    fractions = valid_df.groupBy("format").agg(
        ((2 * max_examples + 100) / F.count("*")).alias("share")
    )
    sample = valid_df.join(prepare_lookup(fractions), "format").where(
        F.col("draw") < F.col("share")
    )
    values_by_format = defaultdict(list)
    for name, _, value in sorted(sample.select("format", "draw", "value").collect()):
        values_by_format[name].append(value.encode())
    return {
        name: infer_automaton(values[:max_examples])
        for name, values in values_by_format.items()
    }


def _scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        base_spans, candidates = [], []
        for text in decode_texts(batch["text"]):
            base_spans.append(list(_base_spans(text)))
            candidates.append(list(_candidate_spans(text, base_spans[-1])))
        yield pa.record_batch(
            [batch["doc_id"], base_spans, candidates], schema=_SCANNED_SCHEMA
        )


def _base_spans(text: str) -> Iterator[tuple]:
    for kind, (pattern, group, min_length) in BASE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            if len(match[group]) >= min_length:
                yield kind, *match.span(), match[group]


def _candidate_spans(text: str, base_spans: list[tuple]) -> Iterator[tuple]:
    covered = bytearray(len(text))
    for _, start, end, _ in base_spans:
        covered[start:end] = b"\1" * (end - start)
    for match in re.finditer(CANDIDATE_PATTERN, text):
        if covered.find(0, *match.span()) >= 0:
            yield INFERRED_KIND, *match.span(), match[0]


def _fit_background_model(scanned: DataFrame) -> Automaton:
    def count_bigrams(batch: pa.RecordBatch) -> np.ndarray:
        values = batch["candidates"].flatten().field("value").to_pylist()
        symbols = np.frombuffer(
            b"".join(value + bytes([END_SYMBOL]) for value in values), np.uint8
        )
        bigram_ids = np.roll(symbols, 1).astype(np.int64) * ALPHABET_SIZE + symbols
        return np.bincount(bigram_ids, minlength=ALPHABET_SIZE**2)

    counts = aggregate_counts(
        scanned.select("candidates"), count_bigrams, ALPHABET_SIZE**2
    )
    return bigram_automaton(counts.reshape(ALPHABET_SIZE, ALPHABET_SIZE))


def _decimal_automaton() -> Automaton:
    counts = np.zeros((ALPHABET_SIZE, ALPHABET_SIZE))
    counts[:, [END_SYMBOL, *b"0123456789"]] = 10_000
    return bigram_automaton(counts)


def _likely_secrets(
    candidates: pa.Array,
    formats: dict[str, Automaton],
    background_models: list[Automaton],
    min_log_odds: float,
) -> Iterator[tuple[int, dict]]:
    if not formats:
        return
    spans = candidates.flatten()
    row_indices = candidates.value_parent_indices().to_numpy()
    values = spans.field("value").to_pylist()
    log_odds = np.array(
        [automaton.log_likelihood(values) for automaton in formats.values()]
    )
    log_odds -= np.max(
        [automaton.log_likelihood(values) for automaton in background_models], axis=0
    )
    for index in np.flatnonzero(log_odds.max(axis=0) >= min_log_odds):
        best_format = log_odds[:, index].argmax()
        prediction = {
            "format": list(formats)[best_format],
            "log_odds": log_odds[best_format, index],
        }
        yield row_indices[index], spans[index].as_py() | prediction
