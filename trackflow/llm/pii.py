"""Weakly supervised PII detection using only built-in Spark functions.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on each. The first
scan counts the combinations of votes and surface features, of which there are at most a few
thousand. From those counts, expectation-maximisation estimates each labeler's reliability and
produces soft labels to train a logistic span classifier. A second scan applies the classifier. Text
is never shuffled.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackflow.llm.pii_labelers import PII_KINDS, LABELERS, PiiKind
from trackflow.llm.spans import mask_spans, regex_matches
from trackflow.llm.tasks import text_or_empty
from trackflow.llm.weak_labels import estimate_reliabilities, fit_logistic

BASE_KINDS = tuple(kind.base for kind in PII_KINDS if kind.base)
_CONTEXT_CHARS = 40
# Span features the classifier uses in addition to the labeler votes.
_SURFACE_FEATURES: tuple[Callable[[Column], Column], ...] = (
    lambda match: match["before"].rlike(r"[:=]\s*$"),
    lambda match: match["before"].rlike(r"[\w/#]\z") | match["after"].rlike(r"^[\w/%]"),
    lambda match: F.length(match["value"]) < 8,
    lambda match: F.length(match["value"]) > 32,
)


@dataclass(frozen=True)
class SpanClassifier:
    """Labeler reliabilities and logistic regression weights per kind, in ``PII_KINDS`` order.

    The weights cover the votes, the surface features and the intercept, in that order.
    """

    reliability: np.ndarray
    weights: np.ndarray


def find_pii(docs: DataFrame, classifier: SpanClassifier | None = None) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` (``kind``, ``start``, ``end``, ``probability``) per row.

    Well-formed email and IP addresses, card numbers and international phone numbers are always
    reported. Other candidates are reported if the classifier, fitted on ``docs`` by default, scores
    them above 0.5. Offsets are in code points; spans are sorted by start, then ``PII_KINDS`` order.

    Texts are scanned in full, and null or empty texts have no spans. Null and duplicate ids are
    preserved, with one result per row. Other columns are ignored, and empty input returns no rows.
    """
    spans = _detect_spans(docs, classifier)
    return docs.select("doc_id", spans.alias("spans"))


def redact_pii(docs: DataFrame, classifier: SpanClassifier | None = None) -> DataFrame:
    """Replace PII spans with tags such as ``[EMAIL]``, keeping all rows, columns and null texts."""
    spans = _detect_spans(docs, classifier)
    return docs.withColumn("text", mask_spans(F.col("text").cast("string"), spans))


def fit_span_classifier(docs: DataFrame) -> SpanClassifier:
    """Fit a classifier on the labeler votes for all candidate spans in ``docs``."""
    return _fit_classifier(docs.select(F.inline(_candidate_spans(text_or_empty()))))


def _fit_classifier(candidates: DataFrame) -> SpanClassifier:
    feature_counts = sorted(candidates.groupBy("kind", "features").count().collect())
    kinds = np.array([row[0] for row in feature_counts], int)
    counts = np.array([row[2] for row in feature_counts], float)
    num_features = len(LABELERS) + len(_SURFACE_FEATURES) + 1
    features = np.array([row[1] for row in feature_counts], float).reshape(
        -1, num_features
    )

    labels = estimate_reliabilities(
        kinds, features[:, : len(LABELERS)], counts, len(PII_KINDS)
    )
    weights = [
        fit_logistic(features[mask], labels.posterior[mask], counts[mask])
        for mask in (kinds == kind_index for kind_index in range(len(PII_KINDS)))
    ]
    return SpanClassifier(labels.reliability, np.array(weights))


def _candidate_spans(text: Column) -> Column:
    def find_candidates(kind: PiiKind) -> Column:
        def featurize(match: Column) -> Column:
            surface_features = [
                feature(match).cast("int") for feature in _SURFACE_FEATURES
            ]
            return F.struct(
                match["start"].alias("start"),
                F.lit(PII_KINDS.index(kind)).alias("kind"),
                match["end"].alias("end"),
                F.array(*kind.votes(match), *surface_features, F.lit(1)).alias(
                    "features"
                ),
            )

        return F.transform(regex_matches(text, kind.pattern, _CONTEXT_CHARS), featurize)

    groups = []
    for hint in dict.fromkeys(kind.hint for kind in PII_KINDS):
        candidates = F.concat(
            *(find_candidates(kind) for kind in PII_KINDS if kind.hint == hint)
        )
        groups.append(
            F.when(text.rlike(hint), candidates).otherwise(F.array())
            if hint
            else candidates
        )
    return F.concat(*groups)


def _detect_spans(docs: DataFrame, classifier: SpanClassifier | None) -> Column:
    candidates = _candidate_spans(text_or_empty())
    classifier = classifier or _fit_classifier(docs.select(F.inline(candidates)))
    weights = F.array(*(F.lit(row) for row in classifier.weights.tolist()))
    kind_names = F.lit([kind.name for kind in PII_KINDS])
    base_kinds = F.lit([kind.base for kind in PII_KINDS])

    def classify(span: Column) -> Column:
        terms = F.zip_with(
            span["features"], weights[span["kind"]], lambda x, weight: x * weight
        )
        margin = F.aggregate(terms, F.lit(0.0), lambda acc, x: acc + x)
        base_kind = F.when(
            span["features"][LABELERS.index("regex")] == 1, base_kinds[span["kind"]]
        )
        return F.struct(
            F.coalesce(base_kind, F.when(margin > 0, kind_names[span["kind"]])).alias(
                "kind"
            ),
            span["start"].alias("start"),
            span["end"].alias("end"),
            (1 / (1 + F.exp(-margin))).alias("probability"),
        )

    classified = F.transform(F.sort_array(candidates), classify)
    return F.filter(classified, lambda span: span["kind"].isNotNull())
