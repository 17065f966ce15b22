"""Detect PII with weak supervision, using only built-in Spark functions.

Patterns generate candidate spans, and regex, gazetteer and context labelers vote on them. One pass
over the corpus counts candidates by feature vector. From those counts, expectation-maximisation
estimates each labeler's accuracy, and a logistic classifier is trained on the resulting
probabilistic labels. A second pass applies the classifier. Neither pass shuffles any text.
"""

import operator
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from retailcast.llm.expressions import let, null_to_empty
from retailcast.llm.frames import (
    stash_input_columns,
    with_column_evaluated_once,
    restore_input_columns,
)
from retailcast.llm.pii_rules import DIGIT, KINDS, LABELERS, SPAN_FEATURES, EntityType
from retailcast.llm.spans import find_match_spans, redact, with_running_max_end
from retailcast.llm.weak_supervision import (
    estimate_accuracies,
    fit_logistic,
    logit,
    sigmoid,
)

FEATURES = (
    *(kind.name for kind in KINDS),
    *(labeler.name for labeler in LABELERS),
    *SPAN_FEATURES,
)
# Prior probability that a candidate is PII when all labelers abstain.
_NO_VOTE_PRIOR = 0.1
# Keyed by vote polarity. A negative labeler matches a specific non-PII pattern, which is stronger
# evidence than a general resemblance to PII. Its votes are rarely corroborated, so without higher
# values it would lose every conflict with a labeler whose votes often are.
_PRIOR_ACCURACY = {1: 0.8, -1: 0.95}
_MIN_ACCURACY = {1: 0.5, -1: 0.9}


@dataclass(frozen=True)
class SpanModel:
    """Estimated labeler ``accuracies`` and per-feature classifier ``weights``."""

    accuracies: dict[str, float]
    weights: dict[str, float]


def _candidate_spans(text: Column) -> Column:
    """Return all candidate spans, filtered by ``is_certain`` for entity types that define it."""

    def find_entity_spans(
        kind_index: int, kind: EntityType, has_digit: Column
    ) -> Column:
        matches = find_match_spans(
            text,
            kind.pattern,
            has_digit if kind.hint == DIGIT else text.contains(kind.hint),
        )
        if kind.is_certain:
            matches = F.filter(matches, lambda span: kind.is_certain(span.value))
        return F.transform(
            matches,
            lambda span: F.struct(
                *(
                    span[name].alias(name)
                    for name in ("start", "end", "value", "before")
                ),
                F.lit(kind_index).alias("kind_no"),
                F.lit(kind.name).alias("kind"),
                F.lit(kind.is_certain is not None).alias("is_certain"),
            ),
        )

    return let(
        text.rlike(DIGIT),
        lambda has_digit: F.concat(
            *(find_entity_spans(*kind, has_digit) for kind in enumerate(KINDS))
        ),
    )


def _feature_bitmask(span: Column) -> Column:
    """Encode a candidate's features as a bitmask, with one bit per entry in ``FEATURES``."""
    conditions = [
        *(span.kind == kind.name for kind in KINDS),
        *(
            F.when(span.kind.isin(*labeler.kinds), labeler.recognises(span))
            for labeler in LABELERS
        ),
        *(feature_fn(span) for feature_fn in SPAN_FEATURES.values()),
    ]
    bits = (
        F.when(cond, F.lit(1 << i).cast("long")).otherwise(0)
        for i, cond in enumerate(conditions)
    )
    return reduce(operator.add, bits)


def fit_span_model(docs: DataFrame) -> SpanModel:
    """Fit labeler accuracies and a span classifier on every ``text``, without ground-truth labels.

    Each labeler applies only to its own entity types, so at most a few tens of thousands of
    distinct feature vectors are collected to the driver. Duplicate rows are counted each time. If
    there are no candidates, the labelers keep their prior accuracies.
    """
    bitmasks = F.transform(_candidate_spans(null_to_empty("text")), _feature_bitmask)
    bitmask_counts = (
        docs.select(F.explode_outer(bitmasks).alias("bits"))
        .groupBy("bits")
        .count()
        .collect()
    )
    rows = np.array(
        sorted(row for row in bitmask_counts if row.bits), np.int64
    ).reshape(-1, 2)
    features = (rows[:, :1] >> np.arange(len(FEATURES)) & 1).astype(float)
    counts = rows[:, 1].astype(float)

    labeler_slice = slice(len(KINDS), len(KINDS) + len(LABELERS))
    polarities = np.array([labeler.vote for labeler in LABELERS])
    votes = features[:, labeler_slice] * polarities
    prior_accuracies = np.array([_PRIOR_ACCURACY[vote] for vote in polarities])
    min_accuracies = np.array([_MIN_ACCURACY[vote] for vote in polarities])
    accuracies = estimate_accuracies(votes, counts, prior_accuracies, min_accuracies)
    soft_labels = np.where(
        votes.any(axis=1), sigmoid(votes @ logit(accuracies)), _NO_VOTE_PRIOR
    )

    # Without training examples, the classifier scores a single vote as the label model would.
    prior_weights = np.zeros(len(FEATURES))
    prior_weights[: len(KINDS)] = logit(_NO_VOTE_PRIOR)
    prior_weights[labeler_slice] = polarities * (
        logit(accuracies) - logit(_NO_VOTE_PRIOR)
    )
    weights = fit_logistic(features, soft_labels, counts, prior_weights)
    return SpanModel(
        dict(zip(FEATURES[labeler_slice], accuracies.tolist())),
        dict(zip(FEATURES, weights.tolist())),
    )


def _predict_probability(bitmask: Column, model: SpanModel) -> Column:
    terms = (
        F.getbit(bitmask, F.lit(i)) * model.weights[name]
        for i, name in enumerate(FEATURES)
    )
    return 1 / (1 + F.exp(-reduce(operator.add, terms)))


def detect_pii_spans(
    text: Column, model: SpanModel, min_probability: float = 0.6
) -> Column:
    """Return the PII spans in a text, sorted by start and then by entity type in ``KINDS`` order.

    Each span has ``kind``, ``start``, ``end``, ``is_certain`` and the classifier's ``probability``.
    Spans flagged ``is_certain`` are always kept; others must score at least ``min_probability`` and
    extend past the end of all preceding spans.
    """
    scored = F.transform(
        _candidate_spans(null_to_empty(text)),
        lambda span: F.struct(
            *(
                span[name].alias(name)
                for name in ("start", "kind_no", "end", "kind", "is_certain")
            ),
            let(
                _feature_bitmask(span),
                lambda bitmask: _predict_probability(bitmask, model),
            ).alias("probability"),
        ),
    )
    accepted = F.filter(
        scored, lambda span: span.is_certain | (span.probability >= min_probability)
    )
    pruned = with_running_max_end(
        F.sort_array(accepted),
        lambda spans, max_ends: F.filter(
            spans, lambda span, i: span.is_certain | (span.end > max_ends[i])
        ),
    )
    return F.transform(pruned, lambda span: span.dropFields("kind_no"))


def detect_and_redact_pii(
    docs: DataFrame, model: SpanModel, min_probability: float = 0.6
) -> DataFrame:
    """Add the ``spans`` found by ``detect_pii_spans`` in each ``text``, and the ``redacted_text``.

    A null or empty text has no spans and is left unchanged. Texts are scanned without truncation.
    Only ``text`` is used, so duplicate rows get identical results.
    """
    text, spans = F.col("text"), F.col("spans")
    detected_spans = detect_pii_spans(text, model, min_probability)
    work_df = with_column_evaluated_once(
        stash_input_columns(docs, text=text), "spans", detected_spans
    )
    return restore_input_columns(
        work_df, docs, spans=spans, redacted_text=redact(text, spans)
    )
