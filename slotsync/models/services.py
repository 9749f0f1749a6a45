"""Service prediction from appointment reasons, including misspelled and unseen ones."""

from datetime import datetime

from pyspark.sql import DataFrame

from slotsync.functions.sql import literal
from slotsync.functions.text import normalize_for_matching
from slotsync.operators.columns import aggregate, with_column_exprs, select_columns
from slotsync.operators.dedup import get_latest_per_key
from slotsync.operators.joins import attach, broadcast_if_small
from slotsync.schema import KEY
from slotsync.workspace import Workspace

_REASON = "appointment_reason"


def predict_services(
    records: DataFrame, cutoff: datetime, workspace: Workspace
) -> DataFrame:
    """Predict a ``proposed_service`` and ``confidence`` for appointments outside the training set.

    A reason labeled before the cutoff maps to its most frequent service. Other reasons are
    classified by a weighted vote of their character trigrams, where trigrams more specific to one
    service weigh more. If no trigram is known, the most frequent service overall is used.
    """
    is_training_row = (
        f"coalesce(start_date < {literal(cutoff)} AND service <> '', false)"
    )
    to_predict = records.filter(f"NOT {is_training_row}")
    label_counts = aggregate(
        records.filter(is_training_row), [_REASON, "service"], votes="double(count(1))"
    )
    label_counts, totals = workspace.save(label_counts, votes="sum(votes)")
    service_counts = aggregate(label_counts, ["service"], votes="sum(votes)")
    most_frequent = service_counts.selectExpr("max(struct(votes, service))").first()[0]

    unseen_reasons = (
        select_columns(to_predict, _REASON)
        .distinct()
        .join(label_counts, _REASON, "left_anti")
    )
    ngram_counts = aggregate(
        _explode_ngrams(label_counts), ["piece", "service"], reasons="count(1)"
    )
    weight_expr = "pow(reasons / sum(reasons) OVER (PARTITION BY piece), 2)"
    ngram_weights = select_columns(ngram_counts, "piece", "service", vote=weight_expr)
    ngram_votes = attach(
        _explode_ngrams(unseen_reasons), ngram_weights, ["piece"], "inner"
    )
    scores = label_counts.union(
        aggregate(ngram_votes, [_REASON, "service"], votes="round(sum(vote), 9)")
    )
    top_services = get_latest_per_key(
        scores, [_REASON], ["votes", "service"], turnout="sum(votes)"
    )

    predictions = select_columns(
        top_services, _REASON, best="service", share="try_divide(votes, turnout)"
    )
    default_service, default_confidence = (None, 0.0)
    if most_frequent:
        default_service = most_frequent.service
        default_confidence = most_frequent.votes / totals["votes"]
    return select_columns(
        attach(
            to_predict, broadcast_if_small(workspace.save(predictions).rows), [_REASON]
        ),
        KEY,
        known_service="nullif(service, '')",
        proposed_service=f"coalesce(best, {literal(default_service)})",
        confidence=f"coalesce(share, {literal(default_confidence)})",
    )


def _explode_ngrams(reasons: DataFrame) -> DataFrame:
    padded_expr = f"concat(' ', {normalize_for_matching(_REASON)}, ' ')"
    ngrams_expr = f"regexp_extract_all({padded_expr}, '(?s)(?=(...)).', 1)"
    return with_column_exprs(reasons, piece=f"explode(array_distinct({ngrams_expr}))")
