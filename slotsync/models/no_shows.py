"""Predict appointment no-show risk."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from slotsync.functions.calendar import seconds_between
from slotsync.functions.sql import literal
from slotsync.operators.columns import aggregate, with_column_exprs, select_columns
from slotsync.operators.joins import attach
from slotsync.reports import terms
from slotsync.schema import KEY
from slotsync.workspace import Workspace

# Smoothing strength: beyond this many visits, a patient's history outweighs the overall base rate.
PRIOR_VISITS = 8
RIDGE = 5.0

_FEATURES = ("lead", "habit", "location_name", "payer_scenario", "weekday", "hour")


def predict_no_show_risk(
    records: DataFrame, cut_off: datetime, workspace: Workspace
) -> DataFrame:
    """Predict the ``risk`` of each attended, missed or open appointment on or after the cut-off.

    Fits a logistic regression on booking lead time, weekday, hour, location, payer and the
    patient's no-show rate before the cut-off. ``missed`` in the output is the actual label, where
    known, and does not affect the score.
    """
    labeled_df = with_column_exprs(
        records, missed=f"if({terms.WAS_DUE}, int({terms.IS_NO_SHOW}), NULL)"
    )
    train_df = labeled_df.filter(f"start_date < {literal(cut_off)} AND {terms.WAS_DUE}")
    scoring_df = labeled_df.filter(
        f"start_date >= {literal(cut_off)}"
        f" AND ({terms.WAS_DUE} OR confirmation_status IN ('Scheduled', 'Confirmed'))"
    )
    patient_stats_df, totals = workspace.save(
        aggregate(train_df, ["patient_id"], visits="count(1)", misses="sum(missed)"),
        visits="coalesce(sum(visits), 0)",
        misses="coalesce(sum(misses), 0)",
    )
    base_rate = (totals["misses"] + 1) / (totals["visits"] + 2)
    if totals["misses"] in (0, totals["visits"]):
        return select_columns(scoring_df, KEY, "missed", risk=literal(base_rate))

    hasher = FeatureHasher(
        inputCols=list(_FEATURES), outputCol="features", numFeatures=1 << 14
    )
    weighted_examples_df = aggregate(
        _with_features(
            train_df, patient_stats_df, base_rate, own_visits="1", own_misses="missed"
        ),
        [*_FEATURES, "missed"],
        weight="count(1)",
    )
    fitted_model = LogisticRegression(
        labelCol="missed",
        weightCol="weight",
        regParam=RIDGE / totals["visits"],
        standardization=False,
        maxIter=40,
        tol=1e-4,
    ).fit(hasher.transform(workspace.save(weighted_examples_df).rows))
    # Save and reload: a newly fitted model references its session, which cannot always be
    # serialized to executors.
    model_path = workspace.path()
    fitted_model.save(model_path)
    model = LogisticRegressionModel.load(model_path)
    predictions_df = model.transform(
        hasher.transform(_with_features(scoring_df, patient_stats_df, base_rate))
    )
    return predictions_df.select(
        KEY, "missed", vector_to_array("probability")[1].alias("risk")
    )


def _with_features(
    df: DataFrame,
    patient_stats_df: DataFrame,
    base_rate: float,
    own_visits: str = "0",
    own_misses: str = "0",
) -> DataFrame:
    """Add feature columns, rounded so that similar rows aggregate into one weighted example.

    To prevent target leakage, a training row's own label is excluded from the patient's no-show
    rate (leave-one-out encoding).
    """
    smoothed_rate_expr = f"""(coalesce(misses - {own_misses}, 0) + {literal(PRIOR_VISITS * base_rate)})
        / (coalesce(visits - {own_visits}, 0) + {PRIOR_VISITS})"""
    lead_days_expr = (
        f"coalesce({seconds_between('created_date', 'start_date')} / 86400, 14)"
    )
    return with_column_exprs(
        attach(df, patient_stats_df.filter(terms.HAS_PATIENT), ["patient_id"]),
        lead=f"round(ln((1 + greatest({lead_days_expr}, 0)) / 15), 1)",
        habit=f"round(ln({smoothed_rate_expr} / {literal(base_rate)}), 1)",
        weekday="string(weekday(start_date))",
        hour="string(hour(start_date))",
    )
