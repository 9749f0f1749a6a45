"""Patient segmentation by booking, attendance and no-show behavior."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotsync.functions.sql import literal
from slotsync.operators.columns import aggregate, with_column_exprs
from slotsync.reports import terms
from slotsync.workspace import Workspace

_FEATURES = {
    "appointments": "ln(appointments)",
    "completed_share": "completed_share",
    "no_show_share": "no_show_share",
}


def segment_patients(
    records: DataFrame, workspace: Workspace, num_segments: int = 5, num_inits: int = 3
) -> DataFrame:
    """Return each patient's features and ``segment``, using k-means on standardized features.

    Patients with identical features are clustered as one weighted point. The model with the
    lowest training cost across ``num_inits`` random initializations is used. Initializing from
    distant points would waste a cluster on an outlier such as the walk-in ID.
    """
    patient_stats = aggregate(
        records.filter(f"{terms.IS_NOT_DELETED} AND {terms.HAS_PATIENT}"),
        ["patient_id"],
        appointments="count(1)",
        completed_share=f"{terms.COMPLETED_COUNT} / count(1)",
        no_show_share=f"count_if({terms.IS_NO_SHOW}) / count(1)",
    )
    patients, stddevs = workspace.save(
        patient_stats,
        **{name: f"stddev_pop({feature})" for name, feature in _FEATURES.items()},
    )
    points, point_metrics = workspace.save(
        aggregate(patients, list(_FEATURES), weight="count(1)")
    )
    if point_metrics["rows"] < 2:
        return with_column_exprs(patients, segment="0")

    # K-means is translation invariant, so the features need scaling but not centering.
    scaled_exprs = (
        f"{feature} / {literal(stddevs[name] or 1.0)}"
        for name, feature in _FEATURES.items()
    )
    features = array_to_vector(F.expr(f"array({', '.join(scaled_exprs)})"))
    points = points.withColumn("features", features)
    kmeans = KMeans(
        k=min(num_segments, point_metrics["rows"]),
        initMode="random",
        weightCol="weight",
        predictionCol="segment",
        tol=0.03,
    )
    models = (kmeans.setSeed(seed).fit(points) for seed in range(num_inits))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(patients.withColumn("features", features)).drop(
        "features"
    )
