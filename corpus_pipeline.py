"""Pipeline that converts raw documents into packed training sequences.

Run it as ``spark-submit corpus_pipeline.py DATA_DIR OUTPUT``.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession

from slotsync.llm import stages
from slotsync.llm.corpus import materialize
from slotsync.session import build_session
from slotsync.sources.tables import table_path
from slotsync.workspace import Workspace

STAGES = [
    ("quality_rules", stages.drop_low_quality),
    ("simhash_near_dedup", stages.drop_near_duplicates),
    ("secret_scan", stages.redact_secrets),
    ("source_mixing", stages.mix_sources),
    ("best_fit_packing", stages.pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir`` and return the final stage's output.

    Intermediate results are materialized as Parquet on shared storage, so losing an executor only
    requires recomputing the current stage. At most two intermediate results exist at once.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    previous_workspace = None
    *filter_stages, (_, final_stage) = STAGES
    for name, stage in filter_stages:
        workspace = Workspace(spark, name)
        docs = materialize(stage(spark, docs, data_dir), workspace).rows
        if previous_workspace:
            previous_workspace.remove()
        previous_workspace = workspace
    return final_stage(spark, docs, data_dir)


if __name__ == "__main__":
    parser = ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
