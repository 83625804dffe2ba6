"""Pipeline that filters, deduplicates, decontaminates and packs raw documents into training sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.llm import stages
from ebbwatch.llm.queries import read_table
from ebbwatch.session import stored

STAGES = [
    ("quality_classifier", stages.keep_good_quality),
    ("language_id", stages.keep_known_languages),
    ("near_duplicates", stages.keep_one_of_each_group),
    ("benchmark_decontamination", stages.keep_uncontaminated),
    ("packing", stages.pack_for_training),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir` and return the packed chunks of the retained documents.

    Each stage's output is materialized as Parquet in the shared directory and read back by the next stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir))
    return docs
