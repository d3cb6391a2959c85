"""Prepare a document table for training: filter, remove copies and repeated passages, and pack.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, base_dir)`` and
returns the documents it keeps, with the columns it was given; the last returns
the packed pieces. :func:`run` stores every step's result and starts the next
one from the stored table, so a failed run loses one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.llm import plans
from quarry.session import work_path
from quarry.sources.tables import read_table

STAGES = [
    ("toxicity", plans.drop_toxic),
    ("quality rules", plans.drop_low_quality),
    ("n-gram Jaccard join", plans.drop_similar),
    ("suffix-array dedup", plans.cut_repeated_passages),
    ("best-fit packing", plans.pack_for_training),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the stored documents and return the packed pieces."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-").lower())
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
