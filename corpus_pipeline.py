"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, root), with ``docs`` the documents that the stage before
left and ``root`` the folder of the other tables.  Stages are written to the shared
folder one by one, so lost executors or a restart cost no more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from yardsight.llm import classifier, mixing, packing, quality_rules, simhash
from yardsight.llm.queries import read, tokenizer_path
from yardsight.session import fresh_store


def follow_quality_rules(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that exceed the certified cutoffs; short ones are no worse for training."""
    judged = quality_rules.judge_quality(docs, read(spark, root, "labels"), base_rules=False)
    return judged.where("kept").select("document.*")


def pass_classifier(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drops documents that are more likely poor or harmful than good."""
    graded = classifier.grade_documents(docs, read(spark, root, "labels"))
    return graded.where("grading.kept").select("document.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leaves one document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeats and drops documents to bring their sources to the target weights, in training order."""
    return mixing.training_order(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Packs the documents' tokens into sequences."""
    return packing.pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality rules", follow_quality_rules),
    ("quality classifier", pass_classifier),
    ("near-duplicates", drop_near_duplicates),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Applies all stages to the documents under ``root`` and returns the packed sequences."""
    at = fresh_store(spark, "corpus")
    docs = read(spark, root, "documents")
    for n, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{at}/{n}")
        docs = spark.read.parquet(f"{at}/{n}")
    return docs
