"""Training-data pipeline: quality filter, near-duplicate removal, benchmark decontamination, tokenizing.

Each stage takes the session, the documents its predecessor kept and the folder of the source tables, and returns the
documents that it keeps. Between stages the documents are stored on shared storage, so a lost executor costs no more
than the running stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from turnout.llm import decontamination, jaccard_join, quality, sentencepiece_fst
from turnout.llm.batches import bound_batches, storing, tokenizer_file
from turnout.llm.jobs import SENTENCEPIECE_MODEL
from turnout.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality model, fitted on the labelled ones, does not reject."""
    bound_batches(spark)
    model = quality.train(docs, read_table(spark, sf_dir, "labels"))
    return quality.score_documents(docs, model).where("predicted = 1").select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates. Documents without an id stay."""
    bound_batches(spark)
    groups = jaccard_join.similar_documents(docs, storing(spark, "pipeline-groups"), percent=80, width=5)
    copies = groups.where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark passage."""
    bound_batches(spark)
    return decontamination.without_passages(docs, read_table(spark, sf_dir, "benchmark"))


def tokenized(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their SentencePiece ids."""
    bound_batches(spark)
    return sentencepiece_fst.encode_documents(docs, tokenizer_file(SENTENCEPIECE_MODEL))


STAGES = [
    ("quality", good_quality),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("tokens", tokenized),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    store, docs = storing(spark, "pipeline"), read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = store(f"stage-{number}", stage(spark, docs, sf_dir))
    return docs
