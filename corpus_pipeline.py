"""From raw documents to training batches, in five stages.

Each stage takes the documents that the one before kept, written as Parquet,
and returns documents again; the last one returns their places in batches.  An
empty table stays empty, null and empty texts are harmless, and columns beside
those of ``documents`` pass through unchanged, unless they are named like a column
that an operator adds (``_secrets``, say): those take the operator's values.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertape.llm import mixing, packing, secrets, similar_sets, toxicity
from tickertape.llm.jobs import severity_grades
from tickertape.operators.joins import materialize
from tickertape.session import shared_dir
from tickertape.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the severity model does not reject; repeated rows are judged alike."""
    model = toxicity.fit_severity(docs, severity_grades(read_table(spark, data_dir, "labels")))
    return toxicity.score_toxicity(docs, model).where("not _toxic").select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near duplicates.

    Of rows that repeat an id one stays.  Rows without id are compared by their whole
    text only, and one of each stays.
    """
    groups = similar_sets.similar_documents(docs)
    first = docs.join(groups.where("component_id < doc_id").select("doc_id"), "doc_id", "left_anti")
    # Few ids repeat, so only their rows are moved.
    repeated = materialize(first.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id"))
    parts = [
        first.where("doc_id is not null").join(repeated, "doc_id", "left_anti"),
        first.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]),
        first.where("doc_id is null").dropDuplicates(["text"]),
    ]
    return parts[0].unionByName(parts[1]).unionByName(parts[2]).select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All rows, with credentials replaced in the text and ``n_chars`` kept true; a null text stays null."""
    clean = secrets.scan_secrets(docs, secrets.fit_network(docs), redact=True)
    changed = F.size("_secrets") > 0
    return clean.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or thinned so that sources reach their target weights.

    Rows of a null source form a source of their own; rows with one id are taken equally often.
    """
    return mixing.mixed_documents(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Length bucket, batch and slot of every row of the mix, copies and rows without id included."""
    return packing.pack(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each stage's output is written to the shared folder."""
    folder = f"{shared_dir(spark)}/corpus_pipeline/{uuid.uuid4().hex}"
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
