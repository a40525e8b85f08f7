"""The corpus operators applied to the stored tables: each job takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickertape.llm import collocations, language, mixing, neighbors, packing, quality, quality_network, repeats, resampling, secrets, similar_sets, toxicity
from tickertape.sources.tables import read_table


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document against those labelled as good."""
    labels = read_table(spark, data_dir, "labels")
    return quality.score_quality(read_table(spark, data_dir, "documents"), labels.where("quality = 1"))


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length bucket, batch and slot of every document."""
    return packing.pack(read_table(spark, data_dir, "documents"))


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes from every document."""
    return mixing.mix_sources(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        F.col("_size").alias("size"),
        F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"),
        (F.col("_size") * F.col("_copies")).alias("taken"),
        F.col("_copies").alias("copies"),
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links and component of every vector with others of its label."""
    return neighbors.near_duplicates(read_table(spark, data_dir, "embeddings"))


def severity_grades(labels: DataFrame) -> DataFrame:
    """Grades of labelled documents: 0 harmless, 1 toxic, 2 toxic and of poor quality."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, F.when(F.col("quality") == 0, 2).otherwise(1)).when(F.col("toxic") == 0, 0).alias("grade"))


def score_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected severity of every document, and whether a filter would keep it."""
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.fit_severity(docs, severity_grades(read_table(spark, data_dir, "labels")))
    return toxicity.score_toxicity(docs.select("doc_id", "text"), model).select("doc_id", F.col("_severity").alias("severity"), (~F.col("_toxic")).alias("kept"))


def remove_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier ones, as a digest."""
    left = repeats.remove_repeats(read_table(spark, data_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return similar_sets.similar_documents(read_table(spark, data_dir, "documents"))


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every web page."""
    docs = read_table(spark, data_dir, "documents")
    return language.identify_languages(read_table(spark, data_dir, "pages"), *language.fit_trigrams(docs, docs.select("doc_id", "lang")))


def scan_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document: counts by rule, a digest of the rules' findings, and all findings."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    found = secrets.scan_secrets(docs, secrets.fit_network(docs))
    count = lambda kind: F.size(F.filter("_secrets", lambda x: x["kind"] == kind)).cast("long")
    by_rule = F.filter("_secrets", lambda x: x["kind"] != "network")
    return found.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
        F.sha2(secrets.joined_spans(by_rule), 256).alias("base_sha256"), secrets.joined_spans(F.col("_secrets")).alias("spans"),
    )


def resample_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tenth of the documents that looks most like the benchmark texts, drawn with chance."""
    return resampling.resample(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def mine_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of each language whose words most belong together."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))


# Of four parts of the documents, by a checksum of the id, this one is kept from training.
HELD_OUT_PART = 2
GOOD_FROM = 0.7


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document by a network that never saw the labels of the held-out quarter."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == HELD_OUT_PART
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    network = quality_network.fit_network(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return quality_network.score_texts(docs, network).select(
        "doc_id", held_out.alias("held_out"), F.col("_quality").alias("score"), (F.col("_quality") >= GOOD_FROM).cast("int").alias("predicted")
    )
