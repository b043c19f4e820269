"""The corpus pipeline: from raw documents to packed training batches.

Each stage takes (spark, docs, data_dir) and returns a table that is written as Parquet and
read again as the next stage's ``docs``. ``data_dir`` holds the tables that a stage reads
besides the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.columnar import stored
from churnwise.llm.line_dedup import remove_repeated_lines
from churnwise.llm.mixing import mix_sources
from churnwise.llm.packing import pack_batches
from churnwise.llm.simhash import near_duplicates
from churnwise.llm.toxicity import learn_lexicon, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the lexicon, learned from all labels, does not find toxic."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    toxic = toxicity(docs, learn_lexicon(docs, labels)).where("score >= 0.5").select("doc_id")
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """All documents, without the lines that an earlier one already has."""
    listed = "removed_lines"
    while listed in docs.columns:
        listed += "_"
    kept = remove_repeated_lines(docs, listed=listed)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The first document of each group of near duplicates."""
    others = near_duplicates(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them: up to three rows each, or none."""
    taken = mix_sources(docs).where("copies > 0").select("doc_id", F.explode(F.sequence(F.lit(1), "copies"))).select("doc_id")
    return docs.join(taken, "doc_id").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The batch and place of every row."""
    return pack_batches(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("simhash near-dedup", drop_near_duplicates),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply every stage to the documents of a data folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), f"corpus/{name.replace(' ', '-')}")
    return docs
