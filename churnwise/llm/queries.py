"""Jobs over a data folder: each reads its tables, runs one operator and returns its report."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnwise.llm.line_dedup import remove_repeated_lines
from churnwise.llm.merkle import fingerprint, likeness, tree, with_next
from churnwise.llm.mixing import mix_sources
from churnwise.llm.neighbours import nearest
from churnwise.llm.packing import pack_batches
from churnwise.llm.sharding import shard_index
from churnwise.llm.simhash import near_duplicates
from churnwise.llm.suffix_dedup import remove_repeated_strings
from churnwise.llm.token_files import token_index, write_token_files
from churnwise.llm.toxicity import held_out, learn_lexicon, toxicity
from churnwise.llm.window_dedup import remove_repeated_windows
from churnwise.session import scratch_dir


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def run_window_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the words removed as repeated passages and a digest of the kept text."""
    kept = remove_repeated_windows(read(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"), "removed")


def run_simhash_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, its SimHash fingerprint and its group of near duplicates."""
    return near_duplicates(read(spark, data_dir, "documents"))


def run_length_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's padded batch, with bucket lengths that minimise padding."""
    return pack_batches(read(spark, data_dir, "documents"))


def run_source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from each document so that every source comes to its target share."""
    mixed = mix_sources(read(spark, data_dir, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "copies")


def run_merkle_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited form of it, and how alike they are.

    The edited form replaces the second half of the text by the start of the next document.
    """
    rows = with_next(read(spark, data_dir, "documents")).withColumn("n_chars", F.length("text").cast("long"))
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.left("text", F.col("n_chars").cast("int") - half), F.left("next_text", half))
    rows = rows.withColumn("edited", edited).withColumn("edited_tree", tree(F.col("edited"))).withColumn("edited_fingerprint", fingerprint(F.col("edited_tree")))
    return rows.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        F.col("tree_print").alias("fingerprint"), "edited_fingerprint",
        likeness(F.col("tree_print"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("tree_print"), F.col("next_print")).alias("near_next"),
    )


def run_suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the bytes removed as repeated strings and a digest of the rest."""
    kept = remove_repeated_strings(read(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def run_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts, offsets and checksums of every document, read back from the written files."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    files = write_token_files(read(spark, data_dir, "documents"), scratch_dir(spark, "tokens"), tokenizer, end_id=2)
    return token_index(files)


def run_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth one, by id."""
    vectors = read(spark, data_dir, "embeddings")
    return nearest(vectors.where("vec_id % 100 = 0"), vectors)


def run_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the lines removed as repeats of earlier ones and a digest of the kept text."""
    kept = remove_repeated_lines(read(spark, data_dir, "documents"))
    return kept.select("doc_id", F.coalesce(F.size("removed_lines"), F.lit(0)).alias("n_removed"), "removed_lines", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document, by a lexicon learned on four fifths of the labels."""
    docs = read(spark, data_dir, "documents")
    lexicon = learn_lexicon(docs, read(spark, data_dir, "labels").where(~held_out()))
    scored = toxicity(docs, lexicon)
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def run_shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's place in 16 shuffled shards that hold equally many rows, read back from the written files."""
    placed = shard_index(read(spark, data_dir, "documents"), 16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
