"""Ready-to-run corpus jobs over a folder of tables.

Each takes a Spark session and a folder with `documents.parquet` (and `labels.parquet`, `benchmark.parquet` or
`embeddings.parquet` where the job needs them) and returns its result. Vocabulary files are read from the
folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from routepulse.llm.contamination import contaminated
from routepulse.llm.likelihood import text_likelihoods
from routepulse.llm.mixing import mixed_documents
from routepulse.llm.near_duplicates import near_duplicates
from routepulse.llm.overlap_search import overlap_groups
from routepulse.llm.passages import without_repeated_passages
from routepulse.llm.quality import quality_report
from routepulse.llm.secrets import findings, scan_new_content, spelled
from routepulse.llm.sharding import balanced_shards, stored_bytes, text_checksum
from routepulse.llm.token_counts import token_counts
from routepulse.llm.toxicity import toxicity_scores
from routepulse.llm.vector_codes import code_text, codebooks_checksum, vector_codes
from routepulse.runtime import new_work_dir

TOXIC_FROM = 0.3


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def _piece_model() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model").read_bytes()


def id_fold(folds: int) -> Column:
    """The fold of a document: CRC-32 of its id as text, modulo `folds`."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds))


def document_shards(spark: SparkSession, tables: str) -> DataFrame:
    """The place of every document in 40 shards of nearly equal byte size."""
    rows = _table(spark, tables, "documents").select("doc_id", stored_bytes().alias("size"), text_checksum().alias("text_crc32"))
    placed = balanced_shards(rows, F.col("size"), [F.col("text_crc32"), F.col("doc_id")], 40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Counts, broken rules and verdict of the quality filter for every document."""
    return quality_report(_table(spark, tables, "documents"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Where secrets lie in every document; the scan's ledger is written to the shared work folder."""
    documents = _table(spark, tables, "documents").select("doc_id", "text")
    ledger = new_work_dir(spark, "secret-ledger")
    scan_new_content(documents).write.parquet(ledger)
    found = findings(documents, spark.read.parquet(ledger))
    base = F.filter("found", lambda x: x["kind"].isin("assign", "access", "hex"))

    def number(kind: str) -> Column:
        return F.size(F.filter("found", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", number("assign"), number("access"), number("hex"), F.sha2(spelled(base), 256).alias("base_sha256"), spelled(F.col("found")).alias("spans"))


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that contain a benchmark item, with the item and how much of it they hold."""
    return contaminated(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Token count of every document."""
    return token_counts(_table(spark, tables, "documents"), _piece_model())


def document_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    taken = F.aggregate("passes", F.lit(0).cast("long"), lambda total, n: total + n)
    return mixed_documents(_table(spark, tables, "documents").select("doc_id", "text", "source")).select(
        "document.doc_id", "size", "source_size", "target", taken.alias("taken"), "mix_shard"
    )


def unrepeated_text(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur elsewhere."""
    left = without_repeated_passages(_table(spark, tables, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity score of every document; a quarter of the labels is held out."""
    documents, held_out = _table(spark, tables, "documents"), id_fold(4) == 2
    scores = toxicity_scores(documents, _table(spark, tables, "labels").where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def document_likelihood(spark: SparkSession, tables: str) -> DataFrame:
    """Log probability of every document under models of the documents outside one fold of seven."""
    return text_likelihoods(_table(spark, tables, "documents"), id_fold(7) == 2, _piece_model())


def document_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share 85 percent of their three-word sequences."""
    return near_duplicates(_table(spark, tables, "documents"), shingle_words=3, similarity=0.85)


def document_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """Every usable embedding as a code of four parts, with its error and the error of all embeddings with its label."""
    vectors = _table(spark, tables, "embeddings").select("vec_id", F.col("embedding").alias("vector"), "label")
    coded, books = vector_codes(vectors)
    coded = coded.select("vec_id", "label", code_text(F.col("entry")).alias("code"), "error").checkpoint()
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    joined = coded.join(by_label, F.col("label").eqNullSafe(F.col("same")), "left")
    return joined.select("vec_id", "code", "error", "label_error", F.lit(codebooks_checksum(books)).alias("codebooks_sha256"))


def document_overlaps(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents that share 80 percent of their five-word sequences, with no pair missed."""
    return overlap_groups(_table(spark, tables, "documents")).select("doc_id", "n_shingles", "component_id", "class_id")
