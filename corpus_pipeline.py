"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Every stage is a function of (spark, docs, tables) whose result is written and read again as the next one's
docs; `tables` is a folder with documents, labels and benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routepulse.llm.columns import own_columns
from routepulse.llm.contamination import without_benchmark_items
from routepulse.llm.jobs import TOXIC_FROM, id_fold
from routepulse.llm.mixing import mixed_texts
from routepulse.llm.near_duplicates import without_near_duplicates
from routepulse.llm.sharding import shard_documents
from routepulse.llm.toxicity import toxicity_scores
from routepulse.runtime import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents whose toxicity score reaches the threshold."""
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(id_fold(4) != 2)
    toxic = toxicity_scores(docs, labels).where(f"score >= {TOXIC_FROM}").select("doc_id").distinct()
    return docs.join(toxic, "doc_id", "left_anti").select(*own_columns(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return without_benchmark_items(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take each source's share of the mix; a document may come twice."""
    return mixed_texts(docs)


def cut_shards(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Add each document's shard and its slot there."""
    return shard_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("shards", cut_shards),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents table; stage results go to new folders in the shared work folder."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for name, stage in STAGES:
        out = new_work_dir(spark, f"corpus-{name.replace(' ', '-')}")
        stage(spark, docs, tables).write.parquet(out)
        docs = spark.read.parquet(out)
    return docs
