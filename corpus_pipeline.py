"""From raw documents to sharded training data: the corpus operators in sequence.

Every stage takes (spark, docs, data_dir) and returns the documents it keeps, with the columns of
`docs`; the last adds each document's `shard` and its place in the mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.llm.common import cut, documents
from sessionflow.llm.contamination import remove_passages
from sessionflow.llm.languages import known_languages
from sessionflow.llm.mixing import mixed_documents, written_place
from sessionflow.llm.near_copies import drop_near_copies
from sessionflow.llm.sharding import jump_shard

SHARDS = 8


def identify_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language the trained model rejects."""
    return known_languages(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut passages of the benchmark out of the documents; `n_chars` follows the text."""
    clean = remove_passages(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source's documents up to its target weight, some of them twice, in mixed order."""
    return mixed_documents(docs)


def shard(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Add the `shard` that each document's id belongs to, and `mix_place`, which sorts a shard as it was mixed."""
    return docs.withColumns({"shard": jump_shard(F.col("doc_id"), SHARDS), "mix_place": written_place(docs)})


STAGES = [
    ("identify languages", identify_languages),
    ("remove near copies", remove_near_copies),
    ("decontaminate", decontaminate),
    ("mix sources", mix),
    ("shard", shard),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is written before the next reads it."""
    docs = documents(spark, data_dir)
    for _, stage in STAGES[:-1]:
        docs = cut(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
