"""Helpers shared by the corpus operators."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionflow.sinks.files import remove_folder

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus: doc_id, text, lang, source, n_chars."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The embedding vectors: vec_id, embedding, label."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once, also where `body` uses it inside lambdas."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _new_table(spark: SparkSession) -> str:
    """A path nothing has used yet, in spark.checkpoint.dir; only a local session may leave that unset."""
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        shared = context.getConf().get("spark.checkpoint.dir")
        if shared is None and not context.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir(shared or tempfile.mkdtemp(prefix="checkpoints-"))
    return f"{context.getCheckpointDir()}/{uuid.uuid4()}"


def cut(frame: DataFrame) -> DataFrame:
    """Write `frame` once as a table in the shared checkpoint folder and read it from there.

    As with Spark's own checkpoints, the tables stay until that folder is cleared.
    """
    path = _new_table(frame.sparkSession)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


@contextmanager
def cut_briefly(frame: DataFrame) -> Iterator[DataFrame]:
    """Like `cut`, for a table that only the `with` block reads: its folder is removed at the end."""
    path = _new_table(frame.sparkSession)
    try:
        frame.write.parquet(path)
        yield frame.sparkSession.read.schema(frame.schema).parquet(path)
    finally:
        remove_folder(frame.sparkSession, path)


def chunks(rows: int, chunk_rows: int) -> int:
    """Number of hash chunks, a power of two, that hold about `chunk_rows` of `rows` each."""
    return 1 << max(0, (max(rows, 1) - 1) // chunk_rows).bit_length()
