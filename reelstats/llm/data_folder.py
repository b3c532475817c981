"""Helpers to read a data directory's corpus tables, train models on them and load the tokenizer.

The directory contains ``documents.parquet`` (``doc_id``, ``text``), ``labels.parquet`` (``doc_id``,
``quality`` and ``toxic``, each 0 or 1) and ``embeddings.parquet`` (``vec_id``, ``embedding``).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.bpe.vocabulary import Vocabulary, load_vocabulary
from reelstats.llm.quality import QualityModel, fit_quality_model
from reelstats.llm.toxicity import ToxicityModel, fit_toxicity_model
from reelstats.runtime import files

TOKENIZER_FILE = "byte_bpe_50k.json"
# Grades derived from a document's quality and toxicity labels.
JUNK, READABLE, READABLE_AND_CIVIL = range(3)


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a Parquet table from the data directory without enforcing a schema."""
    return spark.read.parquet(files.join_path(data_dir, f"{table}.parquet"))


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return load_vocabulary(os.path.join(directory, TOKENIZER_FILE))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on labelled documents, excluding the third held out for evaluation."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return fit_toxicity_model(docs, labels.filter(~is_held_out()))


def train_quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit the quality model on grades derived from the document labels."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    readable_grade = F.when(F.col("toxic") > 0, READABLE).otherwise(READABLE_AND_CIVIL)
    grade = F.when(F.col("quality") > 0, readable_grade).when(
        F.col("quality") == 0, JUNK
    )
    return fit_quality_model(docs, labels.select("doc_id", grade.alias("grade")))


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the third of documents held out from toxicity training."""
    return (F.crc32(F.col("doc_id").cast("string")) % 3).eqNullSafe(1)
