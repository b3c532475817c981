"""Queries that run each corpus operator with production settings on full `data_folder` tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.bpe.corpus import compile_lexicon, encode, round_trip, token_count
from reelstats.llm.data_folder import (
    READABLE,
    is_held_out,
    train_quality_model,
    read_corpus_table,
    load_default_vocabulary,
    train_toxicity_model,
)
from reelstats.llm.embedding_dedup import near_duplicate_vectors
from reelstats.llm.licenses import scan_licenses
from reelstats.llm.neighbours import find_nearest_neighbours
from reelstats.llm.packing import split_into_chunks, pack
from reelstats.llm.passages import remove_repeated_passages
from reelstats.llm.quality import grade_documents
from reelstats.llm.sharding import ADDED_COLUMNS, assign_shards, write_shards
from reelstats.llm.simhash import near_duplicate_groups
from reelstats.llm.toxicity import score_toxicity
from reelstats.runtime import files
from reelstats.runtime.scratch import frees_scratch, create_table_dir


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licence statements in each document and their positions."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for each ``vec_id`` divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 20 = 0"), count=20
    )


def sequence_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the training sequences and its token id checksum."""
    docs = read_corpus_table(spark, data_dir, "documents")
    chunks = split_into_chunks(encode(docs, load_default_vocabulary(tokenizer_dir)))
    return pack(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_corpus_table(spark, data_dir, "documents")
    vocabulary = load_default_vocabulary(tokenizer_dir)
    return round_trip(docs, vocabulary, compile_lexicon(docs, vocabulary)).select(
        "doc_id",
        token_count().alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the held-out third's labels."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return score_toxicity(docs, train_toxicity_model(spark, data_dir)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        F.col("is_toxic").cast("int").alias("predicted"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate count, its group, and whether to keep it."""
    return near_duplicate_vectors(
        read_corpus_table(spark, data_dir, "embeddings"), min_cosine=0.9
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade and whether it is likely to be at least `READABLE`."""
    docs = read_corpus_table(spark, data_dir, "documents")
    graded = grade_documents(
        docs, train_quality_model(spark, data_dir), min_grade=READABLE
    )
    return graded.select("doc_id", "expected_grade", "tail_probability", "selected")


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups = near_duplicate_groups(read_corpus_table(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 or more words that also occur in an earlier document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return remove_repeated_passages(docs.select("doc_id", "text"))


@frees_scratch
def document_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the documents as shards of up to 64 MiB of text and return the shard assignments."""
    shards_dir = files.join_path(
        output_dir or create_table_dir(spark, "output"), "shards"
    )
    shards = write_shards(
        assign_shards(read_corpus_table(spark, data_dir, "documents")), shards_dir
    )
    return shards.select("doc_id", *ADDED_COLUMNS)
