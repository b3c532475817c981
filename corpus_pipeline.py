"""Pipeline that turns raw documents into packed training sequences.

Filtering runs before deduplication, so a rejected document is never the copy that is retained. Each
stage consumes the previous stage's output. Both classifiers are trained on the data folder's
labelled examples, so they also work on unlabelled batches.

Every stage processes untruncated text and accepts an empty DataFrame. All but the last pass through
any extra columns, regardless of name, and preserve their nulls.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm import data_folder
from reelstats.llm.bpe.corpus import encode
from reelstats.llm.packing import split_into_chunks, pack
from reelstats.llm.passages import drop_repeated_passages
from reelstats.llm.quality import select_by_quality
from reelstats.llm.simhash import drop_near_duplicates
from reelstats.llm.toxicity import drop_toxic
from reelstats.runtime.scratch import IterationState, frees_scratch


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Null text gets the lowest score."""
    return drop_toxic(docs, data_folder.train_toxicity_model(spark, sf_dir))


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are more likely than not low quality. Null text is treated as empty."""
    return select_by_quality(
        docs, data_folder.train_quality_model(spark, sf_dir), data_folder.READABLE
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by SimHash distance, keeping the first document in each cluster.

    Duplicate rows fall into one cluster, as do all null and blank texts.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that appear in an earlier document, and recompute ``n_chars`` if present.

    Documents that lose all their words are dropped. Null and empty texts are left unchanged.
    """
    deduplicated = drop_repeated_passages(docs, min_words=50)
    if "n_chars" not in docs.columns:
        return deduplicated
    n_chars = F.coalesce(F.length("text"), "n_chars").cast(
        docs.schema["n_chars"].dataType
    )
    return deduplicated.withColumn("n_chars", n_chars)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize, chunk and pack documents, returning each chunk's token ids, sequence and offset.

    Null or empty text is packed as a single separator token.
    """
    return pack(split_into_chunks(encode(docs, data_folder.load_default_vocabulary())))


STAGES = [
    ("toxicity", toxicity),
    ("quality_classifier", quality),
    ("simhash_near_dedup", near_duplicates),
    ("suffix_array_dedup", repeated_passages),
    ("best_fit_packing", packing),
]


@frees_scratch
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the folder's documents, materializing each stage's output as Parquet."""
    docs = data_folder.read_corpus_table(spark, sf_dir, "documents")
    state = IterationState(spark, "pipeline")

    @frees_scratch
    def run_stage(stage, docs: DataFrame) -> DataFrame:
        return state.save(stage(spark, docs, sf_dir))[0]

    for _, stage in STAGES:
        docs = run_stage(stage, docs)
    return docs
