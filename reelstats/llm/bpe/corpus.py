"""Spark jobs that encode and decode document tables.

Token ids are stored in the binary column ``ids`` as little-endian unsigned 32-bit integers. Training
loaders memory-map this format, and Spark can slice, concatenate and hash it without unpacking.
"""

import posixpath
import uuid
from collections.abc import Callable
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelstats.llm.bpe.lexicon import Lexicon, compile_transducer
from reelstats.llm.bpe.splitting import split_words
from reelstats.llm.bpe.vocabulary import Vocabulary
from reelstats.llm.support.arrays import (
    Batches,
    to_binary_array,
    to_byte_buffer,
    rebatch_by_bytes,
)
from reelstats.llm.support.columns import doc_id, sanitize_text
from reelstats.operators.totals import aggregate
from reelstats.runtime import files
from reelstats.runtime.scratch import frees_scratch, materialize, create_scratch_dir

ID_TYPE = np.dtype("<u4")
LEXICON_WORDS = 100_000

# Longer words always go through BPE merging, which bounds the lexicon's size and lookup depth.
_MAX_ENTRY_LENGTH = 64
# Words are deduplicated per batch, so larger batches save work but use more memory.
_SLICE_BYTES = 4 << 20
# A task flushes its partial word counts to Spark once they reach this many rows.
_MAX_PARTIAL_COUNT_ROWS = 500_000
_ENCODED_SCHEMA = "doc_id bigint, ids binary"
_DECODED_SCHEMA = f"{_ENCODED_SCHEMA}, text string"
_BatchTransform = Callable[[Batches], Batches]


def token_count(ids: Column | str = "ids") -> Column:
    """Return the number of token ids in a binary column."""
    return (F.octet_length(ids) / ID_TYPE.itemsize).cast("bigint")


def count_words(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Pre-tokenize all texts and count the ``occurrences`` of each ``word``."""
    added_tokens = list(vocabulary.added_tokens)

    def count_partition(batches: Batches) -> Batches:
        partial_counts = []
        for batch in rebatch_by_bytes(batches, "text", _SLICE_BYTES):
            words, _ = split_words(batch["text"], added_tokens)
            partial_counts.append(
                pa.RecordBatch.from_struct_array(words.value_counts())
            )
            if sum(map(len, partial_counts)) >= _MAX_PARTIAL_COUNT_ROWS:
                yield from _merge_partial_counts(partial_counts)
                partial_counts = []
        yield from _merge_partial_counts(partial_counts)

    partial_counts = docs.select(sanitize_text()).mapInArrow(
        count_partition, "word binary, occurrences bigint"
    )
    return aggregate(partial_counts, "word", occurrences=F.sum("occurrences"))


def compile_lexicon(
    docs: DataFrame,
    vocabulary: Vocabulary,
    output_dir: str | None = None,
    max_words: int = LEXICON_WORDS,
) -> str:
    """Write a lexicon of the corpus's most frequent repeated words, and return its path.

    Words are counted across all texts, but only the top ``max_words`` are collected to the driver,
    with ties broken by word in ascending order. The file is written to ``output_dir``, where later
    runs can reuse it on any corpus, or to scratch space by default. An empty corpus produces an
    empty lexicon.
    """
    spark = docs.sparkSession
    counts = count_words(docs, vocabulary)
    repeated = counts.filter(
        (F.col("occurrences") > 1) & (F.length("word") <= _MAX_ENTRY_LENGTH)
    )
    words = _collect_top_words(repeated, max_words)
    entries = zip(words.to_pylist(), vocabulary.merge(words).to_pylist(), strict=True)
    path = files.join_path(
        output_dir or create_scratch_dir(spark, "lexicon"),
        f"lexicon-{uuid.uuid4().hex}.arrow",
    )
    files.write_bytes(spark, path, compile_transducer(dict(entries)))
    return path


def encode(
    docs: DataFrame, vocabulary: Vocabulary, lexicon_path: str | None = None
) -> DataFrame:
    """Tokenize each row's full text, returning ``doc_id`` and ``ids`` without a shuffle.

    A lexicon built for this vocabulary only caches merge results and never changes the ids. No
    special tokens are added, but any that appear in a text are encoded as their ids. Null or empty
    text produces no ids. Null and duplicate ``doc_id``s pass through, other columns are ignored,
    and empty input returns no rows.
    """
    encoder = _make_encoder(docs.sparkSession, vocabulary, lexicon_path)
    return docs.select(doc_id(), sanitize_text()).mapInArrow(encoder, _ENCODED_SCHEMA)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each row's ``doc_id``, ``ids`` and decoded ``text``, including special tokens.

    Null ids decode to an empty string and unknown ids are skipped. Invalid UTF-8, such as a partial
    character at the edge of a truncated document, is replaced with U+FFFD.
    """
    return encoded.select(doc_id(), "ids").mapInArrow(
        _make_decoder(vocabulary), _DECODED_SCHEMA
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, lexicon_path: str | None = None
) -> DataFrame:
    """Apply `encode` and `decode` in a single pass, to validate a tokenizer on a corpus."""
    encoder = _make_encoder(docs.sparkSession, vocabulary, lexicon_path)
    decoder = _make_decoder(vocabulary)
    texts = docs.select(doc_id(), sanitize_text())
    return texts.mapInArrow(lambda batches: decoder(encoder(batches)), _DECODED_SCHEMA)


def _make_encoder(
    spark: SparkSession, vocabulary: Vocabulary, lexicon_path: str | None
) -> _BatchTransform:
    lexicon_name = lexicon_path and posixpath.basename(lexicon_path)
    if lexicon_path:
        spark.sparkContext.addFile(lexicon_path)

    def encode_texts(batches: Batches) -> Batches:
        lexicon = lexicon_name and Lexicon(SparkFiles.get(lexicon_name))
        for batch in rebatch_by_bytes(batches, "text", _SLICE_BYTES):
            ids = _tokenize_texts(batch["text"], vocabulary, lexicon)
            yield pa.record_batch({"doc_id": batch["doc_id"], "ids": ids})

    return encode_texts


def _make_decoder(vocabulary: Vocabulary) -> _BatchTransform:
    token_bytes = pa.concat_arrays([vocabulary.spellings, pa.array([b""])])

    def decode_ids(batches: Batches) -> Batches:
        for batch in rebatch_by_bytes(batches, "ids"):
            packed_ids, offsets = to_byte_buffer(batch["ids"])
            if (offsets % ID_TYPE.itemsize).any():
                raise ValueError("ids must be a whole number of 32-bit integers")
            ids = np.minimum(packed_ids.view(ID_TYPE), len(token_bytes) - 1)
            data, token_offsets = to_byte_buffer(token_bytes.take(ids))
            text_bytes = to_binary_array(
                data, token_offsets[offsets // ID_TYPE.itemsize]
            ).to_pylist()
            texts = [text.decode(errors="replace") for text in text_bytes]
            yield batch.append_column("text", pa.array(texts, pa.string()))

    return decode_ids


@frees_scratch
def _collect_top_words(counts: DataFrame, limit: int) -> pa.Array:
    """Collect the ``limit`` most frequent words to the driver.

    A frequency histogram filters out most words first; otherwise every task would emit its own
    top ``limit`` rows.
    """
    counts = materialize(
        counts.withColumn("level", F.floor(4 * F.log2("occurrences"))), "words"
    )
    histogram = sorted(counts.groupBy("level").count().collect(), reverse=True)
    cumulative_counts = zip(
        histogram, accumulate(word_count for _, word_count in histogram)
    )
    min_level = next(
        (level for (level, _), word_count in cumulative_counts if word_count >= limit),
        0,
    )
    frequent = counts.filter(F.col("level") >= min_level).orderBy(
        F.desc("occurrences"), "word"
    )
    return frequent.limit(limit).toArrow()["word"].combine_chunks()


def _merge_partial_counts(partial_counts: list[pa.RecordBatch]) -> Batches:
    if partial_counts:
        grouped = pa.Table.from_batches(partial_counts).group_by(
            "values", use_threads=False
        )
        totals = grouped.aggregate([("counts", "sum")]).select(["values", "counts_sum"])
        yield from totals.rename_columns(["word", "occurrences"]).to_batches()


def _tokenize_texts(
    texts: pa.Array, vocabulary: Vocabulary, lexicon: Lexicon | None
) -> pa.Array:
    words, text_offsets = split_words(texts, vocabulary.added_tokens)
    words = words.dictionary_encode()
    ids = _tokenize_words(words.dictionary, vocabulary, lexicon).take(words.indices)
    offsets = ID_TYPE.itemsize * ids.offsets.to_numpy()[text_offsets]
    return to_binary_array(ids.values.to_numpy().astype(ID_TYPE), offsets)


def _tokenize_words(
    words: pa.Array, vocabulary: Vocabulary, lexicon: Lexicon | None
) -> pa.Array:
    if not lexicon:
        return vocabulary.merge(words)
    is_known, known_ids = lexicon.look_up(words)
    ids = pa.concat_arrays([known_ids, vocabulary.merge(words.filter(~is_known))])
    positions = np.where(
        is_known, np.cumsum(is_known), len(known_ids) + np.cumsum(~is_known)
    )
    return ids.take(positions - 1)
