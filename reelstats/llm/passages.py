"""Deduplicate passages across documents using a sparse suffix array.

A *window* is a sequence of ``min_words`` consecutive words. Its *minimiser* is the short n-gram
inside it with the lowest hash. Identical windows have the same minimiser, and adjacent windows
usually do too, so only the suffixes that start at minimisers are indexed (about one in eighteen).

1. Spark sorts those suffixes by the hash of their leading words, without shuffling any text. A
   suffix with a unique prefix cannot be a duplicate, which rules out most of the corpus.
2. The remaining candidates are joined to their surrounding words and partitioned by bucket. They
   are then sorted and compared with their neighbours, and each match is extended left and right
   until it covers a window.
3. Skewed buckets, such as that of a footer on a third of all pages, use a longer key instead: each
   window is keyed by its own 128-bit digest, after a map-side deduplication that keeps the first
   occurrence.
"""

from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from reelstats.llm.support.arrays import (
    Batches,
    to_byte_buffer,
    columns_to_numpy,
    offsets_to_segment_ids,
    find_run_offsets,
    rebatch_by_bytes,
    rebatch_by_group,
)
from reelstats.llm.support.columns import (
    DOC_KEY_COLUMNS,
    alias_passthrough_columns,
    build_document_key,
    sanitize_text,
)
from reelstats.llm.support.words import WordSpans, find_words, mix_bits, hash_words
from reelstats.operators.lookups import lookup
from reelstats.operators.totals import aggregate
from reelstats.runtime.scratch import materialize

MIN_WORDS = 50
BUCKET_ROWS = 256

_DOC_KEY_FIELDS = {"doc": pa.int64(), "version": pa.int64()}
# A suffix begins `lead` words after `start`. It is the minimiser of `windows` windows from `start`.
_SUFFIX_FIELDS = {
    "bucket": pa.int64(),
    "start": pa.int32(),
    "windows": pa.int32(),
    "lead": pa.int32(),
}
_SUFFIX_SCHEMA = pa.schema(_DOC_KEY_FIELDS | _SUFFIX_FIELDS)
_CANDIDATE_SCHEMA = pa.schema(
    _DOC_KEY_FIELDS | _SUFFIX_FIELDS | {"is_crowded": pa.bool_()}
)
_ENTRY_SCHEMA = pa.schema(
    _DOC_KEY_FIELDS | _SUFFIX_FIELDS | {"form": pa.int8(), "content": pa.binary()}
)
_REPEAT_SCHEMA = pa.schema(_DOC_KEY_FIELDS | {"start": pa.int32(), "end": pa.int32()})
_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})
_CLEANED_TYPE = pa.struct({"text": pa.string(), "spans": pa.list_(_SPAN_TYPE)})

# Entry types (the `form` column): a suffix with its words, the digest of identical windows, or
# windows already identified as duplicates on the map side.
_WORDS, _DIGEST, _REPEAT = range(3)


def remove_repeated_passages(
    docs: DataFrame, min_words: int = MIN_WORDS, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Remove every passage of at least ``min_words`` words that occurs in an earlier document.

    Returns each row with its cleaned ``text``, the ``removed_words`` count and ``removed_spans``:
    zero-based, end-exclusive word ranges in the original text. Existing columns with these names
    are replaced; all others are preserved. Words are split on ASCII whitespace and compared
    exactly, and are removed together with their trailing whitespace. ``bucket_rows`` is the row
    count above which a bucket is treated as skewed; it does not affect the result.

    Earlier means a lower ``doc_id``, so the first occurrence of a passage is kept. Null ids sort
    last, and ties are broken by a hash of the text. Repeats within a document are kept, as are rows
    with the same id and text. Null, empty and short texts are returned unchanged, long texts are
    never truncated, and empty input returns no rows.
    """
    passthrough = alias_passthrough_columns(
        docs, replaced=["text", "removed_words", "removed_spans"]
    )
    removed_words = F.aggregate(
        "spans", F.lit(0), lambda total, span: total + span.end - span.start
    )
    return _deduplicate_passages(
        docs, passthrough.hidden, min_words, bucket_rows
    ).select(
        *passthrough.restored,
        "text",
        removed_words.alias("removed_words"),
        F.col("spans").alias("removed_spans"),
    )


def drop_repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """Like `remove_repeated_passages`, but add no columns and drop rows that lose every word."""
    passthrough = alias_passthrough_columns(docs, replaced=["text"])
    text_index = [name.lower() for name in docs.columns].index("text")
    cleaned = _deduplicate_passages(docs, passthrough.hidden, min_words, BUCKET_ROWS)
    return cleaned.where((F.size("spans") == 0) | F.col("text").rlike(r"\S")).select(
        *passthrough.restored[:text_index], "text", *passthrough.restored[text_index:]
    )


def _deduplicate_passages(
    docs: DataFrame, passthrough_columns: list[Column], min_words: int, bucket_rows: int
) -> DataFrame:
    """Return ``passthrough_columns`` with the cleaned ``text`` and the removed ``spans``."""
    if min_words < 1:
        raise ValueError("min_words must be positive")
    # Both joins below use this exact projection, so Spark shuffles the corpus only once.
    texts = docs.select(
        *build_document_key(),
        F.make_valid_utf8("text").alias("text"),
        *passthrough_columns,
    )

    suffixes = docs.select(*build_document_key(), sanitize_text()).mapInArrow(
        partial(_select_suffixes, min_words=min_words),
        from_arrow_schema(_SUFFIX_SCHEMA),
    )
    # Salt the sort key with the partition id so a heavily duplicated row does not skew the sort.
    candidates = (
        materialize(suffixes.withColumn("task", F.spark_partition_id()), "suffixes")
        .orderBy("bucket", *DOC_KEY_COLUMNS, "start", "task")
        .drop("task")
        .mapInArrow(
            partial(_filter_shared_suffixes, bucket_rows=bucket_rows),
            from_arrow_schema(_CANDIDATE_SCHEMA),
        )
    )
    candidates_by_doc = aggregate(
        candidates,
        *DOC_KEY_COLUMNS,
        suffixes=F.collect_set(F.struct(*_SUFFIX_FIELDS, "is_crowded")),
    )
    duplicate_spans = (
        lookup(texts, candidates_by_doc, DOC_KEY_COLUMNS, "left")
        .mapInArrow(
            partial(_fetch_suffix_words, min_words=min_words),
            from_arrow_schema(_ENTRY_SCHEMA),
        )
        .repartition("bucket")
        .sortWithinPartitions("bucket", *DOC_KEY_COLUMNS)
        .mapInArrow(
            partial(_find_repeats, min_words=min_words),
            from_arrow_schema(_REPEAT_SCHEMA),
        )
    )
    spans_by_doc = aggregate(
        duplicate_spans,
        *DOC_KEY_COLUMNS,
        cuts=F.sort_array(F.collect_set(F.struct("start", "end"))),
    )

    # Mark the UDF nondeterministic so Spark does not evaluate it again for a downstream filter.
    remove_spans_udf = F.arrow_udf(
        _remove_spans_batch, from_arrow_type(_CLEANED_TYPE)
    ).asNondeterministic()
    return (
        lookup(texts, spans_by_doc, DOC_KEY_COLUMNS, "left")
        .withColumn(
            "cleaned",
            remove_spans_udf(F.when(F.isnotnull("cuts"), F.col("text")), "cuts"),
        )
        .withColumns(
            {
                "text": F.coalesce("cleaned.text", "text"),
                "spans": F.col("cleaned.spans"),
            }
        )
    )


def _split_on_whitespace(data: np.ndarray, offsets: np.ndarray) -> WordSpans:
    """Return the spans of words separated by ASCII whitespace, matching ``bytes.split``."""
    is_space = (data == ord(" ")) | (data >= ord("\t")) & (data <= ord("\r"))
    return find_words(~is_space, offsets)


def _select_suffixes(batches: Batches, min_words: int) -> Batches:
    """Yield the suffixes that start at window minimisers."""
    for batch in rebatch_by_bytes(batches, "text"):
        data, offsets = to_byte_buffer(batch["text"])
        starts, ends, rows = _split_on_whitespace(data, offsets)
        if len(rows) < min_words:
            continue
        # N-grams of about a third of a window rarely match by chance, yet many windows share each.
        hashes = hash_words(data, starts, ends)
        ngram_size = 1
        while 6 * ngram_size <= min_words:
            hashes = mix_bits(hashes[:-ngram_size]) + hashes[ngram_size:]
            ngram_size = 2 * ngram_size
        # Pack the position into the low bits so the sliding minimum picks the leftmost lowest hash.
        sliding_min = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        ngrams_per_window = min_words - ngram_size + 1
        while step := min(covered, ngrams_per_window - covered):
            sliding_min = np.minimum(sliding_min[:-step], sliding_min[step:])
            covered = covered + step

        window_starts = np.flatnonzero(
            rows[: len(sliding_min)] == rows[min_words - 1 :]
        )
        minimisers = sliding_min[window_starts].astype(np.uint32)
        run_offsets = find_run_offsets(minimisers)
        first_window = window_starts[run_offsets[:-1]]
        suffix_start = minimisers[run_offsets[:-1]]
        start = first_window - rows.searchsorted(rows[first_window])
        key_columns = batch.select(DOC_KEY_COLUMNS).take(rows[first_window]).columns
        suffix_columns = [
            hashes[suffix_start].view(np.int64),
            start,
            np.diff(run_offsets),
            suffix_start - first_window,
        ]
        yield pa.record_batch([*key_columns, *suffix_columns], _SUFFIX_SCHEMA)


def _filter_shared_suffixes(batches: Batches, bucket_rows: int) -> Batches:
    """Filter sorted suffixes to those that share a bucket with another document.

    The first and last buckets of a batch may cross the batch boundary, so they are kept and treated
    as skewed. The adjacent batch does the same, so no task needs to see a whole bucket.
    """
    for batch in batches:
        bucket, doc, version = columns_to_numpy(batch, "bucket", *DOC_KEY_COLUMNS)
        run_offsets = find_run_offsets(bucket)
        first = run_offsets[:-1]
        last = run_offsets[1:] - 1
        is_boundary = (first == 0) | (last == len(bucket) - 1)
        is_shared = (
            is_boundary | (doc[first] != doc[last]) | (version[first] != version[last])
        )
        is_skewed = is_boundary | (np.diff(run_offsets) > bucket_rows)
        run_ids = offsets_to_segment_ids(run_offsets)
        yield batch.append_column("is_crowded", pa.array(is_skewed[run_ids])).filter(
            is_shared[run_ids]
        )


def _fetch_suffix_words(batches: Batches, min_words: int) -> Batches:
    """Yield entries for each document's candidate ``suffixes``."""
    for batch in batches:
        candidates = batch.select([*DOC_KEY_COLUMNS, "text", "suffixes"]).drop_null()
        sorted_candidates = candidates.sort_by(
            [(name, "ascending") for name in DOC_KEY_COLUMNS]
        )
        for chunk in rebatch_by_bytes([sorted_candidates], "text"):
            unique_rows = {
                (row["doc"], row["version"]): row for row in chunk.to_pylist()
            }.values()
            first_doc_by_digest = {}
            if entries := [
                entry
                for row in unique_rows
                for entry in _build_document_entries(
                    row, min_words, first_doc_by_digest
                )
            ]:
                yield pa.record_batch(list(zip(*entries)), _ENTRY_SCHEMA)


def _build_document_entries(
    row: dict, min_words: int, first_doc_by_digest: dict[bytes, tuple]
) -> Iterator[tuple]:
    """Yield one document's entries. ``first_doc_by_digest`` tracks digests across documents."""
    words = row["text"].encode().split()
    doc_key = (row["doc"], row["version"])
    # Window ranges for each digest; known duplicates are grouped under None.
    ranges_by_digest = defaultdict(list)
    for suffix in sorted(row["suffixes"], key=itemgetter("start")):
        bucket, start, num_windows, lead, is_skewed = suffix.values()
        if not is_skewed:
            content = b" ".join(words[start : start + num_windows + min_words - 1])
            yield *doc_key, bucket, start, num_windows, lead, _WORDS, content
            continue
        for window_start in range(start, start + num_windows):
            digest = xxhash.xxh3_128_digest(
                b" ".join(words[window_start : window_start + min_words])
            )
            ranges = ranges_by_digest[
                (
                    digest
                    if first_doc_by_digest.setdefault(digest, doc_key) == doc_key
                    else None
                )
            ]
            # Merge overlapping windows with the same key into one entry, e.g. for "ha ha ha ...".
            if ranges and window_start <= ranges[-1][1] + min_words:
                ranges[-1][1] = window_start
            else:
                ranges.append([window_start, window_start])

    for digest, ranges in ranges_by_digest.items():
        for first, last in ranges:
            bucket = (
                int.from_bytes(digest[:8], "big", signed=True)
                if digest
                else doc_key[0] ^ first
            )
            yield *doc_key, bucket, first, last - first + 1, 0, (
                _DIGEST if digest else _REPEAT
            ), digest


def _find_repeats(batches: Batches, min_words: int) -> Batches:
    """Yield the word ranges that also occur in an earlier document in the same bucket."""

    def build_spans(
        entries: pa.RecordBatch, first: np.ndarray, last: np.ndarray
    ) -> pa.RecordBatch:
        doc, version, start = columns_to_numpy(entries, *DOC_KEY_COLUMNS, "start")
        return pa.record_batch(
            [doc, version, start + first, start + last + min_words], _REPEAT_SCHEMA
        )

    for batch in rebatch_by_group(batches, "bucket"):
        suffixes, digests, known_duplicates = (
            batch.filter(pc.field("form") == entry_type)
            for entry_type in (_WORDS, _DIGEST, _REPEAT)
        )
        window_ids = digests["content"].dictionary_encode().indices.to_numpy()
        for duplicates in (
            known_duplicates,
            digests.filter(
                _is_duplicate_window(window_ids, _get_document_indices(digests))
            ),
        ):
            yield build_spans(duplicates, 0, duplicates["windows"].to_numpy() - 1)
        if len(suffixes):
            is_duplicate = _extend_matches(suffixes, min_words)
            first = is_duplicate.argmax(axis=1)
            last = min_words - 1 - is_duplicate[:, ::-1].argmax(axis=1)
            yield build_spans(suffixes, first, last).filter(is_duplicate.any(axis=1))


def _extend_matches(suffixes: pa.RecordBatch, min_words: int) -> np.ndarray:
    """Return a suffix-by-window mask of the windows that occur in an earlier document.

    Suffixes that share their next n words are adjacent when sorted, and those that share the
    previous n words are adjacent when sorted by their reversed left context. A window that extends
    to both sides is therefore shared by the suffixes that are grouped together in both orders.
    """
    lead, num_windows = columns_to_numpy(suffixes, "lead", "windows")
    words = pc.split_pattern(suffixes["content"], " ")
    word_ids = words.flatten().dictionary_encode().indices.to_numpy()
    offsets = words.offsets.to_numpy()
    suffix_start = (offsets[:-1] + lead)[:, None]
    steps = np.arange(min_words, dtype=np.int32)
    right_context = np.where(
        suffix_start + steps < offsets[1:, None],
        word_ids.take(suffix_start + steps, mode="clip"),
        -1,
    )
    left_context = np.where(
        steps < lead[:, None], word_ids.take(suffix_start - 1 - steps, mode="clip"), -1
    )
    (right_rank, right_lcp), (left_rank, left_lcp) = _sort_with_lcp(
        right_context
    ), _sort_with_lcp(left_context)

    doc_indices = _get_document_indices(suffixes)
    is_duplicate = np.zeros((len(lead), min_words), bool)
    for left_length in range(lead.max() + 1):
        rows = np.flatnonzero(
            (left_length <= lead) & (left_length > lead - num_windows)
        )
        right_group = np.cumsum(right_lcp < min_words - left_length)[right_rank[rows]]
        left_group = np.cumsum(left_lcp < left_length)[left_rank[rows]]
        is_duplicate[rows, lead[rows] - left_length] = _is_duplicate_window(
            right_group << 32 | left_group, doc_indices[rows]
        )
    return is_duplicate


def _sort_with_lcp(sequences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's sort rank and the longest common prefix (LCP) array, in sorted order."""
    order = np.argsort(sequences.view(f"S{sequences.strides[0]}")[:, 0])
    matches = sequences[order[1:]] == sequences[order[:-1]]
    lcp = np.where(matches.all(axis=1), sequences.shape[1], matches.argmin(axis=1))
    return np.argsort(order), np.concatenate([[0], lcp])


def _get_document_indices(entries: pa.RecordBatch) -> np.ndarray:
    return offsets_to_segment_ids(
        find_run_offsets(*columns_to_numpy(entries, *DOC_KEY_COLUMNS))
    )


def _is_duplicate_window(window_ids: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Return a mask of the rows whose window first occurs in a different document."""
    _, first_indices, inverse = np.unique(
        window_ids, return_index=True, return_inverse=True
    )
    return doc_indices != doc_indices[first_indices[inverse]]


def _remove_spans_batch(texts: pa.Array, cuts: pa.Array) -> pa.Array:
    """Merge each text's sorted ``cuts`` into disjoint spans; return the cleaned text and spans."""
    cleaned = []
    for text, ranges in zip(texts.cast(pa.binary()), cuts, strict=True):
        spans = []
        for span in ranges.as_py() or ():
            if spans and span["start"] <= spans[-1]["end"]:
                spans[-1]["end"] = max(spans[-1]["end"], span["end"])
            else:
                spans.append(span)
        cleaned.append((_remove_spans(text.as_py(), spans) if spans else None, spans))
    return pa.array(cleaned, _CLEANED_TYPE)


def _remove_spans(text: bytes, spans: list[dict]) -> bytes:
    words = _split_on_whitespace(
        np.frombuffer(text, np.uint8), np.array([0, len(text)])
    )
    word_offsets = np.append(words.starts, len(text))
    boundaries = [
        0,
        *(word_offsets[word_index] for span in spans for word_index in span.values()),
        len(text),
    ]
    return b"".join(
        text[start:end]
        for start, end in zip(boundaries[::2], boundaries[1::2], strict=True)
    )
