"""Python kernels for shuffling serialized Arrow tables (parcels). Each handles a bounded number of rows.

The functions are pickled by value, so the package need not be installed on the executors.
"""

import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from reelstats.operators.kernels import serialize_table, group_indices, unpack

cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]
BucketKernel = Callable[[pa.Table, Iterator[pa.Table]], Batches]

# Sentinel ``cell`` value for aggregates whose ``id`` is an occupation id rather than a movie id.
OCCUPATION_CELL = -1
_CHUNK_ROWS = 500_000
_PACKED_ARROW_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "is_held": pa.bool_(), "content": pa.binary()}
)
# Fibonacci hashing: 2**64 divided by the golden ratio, which spreads ids of any stride.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def pack_by_bucket(batches: Batches, is_held: bool) -> Batches:
    """Serialize a task's rows by ``bucket``, sorting by the first column to improve compression."""
    for chunk in _iter_chunks(pa.Table.from_batches([batch]) for batch in batches):
        chunk = chunk.sort_by(chunk.column_names[0])
        yield from _dealt(
            chunk.drop_columns("bucket"), chunk["bucket"].to_numpy(), is_held
        )


def contents_of(parcels: Batches) -> Batches:
    """Deserialize parcels into record batches."""
    for chunk in _iter_chunks(
        unpack(content) for batch in parcels for content in batch["content"]
    ):
        yield from _to_batches(chunk)


def process_buckets(
    parcels: Batches, kernel: BucketKernel, build_schema: pa.Schema
) -> Batches:
    """Run ``kernel`` on a bucket's build side (``is_held``, which must come first) and its probe-side chunks."""
    deserialized = (
        (is_held.as_py(), unpack(content))
        for batch in parcels
        for is_held, content in zip(batch["is_held"], batch["content"])
    )
    build_side, first_probe = [], []
    for is_held, table in deserialized:
        (build_side if is_held else first_probe).append(table)
        if first_probe:
            break
    build_side = pa.concat_tables(
        build_side or [build_schema.empty_table()]
    ).combine_chunks()
    return kernel(
        build_side,
        _iter_chunks(chain(first_probe, (table for _, table in deserialized))),
    )


def filter_unmatched(
    left: pa.Table, right_chunks: Iterator[pa.Table], keys: Sequence[str]
) -> Batches:
    """Return the rows of ``left`` with no match on ``keys`` in ``right_chunks`` (a left anti join)."""
    indexed = _normalise_join_keys(left, keys).append_column(
        "_place", pa.array(np.arange(len(left)))
    )
    is_unmatched = np.ones(len(left), bool)
    for chunk in right_chunks:
        matched = indexed.join(
            _normalise_join_keys(chunk, keys),
            keys,
            None,
            "left semi",
            use_threads=False,
        )
        is_unmatched[matched["_place"].to_numpy()] = False
    return _to_batches(left.filter(is_unmatched))


def aggregate_audience(
    raters: pa.Table, ratings: Iterator[pa.Table], num_buckets: int, num_versions: int
) -> Batches:
    """Yield parcels of ``version, id, cell, rating_sum, rating_count`` per movie cell and occupation.

    A rating is included from version ``since`` onwards. Each version is hashed into ``num_buckets`` buckets.
    """
    for chunk in ratings:
        for version in range(num_versions):
            yield from _aggregate_version(raters, chunk, num_buckets, version)


def _aggregate_version(
    raters: pa.Table, chunk: pa.Table, num_buckets: int, version: int
) -> Batches:
    raters = raters.filter(pc.equal(raters["version"], version))
    rater_idx = pc.index_in(chunk["user_id"], raters["user_id"].combine_chunks())
    attributes = raters.select(["cell", "occupation_id"]).take(rater_idx)
    in_version = pc.less_equal(chunk["since"], version)
    movie_mask = pc.and_(in_version, chunk["movie_id"].is_valid())
    for ids, cells, mask in (
        (chunk["movie_id"], attributes["cell"].fill_null(0), movie_mask),
        (
            attributes["occupation_id"],
            np.full(len(chunk), OCCUPATION_CELL, np.int8),
            in_version,
        ),
    ):
        ratings = pa.table(
            {"id": ids, "cell": cells, "rating": chunk["rating"]}
        ).filter(mask)
        groups = ratings.group_by(["id", "cell"], use_threads=False)
        sums = groups.aggregate([("rating", "sum"), ("rating", "count")]).sort_by("id")
        sums = sums.add_column(
            0, "version", pa.array(np.full(len(sums), version, np.int32))
        )
        id_hash = (
            sums["id"].fill_null(0).to_numpy().view(np.uint64) * _HASH_MULTIPLIER >> 32
        )
        yield from _dealt(
            sums, version * num_buckets + id_hash % num_buckets, is_held=False
        )


def _normalise_join_keys(table: pa.Table, keys: Sequence[str]) -> pa.Table:
    """Select the join keys, converting -0.0 to 0.0 because Arrow compares keys bitwise."""
    columns = (table[key] for key in keys)
    normalised = [
        pc.add(column, 0.0) if pa.types.is_floating(column.type) else column
        for column in columns
    ]
    return pa.table(normalised, keys)


def _dealt(table: pa.Table, bucket_ids: np.ndarray, is_held: bool) -> Batches:
    table = table.combine_chunks()
    for bucket, indices in group_indices(bucket_ids):
        yield pa.record_batch(
            [[bucket], [is_held], [serialize_table(table.take(indices))]],
            schema=_PACKED_ARROW_SCHEMA,
        )


def _iter_chunks(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for table in tables:
        buffer.append(table)
        if (num_rows := num_rows + len(table)) >= _CHUNK_ROWS:
            chunk = pa.concat_tables(buffer).combine_chunks()
            buffer = []
            num_rows = 0
            yield chunk
    if num_rows:
        yield pa.concat_tables(buffer).combine_chunks()


def _to_batches(table: pa.Table) -> Batches:
    return iter(table.to_batches(_CHUNK_ROWS // 10))
