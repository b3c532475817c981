"""Small synthetic corpora and embeddings for the corpus operator tests."""

import random
from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The operators' internal and output column names, plus names that need special quoting.
CONFLICTING_COLUMN_NAMES = (
    "address",
    "bucket",
    "block",
    "carried_0",
    "cuts",
    "doc",
    "ids",
    "label",
    "node",
    "root",
    "Score",
    "serial",
    "start",
    "suffixes",
    "version",
    "words",
    "a.b",
    "c`d",
)
# Simulate large tables: automatic broadcast joins are off, and groups span Arrow batches.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "97",
    "spark.sql.shuffle.partitions": "3",
}


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a ``(doc_id, text)`` DataFrame with several partitions."""
    return _table(spark, rows, pa.schema({"doc_id": pa.int64(), "text": pa.string()}))


def make_embeddings_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, Sequence]]
) -> DataFrame:
    """Create a ``(vec_id, embedding)`` DataFrame with several partitions."""
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    return _table(spark, rows, schema)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    """Add a column for each of `CONFLICTING_COLUMN_NAMES`, with its own name as the value."""
    return rows.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def generate_random_text(
    rng: random.Random, num_words: int, vocab_size: int = 5000
) -> str:
    """Generate a space-separated string of random synthetic words."""
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def find_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict[Hashable, frozenset]:
    """Map each node to its connected component using breadth-first search."""
    neighbours, components = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for node in nodes:
        if node not in components:
            visited = frontier = {node}
            while (
                frontier := {dst for src in frontier for dst in neighbours[src]}
                - visited
            ):
                visited = visited | frontier
            components |= dict.fromkeys(visited, frozenset(visited))
    return components


def _table(spark: SparkSession, rows: Iterable[tuple], schema: pa.Schema) -> DataFrame:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).repartition(3)
