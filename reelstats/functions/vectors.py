"""Vector arithmetic on short numeric array columns.

Sums are unrolled because Spark generates code for them but interprets higher-order functions.
"""

import numpy as np
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def dot(left_col: str, right_col: str, dimensions: int) -> Column:
    """Return the dot product of two columns, or null if either is null."""
    return F.expr(_dot_sql(left_col, right_col, dimensions))


def l2_normalize(vector_col: str, dimensions: int) -> Column:
    """Scale a vector to unit L2 norm. Zero vectors are left unchanged."""
    norm = f"sqrt({_dot_sql(vector_col, vector_col, dimensions)})"
    scaled = (
        f"nvl(try_divide({vector_col}[{i}], {norm}), 0)" for i in range(dimensions)
    )
    return F.expr(f"array({', '.join(scaled)})")


def vector_sum(vector_col: str, dimensions: int, weight: str = "1") -> Column:
    """Aggregate vectors into an element-wise weighted sum. Empty input gives a zero vector."""
    sums = (f"nvl(sum({weight} * {vector_col}[{i}]), 0)" for i in range(dimensions))
    return F.expr(f"array({', '.join(sums)})")


def project_vector(vector_col: str, matrix: np.ndarray) -> Column:
    """Return the vector's dot product with each row of a constant matrix."""
    matrix_sql = f"from_json('{matrix.tolist()}', 'array<array<double>>')"
    return F.expr(
        f"transform({matrix_sql}, axis -> {_dot_sql(vector_col, 'axis', matrix.shape[1])})"
    )


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse MLlib vector from ascending indices and their values.

    Round-trips through JSON because Spark SQL can only create a vector by deserializing one.
    """
    fields = {
        "type": F.lit(0),
        "size": F.lit(size),
        "indices": indices,
        "values": values,
    }
    udt_struct = F.struct(*(value.alias(name) for name, value in fields.items())).alias(
        "vector"
    )
    return F.from_json(
        F.to_json(F.struct(udt_struct)), StructType().add("vector", VectorUDT())
    ).vector


def _dot_sql(left_col: str, right_col: str, dimensions: int) -> str:
    return " + ".join(f"{left_col}[{i}] * {right_col}[{i}]" for i in range(dimensions))
