"""Comparing query vectors with all vectors, block by block, in tasks of bounded size."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Columns vec_id and embedding (doubles) of the rows whose vector has finite components only."""
    vector = F.col(vector_col).cast("array<double>")
    bound = F.lit(float("inf"))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < bound))
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), vector.alias("embedding"))
    return rows.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite & (F.size("embedding") > 0))


def common_length(vectors: DataFrame) -> int:
    """The number of components that most vectors have, of several such numbers the largest; 0 without vectors."""
    sizes = vectors.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    return sizes["n"] if sizes else 0


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A list column of equally long vectors as a matrix of doubles."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else np.empty((0, 0))


def tiled(candidates: DataFrame, queries: DataFrame, n_candidates: int, n_queries: int, tile_rows: int, query_rows: int):
    """Both sides keyed by tile (c, q), so that each pair of a candidate and a query meets in one tile.

    Candidates are dealt into ``n_candidates / tile_rows`` parts and queries into
    ``n_queries / query_rows`` parts by a hash of their ids; each side is copied
    to the parts of the other.
    """
    c_parts, q_parts = -(-n_candidates // tile_rows) or 1, -(-n_queries // query_rows) or 1

    def part(parts: int):
        return F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int")

    def every(parts: int):
        return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))

    return (
        candidates.withColumn("c", part(c_parts)).withColumn("q", every(q_parts)),
        queries.withColumn("q", part(q_parts)).withColumn("c", every(c_parts)),
    )
