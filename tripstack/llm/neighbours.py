"""Approximate nearest neighbours by inner product: inverted lists and an adaptive scan of dimensions.

Vectors are lengthened by one component so that the largest inner product is
the smallest distance, then rotated at random, which spreads every distance
evenly over the dimensions. A query probes the lists whose centres are nearest.
Within a list, distances grow one block of columns at a time, and a hypothesis
test on the part summed so far abandons candidates that are unlikely to come
below the query's cutoff. Survivors are scored exactly on the original vectors.

Vectors far longer than nearly all others would blur these distances. They are
left out of the lists, and every query is compared with them exactly.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstack.llm.storage import new_run, read_table, stored
from tripstack.llm.vector_tiles import common_length, matrix, usable

SAMPLE_ROWS = 20_000
"""Vectors, chosen by a hash of their ids, on which centres, probes and cutoffs are fitted. All vectors are indexed."""
MOST_LISTS = 2048
COVERAGE = 0.97
"""Share of the sample's own nearest neighbours that the probed lists must hold."""
BLOCK_COLUMNS = 16
CONFIDENCE = 2.1
"""Width of the hypothesis test; larger values abandon fewer candidates."""
USUAL_SHARE = 0.99
"""Share of the vectors by whose length others are called far longer, namely more than twice as long."""
FAR_LONGER = -1
"""The list of the far longer vectors."""
TILE_ROWS = 16_384
QUERY_ROWS = 4_096


class Index(NamedTuple):
    """What every task needs to place vectors and queries; its size is bounded by the constants above."""

    rotation: np.ndarray
    largest: float  # greatest squared length of a vector in the lists
    centres: np.ndarray
    probes: int
    sample: np.ndarray
    sample_ids: np.ndarray


def _rotated(index: Index, rows: np.ndarray, is_query: bool) -> np.ndarray:
    squared = (rows * rows).sum(axis=1)
    if is_query:  # the order of its neighbours does not depend on a query's length
        rows, extra = rows * np.sqrt(index.largest / squared)[:, None], np.zeros(len(rows))
    else:
        extra = np.sqrt(np.maximum(index.largest - squared, 0))
    return (np.column_stack([rows, extra]) @ index.rotation).astype(np.float32)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` from all rows of ``b``."""
    return np.maximum((a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * a @ b.T, 0)


def fit_index(ids: np.ndarray, rows: np.ndarray, largest: float, total: int, k: int, seed: int = 0) -> Index:
    """Fit centres by k-means, and the number of probed lists by how neighbours within the sample spread."""
    rng = np.random.default_rng(seed)
    rotation = np.linalg.qr(rng.standard_normal((rows.shape[1] + 1,) * 2))[0]
    index = Index(rotation, largest, np.empty(0), 0, np.empty(0), ids)
    sample = _rotated(index, rows, False)
    lists = int(min(MOST_LISTS, max(1, total**0.5), len(rows)))
    centres = sample[rng.choice(len(sample), lists, replace=False)]
    for _ in range(8):
        nearest = np.concatenate([_distances(p, centres).argmin(1) for p in np.array_split(sample, len(sample) // 4096 + 1)])
        counts = np.bincount(nearest, minlength=lists)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        centres = np.where(counts[:, None] > 0, sums / np.maximum(counts, 1)[:, None], centres)
    nearest = np.concatenate([_distances(p, centres).argmin(1) for p in np.array_split(sample, len(sample) // 4096 + 1)])
    tried = rng.choice(len(rows), min(256, len(rows)), replace=False)
    asked = _rotated(index, rows[tried], True)
    apart = _distances(asked, sample)
    apart[np.arange(len(tried)), tried] = np.inf
    near = np.argsort(apart, axis=1)[:, : min(k, len(rows) - 1)]
    rank = np.argsort(np.argsort(_distances(asked, centres), axis=1), axis=1)
    needed = np.take_along_axis(rank, nearest[near], axis=1)
    probes = int(np.quantile(needed, COVERAGE)) + 1 if needed.size else lists
    return Index(rotation, largest, centres, probes, sample, ids)


def _assign(index: Index):
    def run(batches):
        for batch in batches:
            if batch.num_rows:
                originals = matrix(batch.column("embedding"))
                nearest = _distances(_rotated(index, originals, False), index.centres).argmin(1).astype(np.int32)
                nearest[(originals * originals).sum(axis=1) > index.largest] = FAR_LONGER
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(nearest)], [*batch.schema.names, "list"])

    return run


def _plan(index: Index, k: int):
    """Give each query the lists to probe and a distance that its k-th neighbour does not exceed."""

    def run(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                rows = _rotated(index, matrix(part.column("embedding")), True)
                lists = np.argsort(_distances(rows, index.centres), axis=1)[:, : index.probes].astype(np.int32)
                lists = np.column_stack([lists, np.full(len(lists), FAR_LONGER, np.int32)])
                apart = _distances(rows, index.sample)
                apart[part.column("vec_id").to_numpy()[:, None] == index.sample_ids[None, :]] = np.inf
                # Four times as many vectors as asked for come below it, as lists and tests may miss a few.
                loose = 4 * k
                cutoff = np.full(len(rows), np.inf)
                if apart.shape[1] > loose:
                    cutoff = np.partition(apart, loose, axis=1)[:, loose]
                ends = np.arange(len(rows) + 1, dtype=np.int32) * lists.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(ends, lists.ravel()), pa.array(cutoff.astype(np.float64))],
                    [*part.schema.names, "lists", "cutoff"],
                )

    return run


def _scan(index: Index, k: int):
    """Scan one list, or one part of a long list, for the queries that probe it."""

    def run(key, candidates: pa.Table, queries: pa.Table) -> pa.Table:
        found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        if candidates.num_rows and queries.num_rows:
            originals, ids = matrix(candidates.column("embedding")), candidates.column("vec_id").to_numpy()
            exact = key[0].as_py() == FAR_LONGER
            rows = None if exact else _rotated(index, originals, False)
            for start in range(0, queries.num_rows, 256):
                part = queries.slice(start, 256)
                query_ids, asked = part.column("vec_id").to_numpy(), matrix(part.column("embedding"))
                if exact:
                    q, c = _best_of_all(asked @ originals.T, k + 1)
                else:
                    q, c = _survivors(_rotated(index, asked, True), rows, part.column("cutoff").to_numpy())
                other = query_ids[q] != ids[c]
                q, c = q[other], c[other]
                score = (asked[q] * originals[c]).sum(axis=1)
                order = np.lexsort((ids[c], -score, q))
                q, c, score = q[order], c[order], score[order]
                first = np.searchsorted(q, q)
                best = np.arange(len(q)) - first < k
                found.append((query_ids[q[best]], ids[c[best]], score[best]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*found)))))

    return run


def _best_of_all(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a candidate with one of its ``k`` best scores, ties and what rounding may swap included."""
    least = np.partition(scores, max(0, scores.shape[1] - k), axis=1)[:, max(0, scores.shape[1] - k)]
    return np.nonzero(scores >= (least - 1e-9 * np.abs(scores).max(axis=1))[:, None])


def _survivors(asked: np.ndarray, rows: np.ndarray, cutoff: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of a query and a candidate that no test abandons."""
    width = rows.shape[1]
    q = c = so_far = None
    for start in range(0, width, BLOCK_COLUMNS):
        block = slice(start, min(start + BLOCK_COLUMNS, width))
        if q is None:
            part = _distances(asked[:, block], rows[:, block])
        else:
            part = so_far + ((asked[q, block] - rows[c, block]) ** 2).sum(axis=1)
        seen = block.stop
        # Under the hypothesis that the whole distance is the cutoff, the part scaled up stays below this limit.
        slack = (1 + CONFIDENCE / seen**0.5) ** 2 if seen < width else 1 + 1e-4
        limit = cutoff * slack * seen / width + 1e-6
        if q is None:
            q, c = np.nonzero(part <= limit[:, None])
            so_far = part[q, c]
        else:
            keep = part <= limit[q]
            q, c, so_far = q[keep], c[keep], part[keep]
    return q, c


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int, folder: str) -> DataFrame:
    """About the ``k`` nearest vectors of each query: query_id, rank (from 1), vec_id and score.

    Both tables have vec_id and embedding, arrays of numbers of one length. The
    score is the inner product in double precision; the largest is nearest, ties
    go to the smaller vec_id. A query is not compared with the vector of its own
    id. With fewer than ``k`` candidates, those are returned. Null, empty
    and zero vectors and those with null or non-finite components take no part, nor
    do null ids and vectors of another length than most; repeated rows are found
    repeatedly, other columns are left out, an empty table gives no rows.
    """

    def nonzero(df: DataFrame) -> DataFrame:
        return usable(df).where(F.exists("embedding", lambda x: x != 0))

    vectors, queries = stored(nonzero(vectors), folder, "vectors"), stored(nonzero(queries), folder, "queries")
    size = common_length(vectors)
    vectors, queries = (df.where(F.size("embedding") == size) for df in (vectors, queries))
    squared = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    total, usual, asked = *vectors.agg(F.count("*"), F.percentile_approx(squared, USUAL_SHARE)).first(), queries.count()
    spark = vectors.sparkSession
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    listed = vectors.where(squared <= 4 * usual)
    largest = listed.agg(F.max(squared)).first()[0]
    sample = listed.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).toArrow()
    index = fit_index(sample["vec_id"].to_numpy(), matrix(sample["embedding"]), largest, total, k)

    kept = "vec_id long, embedding array<double>"
    listed = stored(vectors.mapInArrow(_assign(index), f"{kept}, list int"), folder, "lists")
    # Long lists are dealt into parts, so that many equal vectors do not meet in one task.
    parts = listed.groupBy("list").agg(F.ceil(F.count("*") / TILE_ROWS).cast("int").alias("parts"))
    parts = stored(parts, folder, "list_parts")
    tiles = listed.join(F.broadcast(parts), "list")
    tiles = tiles.withColumn("part", F.pmod(F.xxhash64("vec_id"), F.col("parts")).cast("int")).drop("parts")
    shares = asked // QUERY_ROWS + 1
    tiles = tiles.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))))
    each = parts.select(F.col("list").alias("probed"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    key = ["list", "part", "share"]

    def search(planned: DataFrame) -> DataFrame:
        planned = planned.join(F.broadcast(each), F.col("list") == F.col("probed")).drop("probed")
        planned = planned.withColumn("share", F.pmod(F.xxhash64("vec_id"), F.lit(shares)).cast("int"))
        found = tiles.groupBy(*key).cogroup(planned.groupBy(*key))
        return found.applyInArrow(_scan(index, k), "query_id long, vec_id long, score double")

    planned = queries.mapInArrow(_plan(index, k), f"{kept}, lists array<int>, cutoff double")
    found = stored(search(planned.withColumn("list", F.explode("lists")).drop("lists")), folder, "found")
    # A query that the tests left with too few neighbours is compared with all vectors.
    enough = found.groupBy("query_id").count().where(F.col("count") >= k).select(F.col("query_id").alias("vec_id"))
    short = stored(queries.join(enough, "vec_id", "left_anti"), folder, "short")
    lists = [r["list"] for r in parts.select("list").collect()]
    everywhere = short.withColumns({"list": F.explode(F.lit(lists)), "cutoff": F.lit(float("inf"))})
    found = found.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").union(search(everywhere))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every 20th embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 20, new_run(spark, "neighbours"))
