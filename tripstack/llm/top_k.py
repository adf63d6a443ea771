"""Exact top-k search by integer inner product with a three-phase uniform threshold.

Each vector's components are split into column blocks, and a block gives every
candidate a local score for a query; the score is their sum. Phase one looks at
the longest vectors only: it gathers the best entries of each local list and
resolves them, which gives a score that the k-th best candidate reaches at least,
the cutoff. Phase two goes through all vectors but those too short to reach it. A
candidate whose local scores all lie below the cutoff divided by the number of
blocks cannot reach it either, so only entries at or above that uniform threshold
are collected. Phase three resolves what was collected and keeps the best k.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripstack.llm.storage import new_run, read_table, stored
from tripstack.llm.vector_tiles import common_length, matrix, tiled, usable

TILE_ROWS = 16_384
QUERY_ROWS = 4_096
BLOCKS = 4
STRIP = 128  # queries scored at a time within a task


def _local_scores(queries: np.ndarray, columns: np.ndarray, blocks: int) -> list[np.ndarray]:
    """Scores of all candidates for each column block; exact, as integers below 2**53 stay exact in doubles."""
    parts = np.array_split(np.arange(queries.shape[1]), min(blocks, queries.shape[1]))
    return [queries[:, p] @ columns[:, p].T for p in parts]


def _exact_type(queries: np.ndarray, candidates: np.ndarray) -> type:
    """Doubles where they hold every sum exactly, else 64-bit integers."""
    most = float(np.abs(queries).max(initial=0)) * float(np.abs(candidates).max(initial=0)) * max(1, queries.shape[1])
    return np.float64 if most < 2**53 else np.int64


def _strips(key, candidates: pa.Table, queries: pa.Table):
    """Yield (query ids, query rows, candidate ids, candidate matrix, candidate lengths), longest first, for pieces of one tile."""
    rows, asked = matrix(candidates.column("embedding")), matrix(queries.column("embedding"))
    if not len(rows) or not len(asked):
        return
    kind = _exact_type(asked, rows)
    rows, asked = rows.astype(kind), asked.astype(kind)
    ids, query_ids = candidates.column("vec_id").to_numpy(), queries.column("vec_id").to_numpy()
    lengths = _lengths(rows)
    order = np.lexsort((ids, -lengths))
    ids, rows, lengths = ids[order], rows[order], lengths[order]
    for start in range(0, len(asked), STRIP):
        yield query_ids[start : start + STRIP], asked[start : start + STRIP], ids, rows, lengths


def _lengths(rows: np.ndarray) -> np.ndarray:
    return np.sqrt((rows.astype(np.float64) ** 2).sum(axis=1))


def within_reach(asked: np.ndarray, cutoffs: np.ndarray, lengths: np.ndarray) -> int:
    """How many of the candidates, longest first, may reach the cutoff of some query.

    A score is at most the product of both lengths; the small margin covers rounding.
    """
    reach = _lengths(asked)[:, None] * lengths[None, :] * (1 + 1e-9)
    return int((reach >= cutoffs[:, None]).any(axis=0).sum())


def _gather(k: int, blocks: int):
    """Phase one: resolve the k best entries of every local list; yields each query's k best scores in the tile."""

    def run(key, candidates: pa.Table, queries: pa.Table) -> pa.Table:
        out_q, out_s = [], []
        for query_ids, asked, ids, rows, _ in _strips(key, candidates, queries):
            local = _local_scores(asked, rows, blocks)
            own = query_ids[:, None] == ids[None, :]
            for i in range(len(query_ids)):
                listed = [np.argpartition(-l[i], min(k, len(ids) - 1))[: k + 1] for l in local]
                found = np.unique(np.concatenate(listed))
                found = found[~own[i, found]]
                best = np.sort(sum(l[i, found] for l in local))[::-1][:k]
                out_q.append(np.full(len(best), query_ids[i])), out_s.append(best.astype(np.int64))
        if not out_q:
            return pa.table({"query_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        return pa.table({"query_id": np.concatenate(out_q), "score": np.concatenate(out_s)})

    return run


def _collect(k: int, blocks: int):
    """Phases two and three: entries at or above the uniform threshold, resolved; the tile's k best per query."""

    def run(key, candidates: pa.Table, queries: pa.Table) -> pa.Table:
        cutoffs = dict(zip(queries.column("vec_id").to_pylist(), queries.column("cutoff").to_pylist()))
        out = [(np.empty(0, np.int64),) * 3]
        for query_ids, asked, ids, rows, lengths in _strips(key, candidates, queries):
            least = np.array([-np.inf if (c := cutoffs[q]) is None else c for q in query_ids.tolist()])
            near = within_reach(asked, least, lengths)
            ids, rows = ids[:near], rows[:near]
            local = _local_scores(asked, rows, blocks)
            for i, query in enumerate(query_ids.tolist()):
                cutoff = cutoffs[query]
                if cutoff is None:  # fewer than k candidates in all
                    found = np.arange(len(ids))
                else:
                    found = np.flatnonzero(np.logical_or.reduce([l[i] * len(local) >= cutoff for l in local]))
                score = sum(l[i, found] for l in local).astype(np.int64)
                keep = (ids[found] != query) & (score >= (cutoff if cutoff is not None else np.iinfo(np.int64).min))
                found, score = found[keep], score[keep]
                best = np.lexsort((ids[found], -score))[:k]
                out.append((np.full(len(best), query), ids[found[best]], score[best]))
        return pa.table(dict(zip(("query_id", "vec_id", "score"), map(np.concatenate, zip(*out)))))

    return run


def top_k(vectors: DataFrame, queries: DataFrame, k: int, folder: str, blocks: int = BLOCKS) -> DataFrame:
    """The ``k`` best vectors for each query: query_id, rank (from 1), vec_id and score.

    Both tables have vec_id and embedding, arrays of whole numbers of one length.
    The score is the integer inner product; ties go to the smaller vec_id. A
    query is not compared with the vector of its own id. With fewer than ``k``
    candidates all are returned; without any, the query has no rows. Rows with a
    null id, a null or empty vector or null components take no part, nor do
    vectors of another length than most. Ids are taken to be unique; repeated rows
    are found repeatedly, other columns are left out, an empty table gives no rows.
    """
    vectors, queries = stored(usable(vectors), folder, "vectors"), stored(usable(queries), folder, "queries")
    size = common_length(vectors)
    vectors, queries = (df.where(F.size("embedding") == size) for df in (vectors, queries))
    counts = vectors.count(), queries.count()
    squared = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x * x)
    longest = stored(vectors.orderBy(squared.desc(), "vec_id").limit(TILE_ROWS), folder, "longest")
    c_side, q_side = tiled(longest, queries, min(TILE_ROWS, counts[0]), counts[1], TILE_ROWS, QUERY_ROWS)
    gathered = c_side.groupBy("c", "q").cogroup(q_side.groupBy("c", "q"))
    lists = gathered.applyInArrow(_gather(k, blocks), "query_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score")))
    cutoffs = lists.withColumn("place", place).where(F.col("place") == k).select("query_id", F.col("score").alias("cutoff"))
    asked = queries.join(stored(cutoffs, folder, "cutoffs").withColumnRenamed("query_id", "vec_id"), "vec_id", "left")
    c_side, q_side = tiled(vectors, asked, *counts, TILE_ROWS, QUERY_ROWS)
    found = c_side.groupBy("c", "q").cogroup(q_side.groupBy("c", "q"))
    found = found.applyInArrow(_collect(k, blocks), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_quantised_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches, by whole-number inner product, of every 50th embedding among all embeddings."""
    vectors = usable(read_table(spark, data_dir, "embeddings"))
    scaled = F.transform("embedding", lambda x: F.floor(x * 256).cast("double"))
    vectors = vectors.select("vec_id", scaled.alias("embedding"))
    return top_k(vectors, vectors.where("vec_id % 50 = 0"), 5, new_run(spark, "top_k"))
