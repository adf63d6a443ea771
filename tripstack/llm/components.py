"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstack.llm.storage import stored


class UnionFind:
    """Disjoint sets of integers; each set is named by its smallest member."""

    def __init__(self) -> None:
        self.parent: dict[int, int] = {}

    def find(self, x: int) -> int:
        parent = self.parent
        root = x
        while (up := parent.setdefault(root, root)) != root:
            root = up
        while parent[x] != root:
            parent[x], x = root, parent[x]
        return root

    def union(self, a: int, b: int) -> None:
        a, b = self.find(a), self.find(b)
        if a != b:
            self.parent[max(a, b)] = min(a, b)


def _forest(batches):
    """Replace each batch of links by one link from every node to the smallest node of its local set."""
    for batch in batches:
        sets = UnionFind()
        for a, b in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            sets.union(a, b)
        nodes = [x for x in sets.parent if sets.find(x) != x]
        yield pa.RecordBatch.from_arrays(
            [pa.array(nodes, pa.int64()), pa.array([sets.find(x) for x in nodes], pa.int64())], ["node", "root"]
        )


def connected_components(links: DataFrame, folder: str, name: str) -> DataFrame:
    """Columns node, root for every node that occurs in a link; root is the smallest node reachable.

    ``links`` has two long columns. Union-find shrinks each batch of links to a
    forest; then every node repeatedly passes its smallest neighbour on to its
    other neighbours (alternating over larger and smaller ones), which halves
    the depth of the trees each time. Every step aggregates and joins, and what is
    joined is written under ``folder`` first, so the links of a node that has very
    many can be split among tasks.
    """
    a, b = links.columns
    links = links.select(F.col(a).cast("long"), F.col(b).cast("long")).where(F.col(a) != F.col(b))
    edges = stored(links.mapInArrow(_forest, "node long, root long").distinct(), folder, f"{name}-0")
    state, round_no = None, 0
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first()
        if now == state or not now[0]:
            break
        state, round_no = now, round_no + 1
        both = edges.union(edges.select("root", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
        least = stored(least, folder, f"{name}-{round_no}-least")
        larger = both.where("other > node").join(least, "node").select(F.col("other").alias("node"), "root").distinct()
        larger = stored(larger, folder, f"{name}-{round_no}-larger")
        least = stored(larger.groupBy("node").agg(F.min("root").alias("least")), folder, f"{name}-{round_no}-roots")
        smaller = larger.join(least, "node")
        edges = smaller.select(F.explode(F.array("node", "root")).alias("node"), F.col("least").alias("root"))
        edges = stored(edges.where("node != root").distinct(), folder, f"{name}-{round_no}")
    roots = edges.select("root").distinct().select(F.col("root").alias("node"), "root")
    return edges.union(roots)


def linked_sets(sets: list[np.ndarray], least_percent: int) -> np.ndarray:
    """For each set of hashes the number of the first set that it is linked to, directly or through others.

    Two sets are linked if ``100 * |intersection| >= least_percent * |union|``.
    Exact: each reached set is compared with all sets not reached yet, which
    shrink quickly where most sets are alike.
    """
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    _, dense = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    flags = np.zeros(int(dense.max()) + 1, dtype=bool)
    first = np.full(len(sets), -1, dtype=np.int64)
    rest, rest_dense, rest_owner = np.arange(len(sets)), dense, owner
    for i in range(len(sets)):
        if first[i] >= 0:
            continue
        first[i], reached = i, [i]
        while reached:
            x = reached.pop()
            open_ = rest[first[rest] < 0]
            if not len(open_):
                break
            if len(open_) < 0.7 * len(rest):
                keep = first[rest_owner] < 0
                rest, rest_dense, rest_owner = open_, rest_dense[keep], rest_owner[keep]
            own = dense[bounds[x] : bounds[x + 1]]
            flags[own] = True
            shared = np.bincount(rest_owner[flags[rest_dense]], minlength=len(sets))[open_]
            flags[own] = False
            union = sizes[x] + sizes[open_] - shared
            new = open_[100 * shared >= least_percent * union]
            first[new] = i
            reached.extend(new.tolist())
    return first
