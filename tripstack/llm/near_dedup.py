"""Near-duplicate documents: word shingles, minimum-hash signatures, banding and exact verification.

Signatures follow the SuperMinHash scheme: every shingle visits the signature's
slots in an order of its own and offers the rank of the visit plus a random
fraction; each slot keeps the least offer. Ranks make the slots of one
signature depend on each other, which lowers the variance of the share of equal
slots, and a document is finished once all its slots hold a lower rank than the
next visit could offer.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.llm.components import connected_components, linked_sets
from tripstack.llm.storage import new_run, read_table, stored
from tripstack.llm.words import U64, Words, hash_runs, hash_words, mix, row_slices

SLOTS = 256
BAND_ROWS = 6
BANDS = SLOTS // BAND_ROWS
"""42 bands of 6 slots: two sets with a similarity of 0.8 share no band once in 350,000 pairs."""

TASK_SHINGLES = 2_000_000
"""Shingles whose sets one task compares at a time; larger groups are split into tiles of this size."""


def shingle_sets(words: Words, size: int) -> list[np.ndarray]:
    """Distinct shingles of ``size`` words per text, sorted; fewer words form one shingle, no words none."""
    runs = hash_runs(words.hashes, size)
    sets = []
    for start, stop in zip(words.bounds[:-1], words.bounds[1:]):
        if stop - start >= size:
            sets.append(np.unique(runs[start : stop - size + 1]))
        else:
            sets.append(hash_runs(words.hashes[start:stop], stop - start) if stop > start else np.empty(0, dtype=U64))
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``SLOTS`` minimum values per set; the share of equal slots estimates the similarity of two sets."""
    slots = np.full(len(sets) * SLOTS, np.iinfo(U64).max, dtype=U64)
    shingles = np.concatenate(sets) if sets else np.empty(0, dtype=U64)
    owner = np.repeat(np.arange(len(sets), dtype=np.int64), [len(s) for s in sets])
    order = mix(shingles ^ U64(0xA5A5A5A5A5A5A5A5))
    start, stride = order & U64(SLOTS - 1), (order >> U64(32)) | U64(1)  # an odd stride visits every slot once
    for rank in range(SLOTS):
        offer = (mix(shingles + U64(rank * 0x9E3779B97F4A7C15 % (1 << 64))) >> U64(8)) | U64(rank << 56)
        slot = ((start + stride * U64(rank)) & U64(SLOTS - 1)).astype(np.int64)
        np.minimum.at(slots, owner * SLOTS + slot, offer)
        worst = slots.reshape(-1, SLOTS).max(axis=1)
        going = (worst >> U64(56) > U64(rank))[owner]
        if not going.any():
            break
        if not going.all():
            shingles, owner, start, stride = shingles[going], owner[going], start[going], stride[going]
    return slots.reshape(-1, SLOTS)


def band_keys(rows: np.ndarray) -> np.ndarray:
    """One key per signature and band; equal keys mean that all slots of the band are equal."""
    keys = np.broadcast_to(np.arange(BANDS, dtype=U64), (len(rows), BANDS)).copy()
    bands = rows[:, : BANDS * BAND_ROWS].reshape(len(rows), BANDS, BAND_ROWS)
    for i in range(BAND_ROWS):
        keys = mix(keys ^ bands[:, :, i]) + U64(i)
    return keys.view(np.int64)


def _describe(shingle_words: int):
    def run(batches):
        for batch in batches:
            texts = batch.column("text")
            for start, stop in row_slices(texts):
                sets = shingle_sets(hash_words(texts[start:stop], lower_case=True), shingle_words)
                keys = band_keys(signatures(sets))
                sums = [int(s.sum(dtype=U64)) for s in sets]
                mixed = [int(mix(s).sum(dtype=U64)) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id")[start:stop],
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array(np.array(sums, dtype=U64).view(np.int64)),
                        pa.array(np.array(mixed, dtype=U64).view(np.int64)),
                        pa.ListArray.from_arrays(np.arange(len(sets) + 1, dtype=np.int32) * BANDS, keys.ravel()),
                    ],
                    ["id", "n_shingles", "set_sum", "set_mix", "bands"],
                )

    return run


def _verify(shingle_words: int, least_percent: int):
    """Link the texts of each candidate group exactly; yields a link from each text to the first of its set."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("group", "ascending"), ("id", "ascending")]).combine_chunks()
        texts = table.column("text").combine_chunks()
        sets = []
        for start, stop in row_slices(texts):
            sets += shingle_sets(hash_words(texts[start:stop], lower_case=True), shingle_words)
        ids, groups = table.column("id").to_numpy(), table.column("group").to_numpy()
        starts = np.concatenate([[0], np.flatnonzero(np.diff(groups)) + 1, [len(groups)]])
        roots = np.concatenate([a + linked_sets(sets[a:b], least_percent) for a, b in zip(starts[:-1], starts[1:])])
        linked = roots != np.arange(len(ids))
        return pa.table({"node": ids[linked], "root": ids[roots[linked]]})

    return run


def near_duplicates(
    docs: DataFrame, folder: str, shingle_words: int = 5, least_percent: int = 80, id_col: str = "doc_id"
) -> DataFrame:
    """One row per distinct document id: the id, n_shingles and component_id.

    Documents are linked if their sets of distinct shingles (``shingle_words``
    neighbouring words, A-Z lower-cased) have at least ``least_percent`` percent
    in common: 100 * intersection >= least_percent * union. component_id is the
    smallest id reachable over links, the document's own included.

    Equal sets are merged first, so any number of exact copies costs one row.
    Sets that agree in a whole band of their signatures form candidate groups,
    and within a group every link is decided on the full sets, in tiles of
    bounded size. A text with fewer words is one shingle; null, empty and blank
    texts have none and are linked with nothing. Rows without an id are left
    out; of repeated ids with different texts the largest set counts. An empty
    table gives an empty result; columns other than the id and text are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), "text").where("id is not null")
    schema = "id long, n_shingles long, set_sum long, set_mix long, bands array<long>"
    described = stored(texts.mapInArrow(_describe(shingle_words), schema), folder, "signatures")

    same = ["n_shingles", "set_sum", "set_mix"]
    full = described.where("n_shingles > 0")
    classes = stored(full.groupBy(*same).agg(F.min("id").alias("node"), F.first("bands").alias("bands")), folder, "classes")

    keyed = classes.select("node", F.explode("bands").alias("band"))
    ends = keyed.groupBy("band").agg(F.min("node").alias("leader"), F.max("node").alias("last")).where("leader < last")
    ends = stored(ends, folder, "bands")
    candidates = keyed.join(ends, "band").where("node > leader").select("node", "leader").distinct()
    groups = connected_components(candidates, folder, "candidates")

    members = groups.join(classes.select("node", "n_shingles"), "node")
    sizes = members.groupBy("root").agg(F.sum("n_shingles").alias("total"))
    sizes = stored(sizes.withColumn("tiles", F.ceil(F.col("total") / TASK_SHINGLES)), folder, "groups")
    bins = int(sizes.agg(F.sum("total")).first()[0] or 0) // TASK_SHINGLES + 1
    tile = F.pmod(F.xxhash64("node"), F.col("tiles"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1))
    placed = members.join(sizes, "root").select("node", "root", "tiles", tile.alias("tile"), other.alias("other"))
    placed = placed.where("tiles = 1 or tile != other").select(
        F.col("node").alias("id"),
        F.col("root").alias("group"),
        F.when(F.col("tiles") == 1, F.pmod(F.xxhash64("root"), F.lit(bins))).otherwise(F.col("root")).alias("bin"),
        F.when(F.col("tiles") == 1, F.lit(-1)).otherwise(F.least("tile", "other")).cast("long").alias("low"),
        F.when(F.col("tiles") == 1, F.lit(-1)).otherwise(F.greatest("tile", "other")).cast("long").alias("high"),
    )
    links = (
        placed.join(texts, "id")
        .groupBy("bin", "low", "high")
        .applyInArrow(_verify(shingle_words, least_percent), "node long, root long")
    )
    joined = connected_components(links, folder, "links")

    named = classes.select(*same, "node").join(joined, "node", "left")
    named = named.select(*same, F.coalesce("root", "node").alias("component"))
    return (
        described.drop("bands")
        .join(named, same, "left")
        .groupBy("id")
        .agg(F.max("n_shingles").alias("n_shingles"), F.min(F.coalesce("component", "id")).alias("component_id"))
        .withColumnRenamed("id", id_col)
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents by shingles of four words; one document of each group is kept."""
    docs = read_table(spark, data_dir, "documents")
    found = near_duplicates(docs, new_run(spark, "near_dedup"), shingle_words=4)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
