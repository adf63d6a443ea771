"""Removal of passages that an earlier document already holds.

Each text is parsed against the corpus in the manner of a relative Lempel-Ziv
parse: into long factors that an earlier document holds as they are, and the
text between them. The reference is indexed by phrases chosen from the text
itself, so a document meets only those parts of the reference that it shares a
phrase with, not every block of the corpus. A phrase whose whole surroundings
occur earlier lies inside a factor and is settled by one hash. Only where
surroundings differ, at the ends of factors, is every window compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.llm.storage import new_run, read_table, stored
from tripstack.llm.words import U64, hash_runs, hash_words, mix, row_slices

PHRASE_WORDS = 10
LAST_ID = 2**63 - 1
"""Rows without an id come after all others: they may lose passages, but take none from others."""


def phrase_starts(phrases: np.ndarray, span: int) -> np.ndarray:
    """Where the least phrase of any ``span`` neighbouring ones starts.

    The choice depends on those phrases alone, so two texts that share a window
    of words choose the same phrase in it.
    """
    if len(phrases) <= span:
        return np.array([int(phrases.argmin())]) if len(phrases) == span else np.empty(0, dtype=np.int64)
    # Least value of each window: shorter windows are doubled until two of them cover the span.
    least, width = phrases, 1
    while 2 * width <= span:
        least, width = np.minimum(least[:-width], least[width:]), 2 * width
    over = span - width
    least = np.minimum(least[: len(least) - over], least[over:]) if over else least
    # A phrase is chosen if some window that covers it has it as its least value.
    widest = np.full(len(phrases) + span - 1, 0, dtype=U64)
    widest[span - 1 : span - 1 + len(least)] = least
    most, width = widest, 1
    while 2 * width <= span:
        most, width = np.maximum(most[:-width], most[width:]), 2 * width
    over = span - width
    most = np.maximum(most[: len(most) - over], most[over:]) if over else most
    return np.flatnonzero(phrases <= most[: len(phrases)])


def _index(window: int):
    """Yield the chosen phrases of each text with a hash of all words of the windows around each."""
    reach = window - PHRASE_WORDS  # a window that holds the phrase starts up to so many words before it

    def run(batches):
        for batch in batches:
            texts = batch.column("text")
            for a, b in row_slices(texts):
                words = hash_words(texts[a:b])
                rows, places, keys, around = [], [], [], []
                for i, (start, stop) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
                    if stop - start < window:
                        continue
                    own = words.hashes[start:stop]
                    phrases = hash_runs(own, PHRASE_WORDS)
                    at = phrase_starts(phrases, reach + 1)
                    wide = hash_runs(own, window + reach)
                    inner = (at >= reach) & (at - reach < len(wide))
                    context = np.empty(len(at), dtype=U64)
                    context[inner] = wide[at[inner] - reach]
                    for k in np.flatnonzero(~inner):  # near the ends of a text
                        part = own[max(0, at[k] - reach) : at[k] + window]
                        edge = np.array([min(at[k], reach)], dtype=U64)
                        context[k] = mix(hash_runs(part, len(part)) ^ mix(edge + U64(1)))[0]
                    rows.append(np.full(len(at), a + i))
                    places.append(at), keys.append(phrases[at]), around.append(context)
                if rows:
                    picked = pa.array(np.concatenate(rows))
                    yield pa.RecordBatch.from_arrays(
                        [
                            batch.column("id").take(picked),
                            batch.column("version").take(picked),
                            pa.array(np.concatenate(places).astype(np.int32)),
                            pa.array(np.concatenate(keys).view(np.int64)),
                            pa.array(np.concatenate(around).view(np.int64)),
                        ],
                        ["id", "version", "place", "phrase", "around"],
                    )

    return run


def _windows(window: int):
    """Yield the hash of every window that holds one of the given phrases of a text."""
    reach = window - PHRASE_WORDS

    def run(batches):
        for batch in batches:
            texts, all_places = batch.column("text"), batch.column("places")
            for a, b in row_slices(texts):
                words = hash_words(texts[a:b])
                rows, starts, hashes = [], [], []
                for i, (start, stop) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
                    own = hash_runs(words.hashes[start:stop], window)
                    at = all_places[a + i].values.to_numpy()
                    near = np.unique(at[:, None] - np.arange(reach + 1))
                    near = near[(near >= 0) & (near < len(own))]
                    rows.append(np.full(len(near), a + i)), starts.append(near), hashes.append(own[near])
                picked = pa.array(np.concatenate(rows))
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").take(picked),
                        batch.column("version").take(picked),
                        pa.array(np.concatenate(starts).astype(np.int32)),
                        pa.array(np.concatenate(hashes).view(np.int64)),
                    ],
                    ["id", "version", "place", "window"],
                )

    return run


def _cut(window: int):
    """Yield each text's words without those of the given stretches, joined by single spaces."""

    def run(batches):
        for batch in batches:
            texts, firsts, lasts = batch.column("text"), batch.column("firsts"), batch.column("lasts")
            for a, b in row_slices(texts):
                counts, removed, kept = [], [], []
                for i in range(a, b):
                    words = (texts[i].as_py() or "").encode().split()
                    gone = 0
                    if firsts[i].is_valid:
                        depth = np.zeros(len(words) + 1, dtype=np.int64)
                        np.add.at(depth, firsts[i].values.to_numpy(), 1)
                        np.add.at(depth, np.minimum(lasts[i].values.to_numpy() + window, len(words)), -1)
                        keep = np.cumsum(depth[:-1]) == 0
                        gone = len(words) - int(keep.sum())
                        counts.append(len(words))
                        words = [words[k] for k in np.flatnonzero(keep)]
                    else:
                        counts.append(len(words))
                    removed.append(gone)
                    kept.append(b" ".join(words).decode())
                yield pa.RecordBatch.from_arrays(
                    [
                        *(batch.column(c)[a:b] for c in batch.schema.names if c not in ("text", "firsts", "lasts")),
                        pa.array(counts, pa.int64()),
                        pa.array(removed, pa.int64()),
                        pa.array(kept, pa.string()),
                    ],
                    [*(c for c in batch.schema.names if c not in ("text", "firsts", "lasts")), "n_words", "n_removed", "kept_text"],
                )

    return run


def remove_repeated_passages(docs: DataFrame, folder: str, window: int = 50, carry: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: doc_id, the columns ``carry``, n_words, n_removed and kept_text.

    Every word is removed that lies in a run of ``window`` words that also
    occurs in a document with a smaller doc_id. Runs are judged on the texts as
    given. The words left are joined by single spaces; letter case counts.

    Null, empty and blank texts have no words and give an empty text. Rows that
    share an id take nothing from each other, so exact repeats of a row all
    stay or all shrink alike. A null id counts as larger than any other. Other
    columns are ignored, whatever their names, unless listed in ``carry``.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("id"),
        F.hash("text").alias("version"),  # tells apart different texts under one id
        "text",
        *(F.col(c).alias(f"carried_{c}") for c in carry),
    )
    pick = texts.select("id", "version", "text")
    spots = "id long, version int, place int"
    index = stored(pick.mapInArrow(_index(window), f"{spots}, phrase long, around long"), folder, "phrases")

    shared = index.groupBy("phrase").agg(
        F.min("id").alias("first"), F.max("id").alias("last"), F.min("around").alias("a"), F.max("around").alias("b")
    )
    shared = shared.where("first < last").select("phrase", (F.col("a") != F.col("b")).alias("varied"))
    shared = stored(shared, folder, "shared")
    points = stored(index.join(shared, "phrase").drop("phrase"), folder, "shared_phrases")
    earliest = stored(points.groupBy("around").agg(F.min("id").alias("earliest")), folder, "earliest_factors")
    points = stored(points.join(earliest, "around").drop("around"), folder, "factors")

    inside = points.where("earliest < id").select(
        "id",
        "version",
        F.greatest(F.col("place") - (window - PHRASE_WORDS), F.lit(0)).alias("from"),
        F.col("place").alias("to"),
    )
    ends = points.where("earliest = id and varied").groupBy("id", "version").agg(F.collect_set("place").alias("places"))
    windows = pick.join(ends, ["id", "version"]).mapInArrow(_windows(window), f"{spots}, window long")
    windows = stored(windows, folder, "factor_ends")
    earliest = stored(windows.groupBy("window").agg(F.min("id").alias("earliest")), folder, "earliest_windows")
    at_ends = windows.join(earliest, "window").where("earliest < id")
    at_ends = at_ends.select("id", "version", F.col("place").alias("from"), F.col("place").alias("to"))

    spans = inside.union(at_ends).distinct().groupBy("id", "version")
    spans = stored(spans.agg(F.collect_list(F.struct("from", "to")).alias("spans")), folder, "spans")
    spans = spans.select("id", "version", F.col("spans.from").alias("firsts"), F.col("spans.to").alias("lasts"))
    carried = [f for f in texts.schema.fields if f.name == "doc_id" or f.name.startswith("carried_")]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in carried)
    cut = texts.join(spans, ["id", "version"], "left").drop("id", "version")
    cut = cut.mapInArrow(_cut(window), f"{schema}, n_words long, n_removed long, kept_text string")
    return cut.withColumnsRenamed({f"carried_{c}": c for c in carry})


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of every document and a digest of what is left without passages of earlier documents."""
    cut = remove_repeated_passages(read_table(spark, data_dir, "documents"), new_run(spark, "substring_dedup"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
