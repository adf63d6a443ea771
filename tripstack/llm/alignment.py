"""Aligning the tokens of two tokenizers over a corpus, and counting which ids belong together.

Both tokenizations of a text cover the same bytes. Two tokens are linked where
their byte ranges overlap, and byte offsets where tokens of both sides end cut a
text into groups. How strongly two ids belong together is the number of
documents that hold them linked, which takes a count over the whole corpus:

1. Each task encodes a few megabytes of text at a time and spills the linked id
   pairs of these documents, its run, as zstd blocks, partitioned by the low
   digits of the first side's id and sorted by id within.
2. Each partition merges its runs with a heap. Pairs come out by first-side id,
   so an id's highest count is known as soon as its pairs have passed, and every
   run gets its own pairs' counts back at once.
3. Each run adds the counts up by document.

A pair occurs once in a run however many documents hold it, and counts return to
runs, not to documents. So frequent tokens and copied texts gather nowhere.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import cache
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.llm.bpe import default_tokenizer
from tripstack.llm.byte_level import byte_level
from tripstack.llm.storage import new_run, read_table, stored
from tripstack.llm.words import row_slices

RUN_BYTES = 4 << 20
"""Text of one run; longer runs repeat fewer pairs and take more memory."""

DOC_BITS = 24

SUMMARY = ["n_a", "n_b", "n_groups", "n_links"]
SPILLED = (
    "run long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
    "part int, pairs binary, holders binary"
)


def _squeeze(*columns: np.ndarray) -> bytes:
    """Equally long columns of 32-bit integers as one zstd block, equal bytes of the integers side by side."""
    planes = np.stack(columns).astype("<u4").view(np.uint8).reshape(-1, 4).T
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(planes))


def _expand(block: bytes, columns: int) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(block), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").reshape(columns, -1)


@cache
def _pieces(path: str):
    """The sentencepiece model of a file and the bytes of every id."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    plain = [
        bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
        for i, piece in enumerate(pieces)
    ]
    return model, plain


class Sides:
    """Encodes texts on both sides; made once per Python worker, as are its tables of written ids."""

    def __init__(self, a_path: str, b_path: str) -> None:
        self.encoding, self.a_bytes = byte_level(a_path)
        self.model, self.b_bytes = _pieces(b_path)
        self.a_sizes = np.array([len(x) for x in self.a_bytes])
        self.b_sizes = np.array([len(x) for x in self.b_bytes])
        most = max(len(self.a_sizes), len(self.b_sizes))
        self.written = {mark: np.array([f"{i}{mark}" for i in range(most)], dtype=object) for mark in ",|;"}

    def encode(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both sides; none where a side's tokens do not spell a space and the text."""
        if text:
            spelled = f" {text}"
            a, b = self.encoding.encode_ordinary(spelled), self.model.encode(text)
            if self.encoding.decode_bytes(a) == spelled.encode() == b"".join([self.b_bytes[i] for i in b]):
                return np.array(a, dtype=np.int32), np.array(b, dtype=np.int32)
        return np.empty(0, np.int32), np.empty(0, np.int32)


@cache
def sides(a_path: str, b_path: str) -> Sides:
    return Sides(a_path, b_path)


def _run_rows(both: Sides, texts: list[str | None], parts: int) -> tuple[list[tuple], list[tuple]]:
    """One run: per text its counts and written groups, and per partition its pairs and the documents that hold them."""
    encoded = [both.encode(text) for text in texts]
    n_a = np.array([len(a) for a, _ in encoded])
    n_b = np.array([len(b) for _, b in encoded])
    a, b = np.concatenate([a for a, _ in encoded]), np.concatenate([b for _, b in encoded])
    ends_a, ends_b = np.cumsum(both.a_sizes[a]), np.cumsum(both.b_sizes[b])
    size = int(ends_a[-1]) + 1 if len(a) else 1
    at_a, at_b = np.zeros(size, bool), np.zeros(size, bool)
    at_a[ends_a], at_b[ends_b] = True, True
    closes_a, closes_b = at_b[ends_a], at_a[ends_b]  # tokens that end a group

    # Every stretch between two neighbouring ends, of either side, is the overlap of one linked pair.
    cuts = np.flatnonzero(at_a | at_b)
    link_a = np.cumsum(at_a[cuts]) - at_a[cuts]
    link_b = np.cumsum(at_b[cuts]) - at_b[cuts]
    doc_of_a = np.repeat(np.arange(len(texts)), n_a)
    doc_of_link = doc_of_a[link_a]
    n_groups = np.bincount(doc_of_a[closes_a], minlength=len(texts))
    n_links = np.bincount(doc_of_link, minlength=len(texts))

    # Write each group's first side, then its second: a token moves behind the other side's earlier groups.
    last_a, last_b = np.flatnonzero(closes_a) + 1, np.concatenate([[0], np.flatnonzero(closes_b) + 1])
    written = np.empty(len(a) + len(b), dtype=object)
    group_a, group_b = np.cumsum(closes_a) - closes_a, np.cumsum(closes_b) - closes_b
    comma = both.written[","]
    written[np.arange(len(a)) + last_b[group_a]] = np.where(closes_a, both.written["|"][a], comma[a])
    written[np.arange(len(b)) + last_a[group_b]] = np.where(closes_b, both.written[";"][b], comma[b])
    stops = np.cumsum(n_a + n_b)
    groups = ["".join(written[stop - n : stop])[:-1] for stop, n in zip(stops.tolist(), (n_a + n_b).tolist())]
    docs = list(zip(n_a.tolist(), n_b.tolist(), n_groups.tolist(), n_links.tolist(), groups))

    ids, others = a[link_a].astype(np.int64), b[link_b]
    spread, wide = len(both.a_sizes) // parts + 1, len(both.b_sizes)
    order = (ids % parts * spread + ids // parts) * wide + others
    held, times = np.unique(order << DOC_BITS | doc_of_link, return_counts=True)
    pair, doc = held >> DOC_BITS, held & ((1 << DOC_BITS) - 1)
    first = np.flatnonzero(np.diff(pair, prepend=-1))
    holders = np.diff(first, append=len(pair))
    pair = pair[first]
    part = pair // wide // spread
    pair_a, pair_b = pair // wide % spread * parts + part, pair % wide
    spilled = []
    for p in np.unique(part).tolist():
        lo, hi = np.searchsorted(part, [p, p + 1])
        records = slice(first[lo], first[lo] + holders[lo:hi].sum())
        spilled.append(
            (p, _squeeze(pair_a[lo:hi], pair_b[lo:hi], holders[lo:hi]), _squeeze(doc[records], times[records]))
        )
    return docs, spilled


def _spill(a_path: str, b_path: str, parts: int):
    schema = pa.schema(
        [("run", pa.int64()), ("doc_id", pa.int64()), *((c, pa.int64()) for c in SUMMARY), ("groups", pa.string()),
         ("part", pa.int32()), ("pairs", pa.binary()), ("holders", pa.binary())]
    )

    def run(batches) -> Iterator[pa.RecordBatch]:
        both, runs = sides(a_path, b_path), count(TaskContext.get().partitionId() << 32)
        for batch in batches:
            for start, stop in row_slices(batch.column("text"), RUN_BYTES):
                part, number = batch.slice(start, stop - start), next(runs)
                docs, spilled = _run_rows(both, part.column("text").to_pylist(), parts)
                ids = part.column("doc_id").to_pylist()
                rows = [(number, i, *doc, None, None, None) for i, doc in zip(ids, docs)]
                rows += [(number, *[None] * 6, *block) for block in spilled]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)

    return run


def _merge(key, table):
    """Merge the runs of one partition and return to each the counts of its pairs.

    A count comes as twice the number of documents, plus one where no pair of
    the same first-side id is in more documents.
    """
    runs = [_expand(block, 3) for block in table["pairs"].to_pylist()]
    edges = [[*np.flatnonzero(np.diff(a, prepend=-1)).tolist(), len(a)] for a, _, _ in (r.astype(np.int64) for r in runs)]
    counts = [np.empty(r.shape[1], np.int64) for r in runs]
    heap = [(int(r[0, 0]), i, 0) for i, r in enumerate(runs)]
    heapq.heapify(heap)
    while heap:
        smallest, met = heap[0][0], []
        while heap and heap[0][0] == smallest:
            _, i, k = heap[0]
            lo, hi = edges[i][k], edges[i][k + 1]
            met.append((i, lo, hi))
            if hi < runs[i].shape[1]:
                heapq.heapreplace(heap, (int(runs[i][0, hi]), i, k + 1))
            else:
                heapq.heappop(heap)
        others, place = np.unique(np.concatenate([runs[i][1, lo:hi] for i, lo, hi in met]), return_inverse=True)
        held = np.bincount(place, np.concatenate([runs[i][2, lo:hi] for i, lo, hi in met])).astype(np.int64)
        back, at = (2 * held + (held == held.max()))[place], 0
        for i, lo, hi in met:
            counts[i][lo:hi] = back[at : at + hi - lo]
            at += hi - lo
    blocks = pa.array([_squeeze(c & 0xFFFFFFFF, c >> 32) for c in counts], pa.binary())
    return pa.table([table["run"], table["part"], blocks], ["run", "part", "counts"])


def _add_up(key, left, right):
    """The documents of one run with the sums of their links' counts."""
    docs = left.filter(pc.is_null(left["part"]))
    blocks = left.filter(pc.is_valid(left["part"])).sort_by("part")
    best, total = np.zeros(len(docs), np.int64), np.zeros(len(docs), np.int64)
    counts = dict(zip(right["part"].to_pylist(), right["counts"].to_pylist()))
    for part, pairs, holders in zip(*(blocks[c].to_pylist() for c in ("part", "pairs", "holders"))):
        low, high = _expand(counts[part], 2).astype(np.int64)
        count = np.repeat(high << 32 | low, _expand(pairs, 3)[2])
        doc, times = _expand(holders, 2).astype(np.int64)
        np.add.at(best, doc, times * (count & 1))
        np.add.at(total, doc, times * (count >> 1))
    docs = docs.select(["doc_id", *SUMMARY, "groups"])
    return docs.append_column("n_best", pa.array(best)).append_column("count_sum", pa.array(total))


def align_tokenizers(
    docs: DataFrame, folder: str, a_path: str, b_path: str, groups: Column | None = None
) -> DataFrame:
    """Align the tokens of whole texts (doc_id, text) by a byte-level tokenizer (A) and a sentencepiece model (B).

    A encodes a space and the text, B the text, before which it puts a space
    itself; strings of special tokens are plain text. Returns per row of
    ``docs``: doc_id, n_a and n_b (tokens), n_groups, n_links (linked pairs of
    tokens), groups (ids in order, as ``a1,a2|b1;a3|b2``), n_best (links whose
    pair no pair of the same A id exceeds in documents) and count_sum (over the
    links, the documents that hold their pair). ``groups`` may be an expression
    of the column groups that is kept in its place, such as a digest.

    Null and empty texts, and texts that a side's tokens do not spell, have no
    tokens. Repeated rows count as documents of their own, other columns are
    left out, an empty table gives no rows. Runs are stored below ``folder``.
    """
    spark = docs.sparkSession
    # More partitions than tasks, so that one with many frequent ids is not the whole share of a task.
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    spilled = docs.mapInArrow(_spill(a_path, b_path, parts), SPILLED)
    if groups is not None:
        spilled = spilled.withColumn("groups", groups)
    spilled = stored(spilled, folder, "runs")
    pairs = spilled.where("part is not null").select("run", "part", "pairs")
    counts = pairs.groupBy("part").applyInArrow(_merge, "run long, part int, counts binary")
    columns = ["doc_id long", *(f"{c} long" for c in SUMMARY), "groups string", "n_best long", "count_sum long"]
    return spilled.groupBy("run").cogroup(counts.groupBy("run")).applyInArrow(_add_up, ", ".join(columns))


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alignment of every document's tokens by two public tokenizers, its groups as a digest."""
    text = F.col("groups")
    return align_tokenizers(
        read_table(spark, data_dir, "documents"),
        new_run(spark, "alignment"),
        default_tokenizer("byte_bpe_50k.json"),
        default_tokenizer("piece_bpe_32k.model"),
        groups=F.when(text == "", text).otherwise(F.sha2(text, 256)),
    ).withColumnRenamed("groups", "groups_sha256")
