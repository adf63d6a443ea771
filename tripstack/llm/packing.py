"""Packing documents into training sequences of one length with little padding.

Every document is encoded, ended by an id and cut into pieces that fit a
sequence; all but its last piece fill one. Pieces are dealt at random into
groups, and each group is packed by itself: the longest piece first, each into
the first sequence with room for it. A tournament tree over the sequences' free
room finds that sequence in a logarithmic number of steps.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.llm.bpe import default_tokenizer
from tripstack.llm.byte_level import byte_level
from tripstack.llm.storage import new_run, read_table, stored
from tripstack.llm.words import row_slices

GROUP_PIECES = 100_000
"""Pieces that are packed together, on average; a larger group pads less and takes more memory."""

PIECES = "doc_id long, start long, length long, doc_tokens long, ids_crc32 long, ids binary"


def _cut(tokenizer: str, end_id: int, size: int):
    def run(batches) -> Iterator[pa.RecordBatch]:
        encoding, labels = byte_level(tokenizer)
        special = encoding.special_tokens_set
        width = "<u2" if max(len(labels), end_id + 1) <= 1 << 16 else "<u4"
        for batch in batches:
            for first, last in row_slices(batch.column("text")):
                part = batch.slice(first, last - first)
                rows = []
                for doc, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
                    text = text or ""
                    if any(s in text for s in special):
                        ids = encoding.encode(text, allowed_special="all")
                    else:
                        ids = encoding.encode_ordinary(text)
                    ids.append(end_id)
                    ids = np.array(ids, dtype="<u4")
                    for at in range(0, len(ids), size):
                        piece = ids[at : at + size]
                        rows.append((doc, at, len(piece), len(ids), zlib.crc32(piece), piece.astype(width).tobytes()))
                types = [pa.int64()] * 5 + [pa.binary()]
                names = ["doc_id", "start", "length", "doc_tokens", "ids_crc32", "ids"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return run


def first_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For each piece, the sequence of ``size`` ids that takes it and its offset there.

    Pieces are placed from the longest to the shortest, ties in their given
    order. Node k of the tree holds the most free room below it; the leaves are
    the sequences, in order.
    """
    leaves = 1 << max(0, len(lengths) - 1).bit_length()
    room = [size] * (2 * leaves)
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    for i in np.argsort(-lengths, kind="stable").tolist():
        length, k = int(lengths[i]), 1
        while k < leaves:
            k *= 2
            if room[k] < length:
                k += 1
        bins[i], offsets[i] = k - leaves, size - room[k]
        room[k] -= length
        while k := k // 2:
            most = max(room[2 * k], room[2 * k + 1])
            if most == room[k]:
                break
            room[k] = most
    return bins, offsets


def _pack(size: int):
    def run(key, table):
        table = table.sort_by("piece")
        lengths = table["length"].to_numpy()
        bins, offsets = first_fit_decreasing(lengths, size)
        used = np.bincount(bins, lengths).astype(np.int64)[bins]
        places = [(key[0].as_py() << 32) + bins, offsets, np.where(used & (used - 1), size, used)]
        return pa.table([table["piece"], *map(pa.array, places)], ["piece", "sequence_id", "offset", "padded_length"])

    return run


def pack_documents(docs: DataFrame, folder: str, tokenizer: str, end_id: int, size: int = 1024) -> DataFrame:
    """Pack the whole texts of ``docs`` (doc_id, text) into sequences of at most ``size`` token ids.

    Returns one row per piece: doc_id, start (the document's ids before it),
    length, doc_tokens (the document's ids, with ``end_id``), ids_crc32 (of the
    piece's ids as 32-bit integers), ids (its ids as little-endian integers of 16
    bits, or 32 for a vocabulary above 65,536), sequence_id, offset (its place in
    the sequence) and padded_length (ids that the sequence has for training).
    Pieces of a sequence follow each other without a gap. A sequence is padded
    to ``size``, unless its length is a power of two.

    The encoded pieces are stored below ``folder`` first, so ids are read again
    only where they are selected. A null or empty text is its end id alone, a
    repeated row a document of its own, other columns of ``docs`` are left out
    and an empty table gives no rows.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    cut = docs.mapInArrow(_cut(tokenizer, end_id, size), PIECES).withColumn("piece", F.monotonically_increasing_id())
    pieces = stored(cut, folder, "pieces")
    groups = pieces.count() // GROUP_PIECES + 1
    dealt = pieces.select("piece", "length", F.pmod(F.xxhash64("piece"), F.lit(groups)).alias("pack"))
    places = dealt.groupBy("pack").applyInArrow(
        _pack(size), "piece long, sequence_id long, offset long, padded_length long"
    )
    return pieces.join(places, "piece").drop("piece")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences of 1024 ids; each document ends with id 0."""
    docs, tokenizer = read_table(spark, data_dir, "documents"), default_tokenizer("byte_bpe_50k.json")
    return pack_documents(docs, new_run(spark, "packing"), tokenizer, end_id=0).drop("ids")
