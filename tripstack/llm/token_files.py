"""Token ids in compact binary files: fixed-width bit packing with random access.

File layout (little-endian): the magic ``TOKPACK1``; bits per id (uint32); ids
per block (uint32); the blocks, each holding its ids at that width, first id in
the lowest bits, padded to whole bytes; then the end offset of every block
(uint64 each), the number of ids (uint64) and the number of blocks (uint64).
A reader seeks to one block, or unpacks all of them, with array operations.
"""

from __future__ import annotations

import posixpath
import struct
import uuid
import zlib
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.llm.bpe import Encoder, default_tokenizer
from tripstack.llm.storage import new_run, read_table, stored
from tripstack.llm.words import row_slices
from tripstack.sinks.files import open_filesystem, qualified_uri

MAGIC = b"TOKPACK1"
BLOCK_IDS = 1 << 16


def bits_for(vocabulary: int) -> int:
    """Least number of bits that tells ``vocabulary`` different ids apart."""
    return max(1, (vocabulary - 1).bit_length())


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """``ids`` at ``bits`` bits each, first id in the lowest bits, padded to whole bytes."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    each = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(each[:, :bits].ravel(), bitorder="little").tobytes()


def unpack_ids(data: bytes, bits: int, count: int) -> np.ndarray:
    """The first ``count`` ids of a packed block, as uint32."""
    if bits in (8, 16, 32):
        return np.frombuffer(data, dtype=f"<u{bits // 8}", count=count).astype(np.uint32)
    each = np.zeros((count, 32), dtype=np.uint8)
    each[:, :bits] = np.unpackbits(np.frombuffer(data, np.uint8), bitorder="little")[: count * bits].reshape(-1, bits)
    return np.packbits(each, axis=1, bitorder="little").view("<u4").ravel()


class TokenWriter:
    """Appends ids to an open binary file; memory holds one unfinished block."""

    def __init__(self, out, vocabulary: int, block_ids: int = BLOCK_IDS) -> None:
        self.out, self.bits, self.block_ids = out, bits_for(vocabulary), block_ids
        self.count, self.ends, self.rest = 0, [], np.empty(0, dtype=np.uint32)
        self.at = out.write(MAGIC + struct.pack("<II", self.bits, block_ids))

    def append(self, ids: np.ndarray) -> None:
        if len(ids) and int(ids.max()) >> self.bits:
            raise ValueError("an id is outside the vocabulary")
        self.count += len(ids)
        ids = np.concatenate([self.rest, ids.astype(np.uint32)])
        whole = len(ids) - len(ids) % self.block_ids
        for start in range(0, whole, self.block_ids):
            self._block(ids[start : start + self.block_ids])
        self.rest = ids[whole:]

    def _block(self, ids: np.ndarray) -> None:
        self.at += self.out.write(pack_ids(ids, self.bits))
        self.ends.append(self.at)

    def finish(self) -> None:
        if len(self.rest):
            self._block(self.rest)
        self.out.write(np.array([*self.ends, self.count, len(self.ends)], dtype="<u8").tobytes())


class TokenFile:
    """Random access to the ids of one file, reading only the blocks that are asked for."""

    def __init__(self, source) -> None:
        self.source = source
        size = source.seek(0, 2)
        source.seek(0)
        head = source.read(16)
        if head[:8] != MAGIC:
            raise ValueError("not a token file")
        self.bits, self.block_ids = struct.unpack("<II", head[8:])
        source.seek(size - 16)
        self.count, blocks = struct.unpack("<QQ", source.read(16))
        source.seek(size - 16 - 8 * blocks)
        self.ends = [16, *np.frombuffer(source.read(8 * blocks), dtype="<u8").tolist()]

    def read(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop - 1``."""
        stop = min(stop, self.count)
        if start >= stop:
            return np.empty(0, dtype=np.uint32)
        first, last = start // self.block_ids, (stop - 1) // self.block_ids
        parts = []
        for k in range(first, last + 1):
            self.source.seek(self.ends[k])
            held = min(self.block_ids, self.count - k * self.block_ids)
            parts.append(unpack_ids(self.source.read(self.ends[k + 1] - self.ends[k]), self.bits, held))
        return np.concatenate(parts)[start - first * self.block_ids : stop - first * self.block_ids]


class LibraryEncoder(Encoder):
    """Encodes words with the model of the tokenizers library; frequent words and chunks are remembered."""

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        super().__init__(path)
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def spell(self, word: str) -> list[int]:
        letters = "".join([self.letters[b] for b in word.encode()])
        return [token.id for token in self.tokenizer.model.tokenize(letters)]


_encoders: dict[str, LibraryEncoder] = {}


def _write(tokenizer: str, root: str, end_id: int):
    """Encode and write one file per partition, whose rows come in order; yields each row's place in the file."""

    def run(batches) -> Iterator[pa.RecordBatch]:
        fs, base = open_filesystem(root)
        if tokenizer not in _encoders:
            _encoders[tokenizer] = LibraryEncoder(tokenizer)
        encode = _encoders[tokenizer]
        vocabulary = max(encode.tokenizer.get_vocab_size(with_added_tokens=True), end_id + 1)
        batches = iter(batches)
        first = next((b for b in batches if b.num_rows), None)
        if first is None:
            return
        # A repeated attempt of this task writes a file of its own; rows name the file that they are in.
        name = f"{uuid.uuid4().hex}.tokens"
        fs.create_dir(base, recursive=True)
        end = np.array([end_id], dtype="<u4").tobytes()
        with fs.open_output_stream(posixpath.join(base, name)) as out:
            writer = TokenWriter(out, vocabulary)
            for batch in (b for part in ([first], batches) for b in part):
                for start, stop in row_slices(batch.column("text")):
                    found = [encode.encode(t or "") for t in batch.column("text")[start:stop].to_pylist()]
                    sizes = np.array([len(x) // 4 + 1 for x in found])
                    places = writer.count + np.cumsum(sizes) - sizes
                    writer.append(np.frombuffer(b"".join(x + end for x in found), dtype="<u4"))
                    rows = stop - start
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id")[start:stop], pa.array([name] * rows), pa.array(places), pa.array(sizes)],
                        ["doc_id", "file", "place", "n_tokens"],
                    )
            writer.finish()

    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int) -> DataFrame:
    """Encode every whole text, write the ids under ``folder``/tokens and return where each document lies.

    Documents are stored in ascending doc_id order (null first), each followed
    by ``end_id``; every file covers a range of ids. Returns one row per
    document: doc_id, file, place (its first id within the file), n_tokens
    (with the end id) and start (ids of all documents before it). A null or
    empty text has only its end id; repeated rows are stored repeatedly. An
    empty table writes no file.
    """
    spark = docs.sparkSession
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    ordered = ordered.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    root = qualified_uri(spark, f"{folder}/tokens")
    schema = "doc_id long, file string, place long, n_tokens long"
    index = stored(ordered.mapInArrow(_write(tokenizer, root, end_id), schema), folder, "index")
    # One row per file: few enough to be summed in order by the driver.
    files = index.groupBy("file").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.sum("n_tokens"))
    rows = sorted(files.collect(), key=lambda r: [(x is not None, x or 0) for x in (r["first"], r["last"])])
    before = [0, *accumulate(r[3] for r in rows)]
    starts = spark.createDataFrame([(r["file"], b) for r, b in zip(rows, before)], "file string, before long")
    return index.join(F.broadcast(starts), "file").select(
        "doc_id", "file", "place", "n_tokens", (F.col("before") + F.col("place")).alias("start")
    )


def _digest(root: str):
    def run(batches):
        fs, base = open_filesystem(root)
        name, source, opened = None, None, None
        for batch in batches:
            sums = []
            for file, place, size in zip(*(batch.column(c).to_pylist() for c in ("file", "place", "n_tokens"))):
                if file != name:
                    if source is not None:
                        source.close()
                    source = fs.open_input_file(posixpath.join(base, file))
                    name, opened, held = file, TokenFile(source), (0, np.empty(0, dtype=np.uint32))
                if place + size > held[0] + len(held[1]) or place < held[0]:
                    held = (place, opened.read(place, place + max(size, 4 * opened.block_ids)))
                ids = held[1][place - held[0] : place - held[0] + size]
                sums.append(zlib.crc32(ids.astype("<u4").tobytes()))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(sums, pa.int64())], [*batch.schema.names, "ids_crc32"])
        if source is not None:
            source.close()

    return run


def token_checksums(index: DataFrame, folder: str) -> DataFrame:
    """``index`` (as returned on writing) with ids_crc32, computed from the ids that the files hold."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in index.schema.fields)
    root = qualified_uri(index.sparkSession, f"{folder}/tokens")
    return index.mapInArrow(_digest(root), f"{schema}, ids_crc32 long")


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the documents' token ids in binary files and report every document's place and checksum from them."""
    folder = new_run(spark, "token_files")
    index = write_token_files(read_table(spark, data_dir, "documents"), folder, default_tokenizer(), end_id=2)
    return token_checksums(index, folder).select("doc_id", "start", "n_tokens", "ids_crc32", "file", "place")
