"""Packed pieces against the tokenizers library, and the layout rules of sequences."""

import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tripstack.llm import packing
from tripstack.llm.bpe import default_tokenizer

FILE = default_tokenizer("byte_bpe_50k.json")
LIBRARY = Tokenizer.from_file(FILE)
ODD = [None, "", " \n\n ", "It's 3 o'clock", "x<|endoftext|>y", "naïve 語  café\t", "ha" * 9000, "the cat sat " * 700]


def ids_of(text):
    return [*LIBRARY.encode(text or "", add_special_tokens=False).ids, 0]


def first_fit_plainly(lengths, size):
    room, bins = [], []
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        place = next((k for k, free in enumerate(room) if free >= lengths[i]), len(room))
        if place == len(room):
            room.append(size)
        bins.append((i, place, size - room[place]))
        room[place] -= lengths[i]
    return sorted(bins)


def test_first_fit_decreasing_equals_plain_search():
    rng = np.random.default_rng(3)
    for n in (1, 2, 3, 64, 500):
        lengths = rng.integers(1, 101, n)
        bins, offsets = packing.first_fit_decreasing(lengths, 100)
        assert list(zip(range(n), bins.tolist(), offsets.tolist())) == first_fit_plainly(lengths.tolist(), 100)


def test_splits_every_character_as_the_library_does():
    letters = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    texts = ["".join(f"a{c}1{c} {c}b" for c in letters[i : i + 500]) for i in range(0, len(letters), 500)]
    encoding, _ = packing.byte_level(FILE)
    for text, found in zip(texts, LIBRARY.encode_batch(texts, add_special_tokens=False)):
        assert encoding.encode_ordinary(text) == found.ids


def test_pieces_and_sequences(spark, scratch, monkeypatch):
    monkeypatch.setattr(packing, "GROUP_PIECES", 40)
    rows = [(i, text, 7) for i, text in enumerate(ODD)] + [(99, "said again and again", 7)] * 60 + [(None, "no id", 7)]
    df = spark.createDataFrame(rows, "doc_id long, text string, offset int")
    pieces = packing.pack_documents(df, scratch, FILE, end_id=0, size=256).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert zlib.crc32(np.frombuffer(p.ids, "<u2").astype("<u4")) == p.ids_crc32
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i, text in enumerate(ODD):
        held = sorted(by_doc[i], key=lambda p: p.start)
        assert [p.start for p in held] == list(range(0, len(ids_of(text)), 256))
        assert np.frombuffer(b"".join(p.ids for p in held), "<u2").tolist() == ids_of(text)
        assert {p.doc_tokens for p in held} == {len(ids_of(text))}
    assert len(by_doc[99]) == 60 and len(by_doc[None]) == 1
    for held in by_sequence.values():
        held.sort(key=lambda p: p.offset)
        ends = np.cumsum([p.length for p in held]).tolist()
        assert [p.offset for p in held] == [0, *ends[:-1]] and ends[-1] <= 256
        padded = ends[-1] if ends[-1].bit_count() == 1 else 256
        assert {p.padded_length for p in held} == {padded}
    assert packing.pack_documents(df.limit(0), f"{scratch}/none", FILE, end_id=0).count() == 0


def test_little_padding_over_a_whole_table(spark, sf001):
    used = packing.packed_documents(spark, sf001).groupBy("sequence_id").agg({"length": "sum", "padded_length": "max"})
    tokens, room = used.groupBy().sum("sum(length)", "max(padded_length)").first()
    assert tokens > 0.99 * room
