"""Token ids against the tokenizers library, and token files read back by random access."""

import io
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tripstack.llm.bpe import decode_ids, default_tokenizer, encode_and_decode, encode_texts, encoder
from tripstack.llm.token_files import TokenFile, TokenWriter, token_checksums, write_token_files

LIBRARY = Tokenizer.from_file(default_tokenizer())
ODD = [None, "", " \n", "Don't  STOP!!1", "x<|endoftext|>y", "ÉTÉ é ΑΣ", "a\x1cb", "ha" * 3000, "naïve " * 2000]


def ids_of(text):
    return LIBRARY.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(max_codepoint=0x24F), max_size=40))
def test_encoder_equals_library(text):
    assert np.frombuffer(encoder(default_tokenizer()).encode(text), np.int32).tolist() == ids_of(text)


def test_every_character_equals_library():
    """Each character behind and before a letter, so that it joins the words that it should."""
    points = [chr(c) for c in range(0x110000) if not 0xD800 <= c < 0xE000]
    encode = encoder(default_tokenizer()).encode
    for start in range(0, len(points), 1 << 16):
        texts = [f"a{c}b {c}." for c in points[start : start + (1 << 16)]]
        found = LIBRARY.encode_batch_fast(texts, add_special_tokens=False)
        assert [t for t, x in zip(texts, found) if encode(t) != np.array(x.ids, np.int32).tobytes()] == []


def test_encode_and_decode(spark):
    df = spark.createDataFrame([(i, t, [1]) for i, t in enumerate(ODD)], "doc_id long, text string, token_ids array<int>")
    for row in decode_ids(encode_texts(df, default_tokenizer()), default_tokenizer()).collect():
        assert row.token_ids == ids_of(ODD[row.doc_id])
        assert row.decoded_text == LIBRARY.decode(row.token_ids, skip_special_tokens=False)


def test_both_steps_at_once(spark):
    df = spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string")
    found = {r.doc_id: (r.token_ids, r.decoded_text) for r in encode_and_decode(df, default_tokenizer()).collect()}
    assert found == {i: (ids_of(t), LIBRARY.decode(ids_of(t), skip_special_tokens=False)) for i, t in enumerate(ODD)}


@pytest.mark.parametrize("vocabulary", [2, 9, 256, 49_408, 70_000])
def test_packed_file_random_access(vocabulary):
    ids = np.random.default_rng(0).integers(0, vocabulary, 1000).astype(np.uint32)
    file = io.BytesIO()
    writer = TokenWriter(file, vocabulary, block_ids=64)
    for part in np.array_split(ids, 7):
        writer.append(part)
    writer.finish()
    assert file.tell() < 1000 * ((vocabulary - 1).bit_length()) / 8 + 16 + 8 * 20
    reader = TokenFile(file)
    for start, stop in [(0, 1000), (63, 65), (128, 128), (990, 2000), (5, 700)]:
        assert (reader.read(start, stop) == ids[start:stop]).all()


def test_token_files(spark, scratch):
    rows = list(enumerate(ODD))
    df = spark.createDataFrame(rows[::-1], "doc_id long, text string")
    index = token_checksums(write_token_files(df, scratch, default_tokenizer(), end_id=2), scratch)
    start = 0
    for row in sorted(index.collect()):
        ids = [*ids_of(ODD[row.doc_id]), 2]
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert write_token_files(df.limit(0), f"{scratch}/none", default_tokenizer(), end_id=2).count() == 0
