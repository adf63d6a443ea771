"""Byte-pair encoding by a tokenization automaton compiled from the merge list.

The automaton accepts exactly the token sequences that the merges produce. It
starts with one state that every symbol leads back to. Each merge ``u v -> uv``
then applies one gadget: the state behind ``u`` is copied without its arc ``v``
and all arcs ``u`` are redirected to the copy; an arc ``uv`` is added wherever
an arc ``u`` leaves, ending where ``v`` ended. A word has one accepted path,
which is its encoding; the labels along a path are its decoding.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex, normalizers, pre_tokenizers

from tripstack.llm.storage import read_table
from tripstack.llm.words import row_slices

CACHED_CHUNKS = 300_000
"""Encoded chunks of text that a Python worker remembers. Frequent ones come early; the rest is encoded each time."""


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in a byte-level vocabulary."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    rest = iter(range(256, 512))
    return [chr(b if b in shown else next(rest)) for b in range(256)]


class Automaton:
    """States and arcs for one merge list; labels are token ids. Compiled once per Python worker."""

    def __init__(self, vocab: dict[str, int], merges: list[tuple[str, str]], suffix: str = "") -> None:
        size = max(vocab.values(), default=-1) + 1
        self.labels = vocab
        self.reach: dict[str, int] = {}  # letters of the longest label that starts with these four
        for letters in (label.removesuffix(suffix) for label in vocab):
            if len(letters) > 3:
                self.reach[letters[:4]] = max(len(letters), self.reach.get(letters[:4], 0))
        # State 0 allows every label. State s > 0 is a copy of parent[s] without the arc dropped[s].
        self.parent, self.dropped = [0], [-1]
        # An arc uv leaves the states older than born[uv] that an arc u = left[uv] leaves; it ends in behind[uv].
        self.behind, self.born, self.left = [0] * size, [0] * size, [-1] * size
        for u, v in merges:
            self._apply_gadget(vocab[u], vocab[v], vocab[u + v])
        self.table: dict[int, bool] = {}

    def _apply_gadget(self, u: int, v: int, joined: int) -> None:
        after_v, new_state = self.behind[v], len(self.parent)
        self.parent.append(self.behind[u])
        self.dropped.append(v)
        self.behind[u] = new_state
        if self.left[joined] < 0:
            self.born[joined], self.left[joined], self.behind[joined] = new_state, u, after_v

    def _allows(self, state: int, label: int) -> bool:
        while state:
            if self.born[label] >= state:
                label = self.left[label]
            elif self.dropped[state] == label:
                return False
            else:
                state = self.parent[state]
        return True

    def encode(self, word: str, size: int) -> list[int]:
        """Labels along the only accepted path that spells ``word``, whose ``size`` symbols are single
        letters but for the last, which may carry a suffix.

        Longer arcs are tried first. A prefix of the word has one accepted path
        too, so no position is entered twice.
        """
        labels, table, behind, reach = self.labels, self.table, self.behind, self.reach
        path: list[int] = []
        turns: list[tuple[int, int, int]] = []
        at, state, end = 0, 0, min(size, reach.get(word[:4], 3))
        while at < size:
            while end > at:
                label = labels.get(word[at:end] if end < size else word[at:])
                if label is not None:
                    key = state << 32 | label
                    allowed = table.get(key)
                    if allowed is None:
                        allowed = table[key] = self._allows(state, label)
                    if allowed:
                        break
                end -= 1
            else:
                if not turns:
                    raise ValueError(f"the vocabulary cannot spell {word!r}")
                at, state, end = turns.pop()
                path.pop()
                end -= 1
                continue
            turns.append((at, state, end))
            path.append(label)
            at, state = end, behind[label]
            end = min(size, at + reach.get(word[at : at + 4], 3))
        return path


SPACES = r"\t-\r \x85\xa0  -     　"
"""White space as Unicode defines it; Python's own split() also takes the separators 0x1C to 0x1F."""


def has_unknown(text: str) -> bool:
    """Whether Python's Unicode tables lack a character; newer tables may give it a case or a composed form."""
    return any(unicodedata.category(c) == "Cn" for c in set(text))


class Encoder(dict):
    """Maps a lower-case chunk of text without white space to its ids, as the bytes of 32-bit integers.

    Reads a word-level tokenizer file: NFC, lower case, a split pattern, byte
    letters and merges with a word-end suffix.
    """

    def __init__(self, path: str) -> None:
        super().__init__()
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, split = spec["model"], spec["pre_tokenizer"]["pretokenizers"][0]
        self.suffix = model["end_of_word_suffix"] or ""
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ids = model["vocab"] | self.special
        # Which characters are letters depends on the Unicode version, so the library splits words and
        # normalises texts with characters that Python does not know.
        self.words = pre_tokenizers.Split(Regex(split["pattern"]["Regex"]), "removed", invert=True)
        self.normalizer = normalizers.Sequence([normalizers.NFC(), normalizers.Lowercase()])
        self.letters = byte_letters()
        self.specials = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.automaton = Automaton(model["vocab"], [tuple(m) for m in model["merges"]], self.suffix)
        self.word_ids: dict[str, bytes] = {}

    def __missing__(self, chunk: str) -> bytes:
        if chunk.isalpha():
            found = self._word(chunk)
        elif chunk[:-1].isalpha() and chunk[-1].isascii() and not chunk[-1].isnumeric():
            found = self._word(chunk[:-1]) + self._word(chunk[-1])
        else:
            found = b"".join([self._word(word) for word, _ in self.words.pre_tokenize_str(chunk)])
        if len(self) < CACHED_CHUNKS:
            self[chunk] = found
        return found

    def _word(self, word: str) -> bytes:
        found = self.word_ids.get(word)
        if found is None:
            found = array("i", self.spell(word)).tobytes()
            if len(self.word_ids) < CACHED_CHUNKS:
                self.word_ids[word] = found
        return found

    def spell(self, word: str) -> list[int]:
        """Ids of one word of the split pattern."""
        if len(self.automaton.table) > CACHED_CHUNKS:
            self.automaton.table.clear()
        letters = "".join([self.letters[b] for b in word.encode()])
        return self.automaton.encode(letters + self.suffix, len(letters))

    def encode(self, text: str) -> bytes:
        """Ids of a whole text, as the bytes of 32-bit integers."""
        if self.specials and any(t in text for t in self.special):
            parts = self.specials.split(text)
            return b"".join(np.int32(self.special[p]).tobytes() if p in self.special else self._plain(p) for p in parts)
        return self._plain(text)

    def _plain(self, text: str) -> bytes:
        if not text.isascii() and has_unknown(text):
            text = self.normalizer.normalize_str(text)
        elif not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # lower() would look at the sigma's place
        text = text.lower()
        chunks = regex.split(f"[{SPACES}]+", text) if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()
        return b"".join(map(self.__getitem__, chunks))


_encoders: dict[str, Encoder] = {}


def encoder(path: str) -> Encoder:
    """The encoder of a tokenizer file, compiled once per Python worker."""
    if path not in _encoders:
        _encoders[path] = Encoder(path)
    return _encoders[path]


def _encode(path: str, text_at: int):
    def run(batches):
        encode = encoder(path).encode
        for batch in batches:
            for start, stop in row_slices(batch.column(text_at)):
                part = batch.slice(start, stop - start)
                found = [encode(t or "") for t in part.column(text_at).to_pylist()]
                ends = np.concatenate([[0], np.cumsum([len(x) // 4 for x in found])]).astype(np.int32)
                ids = pa.array(np.frombuffer(b"".join(found), dtype=np.int32))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.ListArray.from_arrays(ends, ids)], [*part.schema.names, "token_ids"]
                )

    return run


def encode_texts(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` with a column token_ids (array of int), the encoding of the whole column text.

    ``tokenizer`` is a tokenizer file that every executor can open. Null and
    empty texts, and texts of white space only, have no ids. A column that is
    already called token_ids is replaced; rows are independent of each other.
    """
    docs = docs.drop("token_ids")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    at = docs.columns.index("text")
    return docs.mapInArrow(_encode(tokenizer, at), f"{schema}, token_ids array<int>")


@cache
def _labels(path: str) -> np.ndarray:
    """The label of every id; all that decoding needs to hold."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    ids = spec["model"]["vocab"] | {t["content"]: t["id"] for t in spec["added_tokens"]}
    names = np.full(max(ids.values()) + 1, "", dtype=object)
    for label, i in ids.items():
        names[i] = label
    return names


def _decode(path: str, ids_at: int):
    def run(batches):
        names = _labels(path)
        for batch in batches:
            texts = [
                None if x is None else " ".join(names[x.to_numpy(zero_copy_only=False)].tolist())
                for x in (v.values for v in batch.column(ids_at))
            ]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded_text"]
            )

    return run


def decode_ids(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` with a column decoded_text: the labels of token_ids, word ends as marked, joined by spaces.

    No ids give an empty text, a null array gives null. A column that is
    already called decoded_text is replaced.
    """
    encoded = encoded.drop("decoded_text")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema.fields)
    return encoded.mapInArrow(_decode(tokenizer, encoded.columns.index("token_ids")), f"{schema}, decoded_text string")


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``docs`` with token_ids and decoded_text in place of text, as the two steps give them.

    Both steps share a Python worker, which takes half the memory of one after the other.
    """
    docs = docs.drop("token_ids", "decoded_text")
    kept = [f for f in docs.schema.fields if f.name != "text"]
    names = [*(f.name for f in kept), "token_ids"]
    encode, decode = _encode(tokenizer, docs.columns.index("text")), _decode(tokenizer, len(kept))
    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept)
    return docs.mapInArrow(
        lambda batches: decode(batch.select(names) for batch in encode(batches)),
        f"{schema}token_ids array<int>, decoded_text string",
    )


def default_tokenizer(name: str = "word_bpe_49k.json") -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def encoded_document_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and a digest of the text that they decode to."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return encode_and_decode(docs, default_tokenizer()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded_text", 256).alias("decoded_sha256"),
    )
