"""Toxic documents by compression distance.

Two zstandard dictionaries are trained: one on ordinary text, and one on the
passages that set toxic text apart, followed by the same ordinary text. Short
windows of a document are compressed with both. A window that the toxic
dictionary shortens holds something that ordinary text does not explain. How
many windows are shortened, and by how much, is calibrated on documents that
the dictionaries have not seen.
"""

from __future__ import annotations

import math
from collections import Counter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstack.llm.storage import new_run, read_table, stored
from tripstack.llm.words import row_slices

SAMPLE_TOXIC, SAMPLE_ORDINARY = 2400, 4800
"""Most labelled documents of each kind to learn from, chosen by a hash of their ids."""
SAMPLE_CHARS = 20_000
"""Longer documents are not used to learn from; they are scored like all others."""
WINDOW, STEP = 64, 50
PIECE = 5  # letters
ORDINARY_BYTES = 16_384
SAMPLE_BYTES = 4000  # longer texts are cut into samples of this size for the trainer


class Model(NamedTuple):
    """Both dictionaries and the calibrated weights: some 33 KB, sent to every task."""

    toxic: bytes
    ordinary: bytes
    weights: np.ndarray


def plain(text: str) -> str:
    """Lower case, with single spaces between and around the words."""
    return f" {' '.join(text.lower().split())} "


def _pieces(word: str) -> set[str]:
    return {word[i : i + PIECE] for i in range(len(word) - PIECE + 1)}


def telling_passages(toxic: list[str], ordinary: list[str]) -> list[str]:
    """Stretches of letters that occur in many toxic texts and hardly in ordinary ones, the most frequent first.

    Like the trainer of zstandard itself, this picks the stretch that covers most
    of what is still uncovered, and then looks at the rest.
    """
    words = [Counter(f" {w} " for t in texts for w in set(t.lower().split())) for texts in (toxic, ordinary)]
    held = []
    for texts in (toxic, ordinary):
        known: dict[str, set[str]] = {}
        count: Counter[str] = Counter()
        for text in texts:
            own: set[str] = set()
            for word in set(text.lower().split()):
                if word not in known:
                    known[word] = _pieces(f" {word} ")
                own |= known[word]
            count.update(own)
        held.append(count)
    in_toxic, in_ordinary = held
    odds = math.log((len(toxic) + 1) / (len(ordinary) + 1))
    telling = {
        p
        for p, n in in_toxic.items()
        if n >= max(2, 0.005 * len(toxic)) and math.log((n + 0.5) / (in_ordinary[p] + 0.5)) - odds > math.log(20)
    }
    left, where = {}, {}
    for word, count in words[0].items():
        if found := _pieces(word) & telling:
            left[word] = count
            for piece in found:
                where.setdefault(piece, []).append(word)
    least, passages = max(2, 0.01 * sum(left.values())), []
    while where:
        piece = max(where, key=lambda p: (sum(left.get(w, 0) for w in where[p]), p))
        covered = {w: left.pop(w) for w in where.pop(piece) if w in left}
        if sum(covered.values()) < least:
            break
        passages.append(_widened(piece, covered))
    return passages


def _widened(piece: str, words: dict[str, int]) -> str:
    """``piece`` with the letters that nearly always stand before and after it in ``words``."""
    total = sum(words.values())
    for before in (True, False):
        while True:
            beside: Counter[str] = Counter()
            for word, count in words.items():
                at = word.find(piece)
                letter = "" if at < 0 else word[at - 1 : at] if before else word[at + len(piece) : at + len(piece) + 1]
                if letter:
                    beside[letter] += count
            letter, count = beside.most_common(1)[0] if beside else ("", 0)
            if count < 0.9 * total:
                break
            piece = letter + piece if before else piece + letter
    return piece


def _compressors(model: Model) -> list[zstandard.ZstdCompressor]:
    """Compressors for the ordinary and the toxic dictionary, alike in everything else."""
    settings = zstandard.ZstdCompressionParameters(
        window_log=17, hash_log=17, chain_log=17, search_log=6, min_match=5, target_length=16,
        strategy=zstandard.STRATEGY_BTLAZY2, write_content_size=False, write_checksum=False, write_dict_id=False,
    )
    made = []
    for content in (model.ordinary, model.toxic + model.ordinary):
        words = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        words.precompute_compress(compression_params=settings)
        made.append(zstandard.ZstdCompressor(dict_data=words, compression_params=settings))
    return made


def _features(text: str, compressors: list[zstandard.ZstdCompressor]) -> list[float]:
    """Counts of windows that the toxic dictionary shortens by at least 1, 2, 3 and 4 bytes, and the largest gain."""
    ordinary, toxic = (c.compress for c in compressors)
    data = plain(text).encode("utf-8", "replace")
    gains = Counter(
        len(ordinary(part)) - len(toxic(part))
        for part in (data[i : i + WINDOW] for i in range(0, max(1, len(data) - WINDOW + STEP), STEP))
    )
    counts = [math.log1p(sum(n for gain, n in gains.items() if gain >= least)) for least in (1, 2, 3, 4)]
    return [1.0, *counts, min(8, max(gains)), math.log1p(len(data) / 1000)]


def _fit(rows: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a slight penalty, by Newton's method."""
    weights, penalty = np.zeros(rows.shape[1]), np.eye(rows.shape[1]) * 0.1
    penalty[0, 0] = 1e-6
    for _ in range(30):
        chance = 1 / (1 + np.exp(-np.clip(rows @ weights, -30, 30)))
        slope = rows.T @ (chance - labels) + penalty @ weights
        bend = (rows * (chance * (1 - chance) + 1e-9)[:, None]).T @ rows + penalty
        weights -= np.linalg.solve(bend, slope)
    return weights


def train(toxic: list[str], ordinary: list[str]) -> Model:
    """Train on three quarters of the texts and calibrate on the rest; without examples of both, all is ordinary."""
    ordinary_text = "".join(map(plain, ordinary)).encode()[: 8 * ORDINARY_BYTES]
    try:
        texts = (plain(t).encode() for t in ordinary)
        samples = [data[i : i + SAMPLE_BYTES] for data in texts for i in range(0, len(data), SAMPLE_BYTES)]
        ordinary_text = zstandard.train_dictionary(ORDINARY_BYTES, samples).as_bytes()
    except (zstandard.ZstdError, ValueError):  # too little text to choose from: take it as it is
        ordinary_text = ordinary_text[:ORDINARY_BYTES]
    cut_t, cut_o = len(toxic) * 3 // 4, len(ordinary) * 3 // 4
    passages = telling_passages(toxic[:cut_t], ordinary[:cut_o])
    # The start of a dictionary is farthest from the text, so ordinary matches cost the same in both.
    model = Model("".join(reversed(passages)).encode(), ordinary_text or b" " * 16, np.zeros(7))
    held = toxic[cut_t:], ordinary[cut_o:]
    if not passages or not all(held):
        return model._replace(weights=np.array([-5.0, 0, 0, 0, 0, 0, 0]))
    compressors = _compressors(model)
    rows = np.array([_features(t, compressors) for texts in held for t in texts])
    return model._replace(weights=_fit(rows, np.repeat([1.0, 0.0], [len(t) for t in held])))


def _score(model: Model, text_at: int):
    def run(batches):
        compressors = _compressors(model)
        for batch in batches:
            for start, stop in row_slices(batch.column(text_at)):
                part = batch.slice(start, stop - start)
                rows = np.array([_features(t or "", compressors) for t in part.column(text_at).to_pylist()])
                scores = 1 / (1 + np.exp(-np.clip(rows @ model.weights, -30, 30)))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores)], [*part.schema.names, "toxicity"])

    return run


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with a column toxicity: the chance, 0 to 1, that the whole column text is toxic.

    Null and empty texts are scored as texts without toxic passages. A column
    already called toxicity is replaced; rows are independent of each other.
    """
    docs = docs.drop("toxicity")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(_score(model, docs.columns.index("text")), f"{schema}, toxicity double")


def train_on_labels(docs: DataFrame, labels: DataFrame, folder: str) -> Model:
    """Train on documents with a label toxic of 0 or 1, at most ``SAMPLE_TOXIC`` and ``SAMPLE_ORDINARY`` of them.

    Null ids, texts and labels are left out, as are ids with contradicting labels.
    """
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id")
    known = known.agg(F.min("toxic").alias("toxic"), F.max("toxic").alias("other")).where("toxic = other")
    sample = known.select("doc_id", "toxic", F.xxhash64("doc_id").alias("turn"))
    ordered = sample.orderBy("turn", "doc_id")
    # A third more than needed, as some texts are missing or too long.
    chosen = ordered.where("toxic = 1").limit(SAMPLE_TOXIC * 4 // 3).union(
        ordered.where("toxic = 0").limit(SAMPLE_ORDINARY * 4 // 3)
    )
    texts = docs.select("doc_id", "text").where(F.length("text").between(1, SAMPLE_CHARS))
    rows = stored(texts.join(F.broadcast(chosen), "doc_id"), folder, "sample").orderBy("turn", "doc_id", "text")
    toxic, ordinary = (
        [r.text for r in rows.where(F.col("toxic") == kind).select("text").limit(most).collect()]
        for kind, most in ((1, SAMPLE_TOXIC), (0, SAMPLE_ORDINARY))
    )
    return train(toxic, ordinary)


def held_out(doc_id: str = "doc_id"):
    """The fifth of documents whose labels are never learned from, by a checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; labels of the held-out fifth serve only to measure the result."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = train_on_labels(docs, labels.where(~held_out()), new_run(spark, "toxicity"))
    scored = score_toxicity(docs.select("doc_id", "text"), model)
    return scored.select(
        "doc_id",
        held_out().alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )
