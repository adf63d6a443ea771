"""Near-duplicate groups and repeated passages against plain-Python versions of the same rules."""

import random
import re

import pytest

from tripstack.llm.near_dedup import near_duplicates
from tripstack.llm.substring_dedup import remove_repeated_passages

WORD = re.compile(r"[^\x20\x09-\x0D]+")
# Columns whose names the operators use themselves; they must not disturb them.
SCHEMA = "doc_id long, text string, id string, root long, place string"


def made_up_texts(seed):
    """Texts made up for the test: originals, exact and edited copies, shared passages, odd and empty texts."""
    rng = random.Random(seed)
    def prose(n):
        return [f"w{rng.randrange(400)}" for _ in range(n)]

    base = [prose(rng.randint(1, 300)) for _ in range(12)]
    passage = prose(70)
    texts = [" ".join(b) for b in base]
    for _ in range(40):
        words = list(rng.choice(base))
        for _ in range(rng.randint(0, max(1, len(words) // 25))):
            words[rng.randrange(len(words))] = "edited"
        texts.append("\n".join(words) if rng.random() < 0.3 else " ".join(words))
    texts += [" ".join(prose(30) + passage[rng.randint(0, 25) :] + prose(20)) for _ in range(6)]
    texts += [None, "", " \t\n", "one", "One", "é ü", "é ü", " ".join(prose(9000)), " ".join(["same"] * 500)]
    rng.shuffle(texts)
    return texts


def components(rows, size):
    sets = {}
    for i, text in rows:
        words = WORD.findall("".join(c.lower() if c.isascii() else c for c in text or ""))
        sets[i] = {tuple(words[k : k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    smallest = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both, every = len(sets[a] & sets[b]), len(sets[a] | sets[b])
                if both and 100 * both >= 80 * every and smallest[a] < smallest[b]:
                    smallest[b], changed = smallest[a], True
    return {(i, len(sets[i]), smallest[i]) for i in sets}


@pytest.mark.parametrize("seed,size", [(1, 4), (2, 5)])
def test_near_duplicates(spark, scratch, seed, size):
    rows = list(enumerate(made_up_texts(seed)))
    df = spark.createDataFrame([(i, t, "x", 1, None) for i, t in rows + rows[:3]] + [(None, "a b", "x", 1, "y")], SCHEMA)
    found = near_duplicates(df, scratch, shingle_words=size).collect()
    assert {tuple(r) for r in found} == components(rows, size) and len(found) == len(rows)


def test_repeated_passages(spark, scratch):
    rows = list(enumerate(made_up_texts(3)))
    df = spark.createDataFrame([(i, t, "x", 1, None) for i, t in rows], SCHEMA)
    found = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_repeated_passages(df, scratch).collect()}
    first = {}
    for i, text in rows:
        words = WORD.findall(text or "")
        keep = [True] * len(words)
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k : k + 50]), i) < i:
                keep[k : k + 50] = [False] * 50
        assert found[i] == (len(words), keep.count(False), " ".join(w for w, stays in zip(words, keep) if stays))


def test_empty_tables(spark, scratch):
    empty = spark.createDataFrame([], SCHEMA)
    assert near_duplicates(empty, f"{scratch}/a").count() == 0
    assert remove_repeated_passages(empty, f"{scratch}/b").count() == 0
