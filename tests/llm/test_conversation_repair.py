"""Repaired conversations against a search through all edits. All turns are made up for the tests."""

import hashlib
import random
import re

import pytest

from tripstack.llm import conversation_repair

SCHEMA = "conv_id long, turn long, role string, text string, cost string"
BLANK = re.compile(r"[ \t-\r]*\Z")


def faults_of(rows):
    seen = set()
    for _, role, text in rows:
        if BLANK.match(text):
            yield "blank"
        elif (role, text) in seen:
            yield "duplicate"
        else:
            yield "" if text.rstrip(" \t\n\v\f\r")[-1] in ".!?" else "truncated"
        seen.add((role, text))


def cheapest(rows, faults, limit):
    """The least (cost, audit, lines) up to ``limit``, by trying every edit."""
    best = []

    def grow(i, cost, audit, lines):
        if cost > limit:
            return
        initials = "".join(role[:1] for role, _ in lines)
        if not re.fullmatch("s?(ua)*u?", initials):
            return
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            best.append((cost, audit, "\n".join(f"{r}:{t}" for r, t in lines)))
        for role in ("user", "assistant"):
            grow(i, cost + 3, audit + "I", [*lines, (role, "")])
        if i < len(rows):
            _, role, text = rows[i]
            grow(i + 1, cost + 4, audit + "D", lines)
            if faults[i] not in ("blank", "duplicate"):
                extra = 3 * (faults[i] == "truncated")
                grow(i + 1, cost + extra, audit + "K", [*lines, (role, text)])
                for other in ("user", "assistant"):
                    grow(i + 1, cost + 3 + extra, audit + "R", [*lines, (other, text)])

    grow(0, 0, "", [])
    return min(best)


def check(found, rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    faults = list(faults_of(rows))
    turns = {t for t, *_ in rows if t is not None}
    assert found.gaps == (max(turns) - min(turns) + 1 - len(turns) if turns else 0)
    assert [found.blank, found.duplicate, found.truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
    assert found.illegal == sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, text = cheapest(rows, faults, found.cost)
    assert (found.cost, found.audit) == (cost, audit)
    assert found.repaired_sha256 == hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("segment_rows", [1, 2, 1000])
def test_cheapest_repair(spark, scratch, monkeypatch, segment_rows):
    monkeypatch.setattr(conversation_repair, "SEGMENT_ROWS", segment_rows)
    dice = random.Random(5)
    texts = ["Yes.", "No!", "Why", "Well ...\n", "", "\t ", "Naïve, 語?"]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", " "]
    rows = [
        (conv, dice.choice([None, 0, 1, 2, 3, 9]), dice.choice(roles), dice.choice(texts), "x")
        for conv in range(60)
        for _ in range(dice.randrange(1, 6))
    ]
    rows += [(None, 1, "user", "Who?", "x"), (77, 3, "user", None, "x"), (None, 2, "assistant", "Me.", "x")]
    df = spark.createDataFrame(rows, SCHEMA).repartition(3)
    found = {r.conv_id: r for r in conversation_repair.repair_conversations(df, scratch).collect()}
    assert found.keys() == {r[0] for r in rows}
    for conv, row in found.items():
        check(row, [r[1:4] for r in rows if r[0] == conv and r[3] is not None])


def test_one_very_long_conversation_and_no_rows(spark, scratch):
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", f"Line {i}.", "x") for i in range(5000)]
    copies = [(1, 5000, "user", "Again?", "x")] * 3000
    df = spark.createDataFrame(rows + copies, SCHEMA).repartition(4)
    (found,) = conversation_repair.repair_conversations(df, scratch).collect()
    assert (found.duplicate, found.illegal, found.gaps, found.cost) == (2999, 2999, 0, 4 * 2999 + 3)
    assert found.audit == "K" * 5001 + "D" * 2999 + "I"
    lines = [f"{r}:{t}" for _, _, r, t, _ in rows] + ["user:Again?", "assistant:"]
    assert found.repaired_sha256 == hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert conversation_repair.repair_conversations(df.limit(0), f"{scratch}/none").count() == 0
