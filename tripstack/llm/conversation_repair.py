"""Repairing the structure of conversations: every user turn answered, an optional system row first.

The rows of a conversation are parsed from left to right by a generalised LR
parser of the grammar of roles::

    conversation -> (nothing) | turns | system turns
    turns        -> turn | turns turn
    turn         -> user assistant

Beside reading a row as it is, the parser may delete it, give it another role or
insert a row with an empty text, each at a cost. The stacks that this leads to
share their lower parts, and of those with equal tops the cheapest survives.

Long conversations are parsed in segments, side by side: each segment lists where
it leads from every possible stack top, and the segments are then chained.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import count
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripstack.llm.storage import stored

SEGMENT_ROWS = 1000
SEGMENT_CHARS = 4 << 20

BLANKS = " \t\n\v\f\r"
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
"""Costs of the edits, and what a truncated row that stays adds. Keeping a row is free."""

START = ("start", None)
STACKS = {top[0]: top for top in (START, ("system", START), ("user", START), ("turns", START))}
SHIFTS = {("start", "s"): "system", ("start", "u"): "user", ("system", "u"): "user", ("turns", "u"): "user"}
NEXT_ROLE = {"start": "user", "system": "user", "turns": "user", "user": "assistant"}
COMPLETE = ("start", "turns")


class Parse(NamedTuple):
    """The cheapest way to one stack top. ``moves`` is ``audit`` without the deletions that had to be."""

    cost: int
    audit: str
    moves: str
    stack: tuple


def shift(stack: tuple, initial: str) -> tuple | None:
    """The stack after a row whose role starts with ``initial``; None if the grammar has no such row here."""
    if stack[0] == "user" and initial == "a":
        below = stack[1]  # user and assistant make a turn, which joins the turns before it
        return below if below[0] == "turns" else ("turns", below)
    state = SHIFTS.get((stack[0], initial))
    return state and (state, stack)


def merged(parses: Iterable[Parse]) -> dict[str, Parse]:
    """Of the parses with equal stack tops, that with the least cost, then the least audit."""
    best: dict[str, Parse] = {}
    for parse in parses:
        other = best.get(parse.stack[0])
        if other is None or parse[:2] < other[:2]:
            best[parse.stack[0]] = parse
    return best


def with_inserts(tops: dict[str, Parse]) -> dict[str, Parse]:
    """The tops, and those that one or two inserted rows lead to; more rows only repeat a turn."""
    for _ in range(2):
        inserted = [
            Parse(p.cost + INSERT, p.audit + "I", p.moves + "I", shift(p.stack, NEXT_ROLE[top][0]))
            for top, p in tops.items()
        ]
        tops = merged([*tops.values(), *inserted])
    return tops


def read_row(tops: dict[str, Parse], initial: str, truncated: bool) -> dict[str, Parse]:
    """Keep, rerole or delete one row, after any inserted rows."""
    found, extra = [], TRUNCATED * truncated
    for top, p in with_inserts(tops).items():
        found.append(Parse(p.cost + DELETE, p.audit + "D", p.moves + "D", p.stack))
        if kept := shift(p.stack, initial):
            found.append(Parse(p.cost + extra, p.audit + "K", p.moves + "K", kept))
        reroled = shift(p.stack, NEXT_ROLE[top][0])
        found.append(Parse(p.cost + REROLE + extra, p.audit + "R", p.moves + "R", reroled))
    return merged(found)


def repaired_lines(top: str, moves: str, rows: Iterable[tuple[str, str]]) -> Iterator[str]:
    """The rows that ``moves`` leave, as role:text, from the stack top where they start."""
    stack, rows = STACKS[top], iter(rows)
    for move in moves:
        role, text = ("", "") if move == "I" else next(rows)
        if move == "D":
            continue
        role = role if move == "K" else NEXT_ROLE[stack[0]]
        stack = shift(stack, role[:1])
        yield f"{role}:{text}"


class Segment:
    """Neighbouring rows of one conversation: their faults and where they lead from each stack top."""

    def __init__(self, conversation: int | None, number: int, tops: Iterable[str]) -> None:
        self.key = (conversation, number)
        self.ways = {top: {top: Parse(0, "", "", STACKS[top])} for top in tops}
        self.blank = self.duplicate = self.truncated = self.illegal = self.turns = self.chars = 0
        self.initials, self.edges = None, (None, None)
        self.roles, self.texts = [], []

    def add(self, turn: int | None, role: str, text: str, copies: int, fresh: bool) -> None:
        """Add ``copies`` equal rows; ``fresh`` says that no earlier row has their role and text."""
        shown, initial = text.rstrip(BLANKS), role[:1]
        forced = copies - fresh if shown else copies
        if shown:
            self.duplicate += forced
        else:
            self.blank += copies
        if forced < copies:
            truncated = shown[-1] not in ".!?"
            self.truncated += truncated
            self.ways = {start: read_row(tops, initial, truncated) for start, tops in self.ways.items()}
            self.roles.append(role)
            self.texts.append(text)
            self.chars += len(text)
        if forced:  # rows are never inserted before these: after them the audit is smaller
            self.ways = {
                start: {t: Parse(p.cost + DELETE * forced, p.audit + "D" * forced, p.moves, p.stack) for t, p in tops.items()}
                for start, tops in self.ways.items()
            }
        self.illegal += illegal(initial, initial) * (copies - 1)
        if self.initials is not None:
            self.illegal += illegal(self.initials[1], initial)
        self.initials = ((self.initials or (initial,))[0], initial)
        if turn is not None:
            self.turns += turn != self.edges[1]
            self.edges = (turn if self.edges[0] is None else self.edges[0], turn)

    def row(self) -> tuple:
        ways = [
            {"start": start, "stop": stop, "cost": p.cost, "audit": p.audit, "moves": p.moves}
            for start, tops in self.ways.items()
            for stop, p in tops.items()
        ]
        faults = (self.blank, self.duplicate, self.truncated, self.illegal, self.turns)
        return (*self.key, *faults, *(self.initials or (None, None)), *self.edges, ways, self.roles, self.texts)


def illegal(before: str, after: str) -> bool:
    return before + after not in ("su", "ua", "au")


TALLIES = ["blank", "duplicate", "truncated", "illegal", "turns"]
SEGMENTS = (
    f"conv_id long, segment long, {', '.join(f'{c} long' for c in TALLIES)}, first_initial string, last_initial string, "
    "first_turn long, last_turn long, "
    "ways array<struct<start: string, stop: string, cost: long, audit: string, moves: string>>, "
    "roles array<string>, texts array<string>"
)
_WAY = pa.struct([("start", pa.string()), ("stop", pa.string()), ("cost", pa.int64()), ("audit", pa.string()), ("moves", pa.string())])
_SEGMENT = pa.schema(
    [(c, pa.int64()) for c in ("conv_id", "segment", *TALLIES)]
    + [(c, pa.string()) for c in ("first_initial", "last_initial")]
    + [(c, pa.int64()) for c in ("first_turn", "last_turn")]
    + [("ways", pa.list_(_WAY)), ("roles", pa.list_(pa.string())), ("texts", pa.list_(pa.string()))]
)


def _batches(rows: Iterable[tuple], schema: pa.Schema, size: int) -> Iterator[pa.RecordBatch]:
    held, rows = [], iter(rows)
    while True:
        row = next(rows, None)
        if row is not None:
            held.append(row)
        if held and (row is None or len(held) == size):
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
            held = []
        if row is None:
            return


def _parse_segments(batches) -> Iterator[pa.RecordBatch]:
    """Parse rows that come in order; only a partition's first conversation may have begun before it."""

    def segments():
        numbers, segment, rows = count(TaskContext.get().partitionId() << 32), None, 0
        for batch in batches:
            for conversation, *row in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "copies", "fresh"))):
                same = segment is not None and segment.key[0] == conversation
                if not same or rows >= SEGMENT_ROWS or segment.chars >= SEGMENT_CHARS:
                    known = segment is not None and not same
                    if segment is not None:
                        yield segment.row()
                    segment, rows = Segment(conversation, next(numbers), ["start"] if known else STACKS), 0
                if row[2] is not None:  # else a dropped row, which only shows that there is a conversation
                    segment.add(*row)
                    rows += 1
        if segment is not None:
            yield segment.row()

    return _batches(segments(), _SEGMENT, 200)


class Repair:
    """One conversation's segments, chained in order. Per stack top it holds the audit and a running digest."""

    def __init__(self, conversation: int | None) -> None:
        self.conversation = conversation
        self.tallies = dict.fromkeys(TALLIES, 0)
        self.initial = self.first_turn = self.last_turn = None
        self.tops = {"start": (0, "", hashlib.sha256(), 0)}

    @staticmethod
    def _digest(digest, lines: int, added: Iterable[str]):
        digest = digest.copy()
        for line in added:
            digest.update((f"\n{line}" if lines else line).encode())
            lines += 1
        return digest, lines

    def add(self, segment: dict) -> None:
        for name in TALLIES:
            self.tallies[name] += segment[name]
        if segment["first_initial"] is not None:
            if self.initial is not None:
                self.tallies["illegal"] += illegal(self.initial, segment["first_initial"])
            self.initial = segment["last_initial"]
        if segment["first_turn"] is not None:
            self.tallies["turns"] -= segment["first_turn"] == self.last_turn
            self.first_turn = segment["first_turn"] if self.first_turn is None else self.first_turn
            self.last_turn = segment["last_turn"]
        best: dict[str, tuple] = {}
        for way in segment["ways"]:
            if way["start"] in self.tops:
                cost, audit, *_ = self.tops[way["start"]]
                total = (cost + way["cost"], audit + way["audit"], way["start"], way["moves"])
                best[way["stop"]] = min(total, best.get(way["stop"], total))
        rows = list(zip(segment["roles"], segment["texts"]))
        self.tops = {
            stop: (cost, audit, *self._digest(*self.tops[start][2:], repaired_lines(start, moves, rows)))
            for stop, (cost, audit, start, moves) in best.items()
        }

    def row(self) -> tuple:
        ends = []
        for top, (cost, audit, digest, lines) in self.tops.items():
            for stop, p in with_inserts({top: Parse(cost, audit, "", STACKS[top])}).items():
                if stop in COMPLETE:
                    ends.append((p.cost, p.audit, top, p.moves, digest, lines))
        cost, audit, top, moves, digest, lines = min(ends, key=lambda e: e[:2])
        digest, _ = self._digest(digest, lines, repaired_lines(top, moves, ()))
        gaps = 0 if self.first_turn is None else self.last_turn - self.first_turn + 1 - self.tallies["turns"]
        faults = [self.tallies[c] for c in TALLIES[:-1]]
        return (self.conversation, gaps, *faults, cost, audit, digest.hexdigest())


_REPORT = pa.schema(
    [(c, pa.int64()) for c in ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    + [("audit", pa.string()), ("repaired_sha256", pa.string())]
)


def _chain(batches) -> Iterator[pa.RecordBatch]:
    def repairs():
        repair = None
        for segment in (row for batch in batches for row in batch.to_pylist()):
            if repair is None or repair.conversation != segment["conv_id"]:
                if repair is not None:
                    yield repair.row()
                repair = Repair(segment["conv_id"])
            repair.add(segment)
        if repair is not None:
            yield repair.row()

    return _batches(repairs(), _REPORT, 1000)


def repair_conversations(rows: DataFrame, folder: str) -> DataFrame:
    """Find the cheapest repair of every conversation in ``rows`` (conv_id, turn, role, text).

    Rows count in the order of turn (null first), then role and text. A column
    ``copies`` may say how often a row stands there. A row is blank if its text has only white
    space, else a duplicate if an earlier row has its role and text, else
    truncated if it does not end in ``.``, ``!`` or ``?``. Blank and duplicate rows have
    to be deleted. A null role counts as a space. A row with a null text is no
    row: it only makes its conversation appear in the result. Null conv_ids form
    one conversation.

    Returns conv_id, gaps (missing turn numbers), the rows with each fault
    (blank, duplicate, truncated), illegal (neighbours whose roles cannot follow
    each other), cost, audit (Keep, Rerole, Delete, Insert by their initials; the
    least in ASCII order of the cheapest) and repaired_sha256 (of the repaired
    rows as role:text, one a line). Other columns are left out, an empty table
    gives no rows.
    """
    said = F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), F.col("role"), F.col("text")), 256)
    # Equal rows first become one; then no key below holds more rows than a conversation has different ones.
    copies = F.sum("copies") if "copies" in rows.columns else F.count("*")
    role = F.coalesce("role", F.lit(" ")).alias("role")
    rows = rows.groupBy("conv_id", "turn", role, "text").agg(copies.alias("copies"))
    rows = stored(rows.withColumn("said", said), folder, "rows")
    firsts = rows.where("text is not null").groupBy("conv_id", "said")
    firsts = firsts.agg(F.min("turn").alias("first"), F.max(F.isnull("turn")).alias("before_all"))
    firsts = stored(firsts.withColumnsRenamed({"conv_id": "in_conv", "said": "was_said"}), folder, "firsts")
    met = rows.join(firsts, F.col("conv_id").eqNullSafe(F.col("in_conv")) & (F.col("said") == F.col("was_said")), "left")
    fresh = F.isnull("turn") | (~F.col("before_all") & (F.col("turn") == F.col("first")))
    met = met.select("conv_id", "turn", "role", "text", "copies", fresh.alias("fresh"))
    # Ranges of rows, not of conversations, so that a very long one is shared out among tasks.
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = met.repartitionByRange(parts, "conv_id", "turn", "role", F.left("text", F.lit(64)))
    ordered = ordered.sortWithinPartitions("conv_id", "turn", "role", "text")
    segments = stored(ordered.mapInArrow(_parse_segments, SEGMENTS), folder, "segments")
    chained = segments.repartition("conv_id").sortWithinPartitions("conv_id", "segment")
    return chained.mapInArrow(
        _chain,
        "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
        "audit string, repaired_sha256 string",
    )
