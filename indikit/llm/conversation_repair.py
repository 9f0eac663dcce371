"""Repair of conversation structure by weighted interval parsing.

A training conversation reads ``(s?(ua)+)?``: perhaps a system turn, then user and assistant in turn.
The cheapest edits that give this are found with a weighted grammar in Chomsky normal form. Its symbols
``[p,q]`` stand for turns that lead from state p to state q (0 start, 1 after system, 2 after user,
3 after assistant), with the rules ``[p,q] -> [p,r] [r,q]``. Every span's cell holds the least pair of
cost and audit for each symbol; cells of single turns are closed under insertions, and longer spans are
combined bottom-up by their length. These rules give the same cell wherever a span is split, so one
split a span is enough and the work grows with a conversation's length, not with its cube.

Of equal cost the smaller audit wins, also within spans: two audits of one span and equal cost are
never the start of one another, since the longer one would have further insertions, which cost.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
SPACE = " \t\n\v\f\r"
#: State after a user or assistant turn from each state; a system turn only opens a conversation.
_NEXT = {0: "u", 1: "u", 2: "a", 3: "u"}
_AFTER = {"u": 2, "a": 3}
_NAMES = {"u": "user", "a": "assistant"}
#: Texts of one conversation that a task keeps in memory before it uses its own disk.
HELD_BYTES = 16_000_000
RESULT = ("gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")

Cell = dict[tuple[int, int], tuple[int, str]]


def combined(left: Cell, right: Cell) -> Cell:
    """Cell of two neighbouring spans."""
    out: Cell = {}
    for (p, r), (cost, audit) in left.items():
        for q in range(4):
            if (r, q) in right:
                more, rest = right[r, q]
                found = (cost + more, audit + rest)
                if (p, q) not in out or found < out[p, q]:
                    out[p, q] = found
    return out


def _insertions() -> Cell:
    """What insertions alone reach: at most one of each role, as a further pair changes nothing."""
    cell: Cell = {(p, p): (0, "") for p in range(4)}
    for p in range(4):
        once = _AFTER[_NEXT[p]]
        cell.setdefault((p, once), (INSERT, "I"))
        cell.setdefault((p, _AFTER[_NEXT[once]]), (2 * INSERT, "II"))
    return cell


_INSERTED = _insertions()


@lru_cache(64)
def turn_cell(kind: str) -> Cell:
    """Cell of one turn: ``D`` must go, else its role's initial, in upper case if its text is cut off."""
    own: Cell = {(p, p): (DELETE, "D") for p in range(4)}
    if kind != "D":
        extra, role = TRUNCATED * kind.isupper(), kind.lower()
        for p, wanted in _NEXT.items():
            own[p, _AFTER[wanted]] = (extra, "K") if role == wanted else (extra + REROLE, "R")
        if role == "s":
            own[0, 1] = (extra, "K")
    return combined(combined(_INSERTED, own), _INSERTED)


@lru_cache(50_000)
def short_cell(kinds: str) -> Cell:
    """Cell of a few turns; conversations share most of these."""
    if len(kinds) == 1:
        return turn_cell(kinds)
    middle = len(kinds) // 2
    return combined(short_cell(kinds[:middle]), short_cell(kinds[middle:]))


def cheapest_edits(kinds: str) -> tuple[int, str]:
    """Cost and audit of the cheapest edits of a conversation, given the kind of each turn."""
    if not kinds:
        return 0, ""
    cells = [short_cell(kinds[k : k + 8]) for k in range(0, len(kinds), 8)]
    while len(cells) > 1:
        cells = [combined(*cells[k : k + 2]) if k + 1 < len(cells) else cells[k] for k in range(0, len(cells), 2)]
    return min(cells[0][end] for end in ((0, 0), (0, 3)) if end in cells[0])


class _Conversation:
    """One conversation while its turns pass by in order."""

    def __init__(self, conv_id: object) -> None:
        self.conv_id, self.kinds, self.seen = conv_id, [], set()
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.illegal, self.initial = 0, None
        self.first = self.last = None
        self.turns = 0
        self.texts = tempfile.SpooledTemporaryFile(HELD_BYTES)

    def add(self, turn: int | None, role: str | None, text: str | None) -> None:
        role, text = " " if role is None else role, " " if text is None else text
        if turn is not None and turn != self.last:
            self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
        initial = role[:1]
        self.illegal += self.initial is not None and self.initial + initial not in ("su", "ua", "au")
        self.initial = initial
        said, key = text.rstrip(SPACE), hashlib.blake2b(f"{len(role)}:{role}{text}".encode(errors="surrogatepass"), digest_size=16).digest()
        fault = "blank" if not said else "duplicate" if key in self.seen else "truncated" if said[-1] not in ".!?" else None
        self.seen.add(key)
        if fault:
            self.faults[fault] += 1
        kind = initial if initial in ("s", "u", "a") else "x"
        self.kinds.append("D" if fault in ("blank", "duplicate") else kind.upper() if fault else kind)
        for part in (role.encode(errors="replace"), text.encode(errors="replace")):
            self.texts.write(len(part).to_bytes(8, "little") + part)

    def result(self) -> dict[str, object]:
        cost, audit = cheapest_edits("".join(self.kinds))
        self.texts.seek(0)
        read = lambda: self.texts.read(int.from_bytes(self.texts.read(8), "little"))
        digest, state, written = hashlib.sha256(), 0, False
        for edit in audit:
            role, text = (b"", b"") if edit == "I" else (read(), read())
            if edit == "D":
                continue
            if edit == "K" and state == 0 and role[:1] == b"s":
                state = 1
            else:
                wanted = _NEXT[state]
                state, role = _AFTER[wanted], role if edit == "K" else _NAMES[wanted].encode()
            digest.update(b"\n" * written + role + b":" + text)
            written = True
        self.texts.close()
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return {"conv_id": self.conv_id, "gaps": gaps, **self.faults, "illegal": self.illegal, "cost": cost, "audit": audit, "repaired_sha256": digest.hexdigest()}


def repair_conversations(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``turns`` (``conv_id, turn, role, text``).

    One row per ``conv_id``, a null one included: missing turn numbers (``gaps``), turns whose first fault
    is to be blank, a duplicate or truncated, neighbours whose roles don't follow each other (``illegal``),
    the edits' ``cost`` and initials (``audit``: Keep, Rerole, Delete, Insert), and the SHA-256 of the
    repaired ``role:text`` lines. Turns are taken by number, null first, and rows of one number by role and
    text. A null role or text counts as one space. Other columns don't matter. Spark sorts the turns; a task
    reads them one after the other and keeps, of a long conversation, some 100 bytes a turn in memory and
    the texts on its disk, as the digest needs them in order.
    """
    key = turns.schema["conv_id"].dataType.simpleString()
    order = [F.asc_nulls_first(x) for x in ("conv_id", "turn", "role", "text")]
    ordered = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text").repartition("conv_id").sortWithinPartitions(*order)
    names = ["conv_id", *(x.split()[0] for x in RESULT.split(", "))]

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, done, schema = None, [], None
        for batch in batches:
            schema = schema or pa.schema([batch.schema.field("conv_id"), *(pa.field(x, pa.string() if x in ("audit", "repaired_sha256") else pa.int64()) for x in names[1:])])
            for start in range(0, len(batch), 500):
                for row in batch.slice(start, 500).to_pylist():
                    if own is None or row["conv_id"] != own.conv_id:
                        if own is not None:
                            done.append(own.result())
                        own = _Conversation(row["conv_id"])
                    own.add(row["turn"], row["role"], row["text"])
            if len(done) >= 1000:
                yield pa.RecordBatch.from_pylist(done, schema)
                done = []
        if own is not None:
            yield pa.RecordBatch.from_pylist([*done, own.result()], schema)

    return ordered.mapInArrow(repair, f"conv_id {key}, {RESULT}")
