"""Cheapest repair of conversations whose turns break the order of roles.

A generalised LR parser reads the roles by the grammar

    talk  ->  nothing | opening pairs | pairs        opening ->  s
    pairs ->  pairs u a | u a

where ``s``, ``u`` and ``a`` begin a role (system, user, assistant).  Besides keeping a turn
it may delete it, give it another role, or insert an empty one, each at a cost.  All stacks
grow side by side; those with equal tops accept the same turns from there on, so only the
one with the least (cost, audit) goes on.

Conversations are read in pieces of bounded size.  A piece is parsed from each possible stack
top by itself, wherever it lies; then the tops of neighbouring pieces are joined up.
"""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comptoir.llm.scratch import scratch_table
from comptoir.session import ship_library

#: Costs of the edits, and of a truncated turn that isn't deleted.
DELETE, REROLE, INSERT, TRUNCATED = 4, 3, 3, 3
#: Stack tops after each role.  The reduction to ``pairs`` follows ``a`` at once and leaves ``a`` on top.
SHIFT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
TOPS, COMPLETE, ROLES = ("", "s", "u", "a"), ("", "a"), {"u": "user", "a": "assistant"}
LEGAL = ("su", "ua", "au")
BLANKS, SENTENCE_ENDS = " \t\n\v\f\r", (".", "!", "?")
#: Turns and characters of a piece.
TURNS, LETTERS = 512, 1 << 22


def _merge(stacks: dict, top: str | None, stack: tuple) -> None:
    if top is not None and (top not in stacks or stack < stacks[top]):
        stacks[top] = stack


def inserted(stacks: dict) -> dict:
    """``stacks`` (top: cost and audit) and those that inserted turns lead to."""
    found, fresh = dict(stacks), stacks
    while fresh:
        longer: dict = {}
        for top, (cost, audit) in fresh.items():
            for role in ROLES:
                _merge(longer, SHIFT.get((top, role)), (cost + INSERT, audit + "I"))
        fresh = {top: stack for top, stack in longer.items() if top not in found or stack < found[top]}
        found.update(fresh)
    return found


@functools.lru_cache(maxsize=1 << 13)
def parsed(signs: str, entry: str = "") -> dict[str, tuple[int, str]]:
    """The stack tops that some turns lead to from ``entry``, with the least cost and audit.

    Each turn has two signs: its role's first letter, and ``b`` (blank), ``d`` (duplicate),
    ``t`` (truncated) or a space.
    """
    stacks = {entry: (0, "")}
    for role, fault in zip(signs[::2], signs[1::2]):
        after: dict = {}
        for top, (cost, audit) in inserted(stacks).items():
            _merge(after, top, (cost + DELETE, audit + "D"))
            if fault in " t":
                cost += TRUNCATED * (fault == "t")
                _merge(after, SHIFT.get((top, role)), (cost, audit + "K"))
                for other in ROLES:
                    _merge(after, SHIFT.get((top, other)), (cost + REROLE, audit + "R"))
        stacks = after
    return stacks


def _signs(role: str, text: str) -> str:
    end = text.rstrip(BLANKS)[-1:]
    return (role[:1] if role[:1] in ("s", "u", "a") else " ") + ("b" if not end else " " if end in SENTENCE_ENDS else "t")


PIECES = ("conv_id long, piece long, opens boolean, low long, high long, places long, signs string, digests array<binary>, "
          "roles array<string>, texts array<string>")


def _rows(rows: list, schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)


_PIECES = pa.schema([("conv_id", pa.int64()), ("piece", pa.int64()), ("opens", pa.bool_()), ("low", pa.int64()), ("high", pa.int64()), ("places", pa.int64()), ("signs", pa.string()),
                     ("digests", pa.list_(pa.binary())), ("roles", pa.list_(pa.string())), ("texts", pa.list_(pa.string()))])


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of the conversations in a stream that is sorted by conversation and turn."""
    number, conv, turns, size, opens = TaskContext.get().partitionId() << 33, None, [], 0, False

    def piece() -> tuple:
        known = [turn for turn, _, _ in turns if turn is not None]
        digests = [hashlib.sha256(f"{len(role)} {role}{text}".encode()).digest()[:16] for _, role, text in turns]
        return (conv, number, opens, known[0] if known else None, known[-1] if known else None, len(set(known)),
                "".join(_signs(role, text) for _, role, text in turns), digests, [t[1] for t in turns], [t[2] for t in turns])

    done, held = [], 0
    for batch in batches:
        for own, *turn in zip(*(batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text"))):
            if turns and (own != conv or len(turns) == TURNS or size >= LETTERS):
                done.append(piece())
                number, held, turns, size, opens = number + 1, held + size, [], 0, own != conv
                if held >= LETTERS or len(done) == TURNS:
                    yield _rows(done, _PIECES)
                    done, held = [], 0
            conv, size = own, size + len(turn[2])
            turns.append(turn)
    if turns:
        yield _rows(done + [piece()], _PIECES)


PARSED = "conv_id long, piece long, low long, high long, places long, signs string, stacks array<struct<entry:string,top:string,cost:long,edits:string>>"


def _parsed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Parses each piece from every stack top that may stand before it."""
    columns = ["conv_id", "piece", "low", "high", "places"]
    for batch in batches:
        signs, stacks = [], []
        for own, opens, first in zip(*(batch[c].to_pylist() for c in ("signs", "opens", "first"))):
            first, own = set(first or ()), list(own)
            for at in range(len(own) // 2):
                if at not in first and own[2 * at + 1] != "b":
                    own[2 * at + 1] = "d"
            signs.append("".join(own))
            stacks.append([{"entry": entry, "top": top, "cost": cost, "edits": edits}
                           for entry in TOPS[:1 if opens else None] for top, (cost, edits) in parsed(signs[-1], entry).items()])
        kind = pa.list_(pa.struct([("entry", pa.string()), ("top", pa.string()), ("cost", pa.int64()), ("edits", pa.string())]))
        yield pa.RecordBatch.from_arrays([*(batch[c] for c in columns), pa.array(signs, pa.string()), pa.array(stacks, kind)], [*columns, "signs", "stacks"])


PLANS = ("conv_id long, piece long, top string, edits string, begin long, last boolean, gaps long, blank long, duplicate long, truncated long, "
         "illegal long, cost long")
_PLANS = pa.schema([("conv_id", pa.int64()), ("piece", pa.int64()), ("top", pa.string()), ("edits", pa.string()), ("begin", pa.int64()), ("last", pa.bool_()),
                    *((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))])


class _Talk:
    """One conversation while its pieces are joined up: stacks by top, each with what it alone has chosen so far."""

    def __init__(self, conv_id: int | None):
        self.conv_id, self.pieces, self.settled = conv_id, [], []
        self.stacks: dict = {"": (0, ())}
        self.low = self.high = None
        self.places = self.illegal = 0
        self.faults, self.before = dict.fromkeys("bdt", 0), ""

    def add(self, piece: int, low: int | None, high: int | None, places: int, signs: str, stacks: list[dict]) -> None:
        self.pieces.append(piece)
        if places:
            self.places += places - (low == self.high)
            self.low, self.high = low if self.low is None else self.low, high
        roles = self.before + signs[::2]
        self.illegal += sum(a + b not in LEGAL for a, b in zip(roles, roles[1:]))
        self.before = roles[-1]
        for fault in self.faults:
            self.faults[fault] += signs[1::2].count(fault)
        after: dict = {}
        for step in stacks:
            if step["entry"] in self.stacks:
                cost, chosen = self.stacks[step["entry"]]
                _merge(after, step["top"], (cost + step["cost"], (*chosen, (step["edits"], step["entry"]))))
        agreed = len(os.path.commonprefix([chosen for _, chosen in after.values()]))
        self.settled.extend(next(iter(after.values()))[1][:agreed])
        self.stacks = {top: (cost, chosen[agreed:]) for top, (cost, chosen) in after.items()}

    def plan(self) -> Iterator[tuple]:
        """Each piece's edits, the stack top before it and the number of repaired turns before it; the last one has the totals."""
        endings = []
        for top, (cost, chosen) in self.stacks.items():
            for end, (more, edits) in inserted({top: (0, "")}).items():
                if end in COMPLETE:
                    endings.append((cost + more, (*chosen, (edits, top))))
        cost, chosen = min(endings)
        *parts, (rest, _) = self.settled + list(chosen)
        gaps = self.high - self.low + 1 - self.places if self.places else 0
        begin = 0
        for k, (piece, (edits, top)) in enumerate(zip(self.pieces, parts), 1):
            last = k == len(parts)
            edits += rest if last else ""
            totals = (gaps, *self.faults.values(), self.illegal, cost) if last else (None,) * 6
            yield self.conv_id, piece, top, edits, begin, last, *totals
            begin += len(edits) - edits.count("D")


def _joined_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    talk, done = None, []
    for batch in batches:
        for conv_id, *piece in zip(*(batch[c].to_pylist() for c in ("conv_id", "piece", "low", "high", "places", "signs", "stacks"))):
            if talk is None or talk.conv_id != conv_id:
                done.extend(talk.plan() if talk else ())
                talk = _Talk(conv_id)
            talk.add(*piece)
        if done:
            yield _rows(done, _PLANS)
            done = []
    if talk:
        yield _rows(list(talk.plan()), _PLANS)


def repaired_pieces(turns: DataFrame) -> DataFrame:
    """The conversations of ``turns`` in pieces, each with its edits; see :func:`repaired_turns`."""
    ship_library(turns.sparkSession)
    rows = turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    line = F.concat("role", F.lit(":"), "text")
    rows = rows.repartitionByRange("conv_id", "turn", F.left(line, F.lit(64))).sortWithinPartitions("conv_id", "turn", line)
    pieces = scratch_table(rows.mapInArrow(_cut, PIECES), "pieces")
    place = F.struct("piece", "at")
    first = (
        pieces.select("conv_id", "piece", F.posexplode("digests").alias("at", "digest"))
        .groupBy("conv_id", "digest").agg(F.min(place).alias("place"))
        .groupBy("place.piece").agg(F.collect_list("place.at").alias("first"))
    )
    signs = pieces.select("conv_id", "piece", "opens", "low", "high", "places", "signs").join(first, "piece", "left")
    plans = signs.mapInArrow(_parsed, PARSED).repartition("conv_id").sortWithinPartitions("conv_id", "piece").mapInArrow(_joined_up, PLANS)
    return pieces.select("piece", "roles", "texts").join(plans, "piece")


def _edited(top: str, edits: str, roles: list[str], texts: list[str]) -> Iterator[tuple[str, str, str]]:
    """Edit, role and text of each repaired turn."""
    turns = zip(roles, texts)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(turns)
        if edit == "D":
            continue
        if edit != "K":
            role = ROLES["a" if top == "u" else "u"]
        top = SHIFT[top, role[0]]
        yield edit, role, text


TURNS_OUT = "conv_id long, turn long, role string, text string, edit string"
_TURNS_OUT = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("edit", pa.string())])


def _turns(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            r = batch.slice(row, 1).to_pylist()[0]
            turns = [(r["conv_id"], r["begin"] + k, role, text, edit) for k, (edit, role, text) in enumerate(_edited(r["top"], r["edits"], r["roles"], r["texts"]))]
            if turns:
                yield _rows(turns, _TURNS_OUT)


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The turns of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) after the cheapest repair.

    A conversation is read in the order of ``turn`` (null first), then role and text.  Blank
    turns and those whose role and text stand earlier in it are always deleted.  Returns
    ``conv_id``, ``turn`` (from 0, without gaps), ``role``, ``text`` and ``edit``: K (kept), R (other
    role) or I (inserted, with an empty text).  A null role or text counts as one space; a null
    conv_id is a conversation of its own.  Of equally cheap repairs the one whose
    edits, D for a deletion, come first in ASCII order is made.
    """
    return repaired_pieces(turns).mapInArrow(_turns, TURNS_OUT)


REPORT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
_REPORT = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
                     ("audit", pa.string()), ("repaired_sha256", pa.string())])


def _reported(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    audit, digest, done = [], hashlib.sha256(), []
    for batch in batches:
        for row in range(batch.num_rows):
            r = batch.slice(row, 1).to_pylist()[0]
            for k, (_, role, text) in enumerate(_edited(r["top"], r["edits"], r["roles"], r["texts"]), r["begin"]):
                digest.update(f"{chr(10) if k else ''}{role}:{text}".encode())
            audit.append(r["edits"])
            if r["last"]:
                done.append((*(r[c] for c in _REPORT.names[:-2]), "".join(audit), digest.hexdigest()))
                audit, digest = [], hashlib.sha256()
        if done:
            yield _rows(done, _REPORT)
            done = []


def repair_report(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Faults of each conversation and its cheapest repair, one row for each.

    ``gaps`` counts the turn numbers that are missing between the least and the largest;
    ``blank``, ``duplicate`` and ``truncated`` turns count by their first such fault; ``illegal``
    counts neighbours whose roles may not follow each other.  ``audit`` holds the edits in
    order, ``repaired_sha256`` the digest of the repaired ``role:text`` lines.  Conversations that
    only ``conversations`` (``conv_id``) names have no turn left and count as empty.  See
    :func:`repaired_turns` for the order of turns and for nulls.
    """
    rows = repaired_pieces(turns).repartition("conv_id").sortWithinPartitions("conv_id", "piece")
    report = rows.mapInArrow(_reported, REPORT)
    if conversations is None:
        return report
    every = conversations.select(F.col("conv_id").cast("long").alias("every")).distinct()
    empty = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return every.join(report, F.col("every").eqNullSafe(F.col("conv_id")), "left").select(
        F.col("every").alias("conv_id"), *(F.coalesce(c, F.lit(empty.get(c, 0))).alias(c) for c in _REPORT.names[1:]))
