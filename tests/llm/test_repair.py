"""Conversation repair against a search over all edits."""

import hashlib
import itertools
import random
import re

from comptoir.llm import repair

END = re.compile("[.!?]")


def by_hand(rows):
    """Faults and cheapest repair of one conversation's turns, which are in order."""
    seen, faults = set(), []
    for role, text in rows:
        end = text.strip(" \t\n\v\f\r")[-1:]
        faults.append("b" if not end else "d" if (role, text) in seen else " " if END.match(end) else "t")
        seen.add((role, text))
    best = (99, "", [])
    ways = [[("D", 4, None)] + ([] if f in "bd" else [("K", 3 * (f == "t"), r)] + [("R", 3 + 3 * (f == "t"), (o, r[1])) for o in ("user", "assistant")])
            for r, f in zip(rows, faults)]
    gaps = [[()] + [tuple((x, "") for x in c) for n in (1, 2) for c in itertools.product(("user", "assistant"), repeat=n)]] * (len(rows) + 1)
    for edits in itertools.product(*ways):
        spent = sum(e[1] for e in edits)
        if spent > best[0]:
            continue
        for added in itertools.product(*gaps):
            cost = spent + 3 * sum(map(len, added))
            if cost > best[0]:
                continue
            audit, turns = "I" * len(added[0]), list(added[0])
            for (name, _, row), more in zip(edits, added[1:]):
                audit += name + "I" * len(more)
                turns += ([row] if row else []) + list(more)
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or " " for r, _ in turns)) and (cost, audit) < best[:2]:
                best = (cost, audit, turns)
    pairs = ["".join(r[:1] or " " for r, _ in p) for p in zip(rows, rows[1:])]
    return (*map(faults.count, "bdt"), sum(p not in ("su", "ua", "au") for p in pairs), *best)


def test_repairs_are_the_cheapest(spark, monkeypatch):
    # Made-up turns; short pieces make most conversations span several.
    monkeypatch.setattr(repair, "TURNS", 2)
    draw = random.Random(5)
    talks = {c: [(draw.choice(["user", "assistant", "assistant", "user", "system", "", "tool", None]), draw.choice(["a.", "b!", "c?", "d", " ", "", None, "e. ", "é"]))
                 for _ in range(draw.randint(1, 4))] for c in range(150)}
    rows = [(c, t if c % 7 else None, role, text, "x") for c, turns in talks.items() for t, (role, text) in enumerate(turns)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, piece string").repartition(3)
    got = {r.conv_id: r for r in repair.repair_report(df, spark.range(160).toDF("conv_id")).collect()}
    turns = {}
    for r in sorted(repair.repaired_turns(df).collect(), key=lambda r: (r.conv_id, r.turn)):
        turns.setdefault(r.conv_id, []).append((r.turn, r.role, r.text))
    for c, own in talks.items():
        own = [(role if role is not None else " ", text if text is not None else " ") for role, text in own]
        own = own if c % 7 else sorted(own, key=lambda x: f"{x[0]}:{x[1]}".encode())
        *faults, cost, audit, repaired = by_hand(own)
        r = got[c]
        assert (r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) == (*faults, cost, audit), own
        assert r.gaps == 0 and turns.get(c, []) == [(k, *x) for k, x in enumerate(repaired)]
        assert r.repaired_sha256 == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in repaired).encode()).hexdigest()
    assert len(got) == 160 and got[155][1:8] == (0, 0, 0, 0, 0, 0, "") and got[155].repaired_sha256 == hashlib.sha256().hexdigest()


def test_one_long_conversation(spark):
    # Made-up turns of one conversation that fills many pieces, with a gap and a repeated turn.
    rows = [(1, t + (t > 900), ("user", "assistant")[t % 2], f"{t}.") for t in range(3000)] + [(1, 5, "assistant", "5.")]
    r = repair.repair_report(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()[0]
    assert r[1:8] == (1, 0, 1, 0, 1, 4, "KKKKKKD" + "K" * 2994)


def test_no_turns(spark):
    assert repair.repair_report(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
