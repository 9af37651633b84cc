"""Repair of conversations against an exhaustive search. All turns are made up for these tests."""

import heapq
import random
import re
from hashlib import sha256

import pytest

from tallyrank.llm import conversations
from tallyrank.llm.conversations import END, Repair, conversation_digests, edits

LEGAL = re.compile(r"(s?(ua)+)?")
SCHEMA = "conv_id long, turn long, role string, text string"


def _cheapest(turns):
    """Cost and letters of the best edits, by trying all of them from the cheapest on."""
    best, heap = None, [(0, "", 0, "")]
    while heap:
        cost, audit, at, roles = heapq.heappop(heap)
        if best and cost > best[0]:
            return best
        if at == len(turns) and LEGAL.fullmatch(roles):
            best = min(best or (cost, audit), (cost, audit))
        if at < len(turns):
            turn = turns[at]
            heapq.heappush(heap, (cost + 4, audit + "D", at + 1, roles))
            if turn != "D":
                spent = cost + 3 * turn.isupper()
                heapq.heappush(heap, (spent, audit + "K", at + 1, roles + turn.lower()))
                for role in "ua":
                    heapq.heappush(heap, (spent + 3, audit + "R", at + 1, roles + role))
        for role in "ua":
            if roles[-1:] != role:
                heapq.heappush(heap, (cost + 3, audit + "I", at, roles + role))


def test_edits_are_the_cheapest_and_least():
    rng = random.Random(8)
    for _ in range(400):
        turns = "".join(rng.choices("suaxSUAXDuaua", k=rng.randrange(5)))
        cost, found = edits(turns + END)
        assert (cost, "".join(found)) == _cheapest(turns), turns


def _rows(rng, n):
    texts = ["Yes.", "No!", "And", " ", "Why?\n", "", None]
    roles = ["user", "assistant", "system", "tool", None]
    return [(rng.choice([1, 2, 3]), rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts)) for _ in range(n)]


def _plain(rows):
    """faults, edits and digest of one conversation."""
    rows = sorted(
        ((t, r or "", x or "") for _, t, r, x in rows),
        key=lambda r: (r[0] is not None, r[0] or 0, r[1], sha256(r[2].encode()).digest()),
    )
    seen, classes, faults = set(), "", {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        initial = role[:1] if role[:1] in ("s", "u", "a") else "x"
        fault = "blank" if not text.strip() else "duplicate" if (role, text) in seen else None
        if not fault and text.strip()[-1] not in ".!?":
            fault, initial = "truncated", initial.upper()
        if fault:
            faults[fault] += 1
        classes += "D" if fault in ("blank", "duplicate") else initial
        seen.add((role, text))
    cost, steps = edits(classes + END)
    lines = []
    for step, row in zip(steps, [*rows, None], strict=True):
        for edit in step:
            other = "assistant" if lines and lines[-1].startswith("user") else "user"
            if edit != "D":
                role = row[1] if edit == "K" else other
                lines.append(f"{role}:{'' if edit == 'I' else row[2]}")
    pairs = [a[1][:1] + b[1][:1] for a, b in zip(rows, rows[1:], strict=False)]
    turns = {t for t, *_ in rows if t is not None}
    return {
        **faults,
        "gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        "illegal": sum(p not in ("su", "ua", "au") for p in pairs),
        "cost": cost,
        "audit": "".join(steps),
        "sha256": sha256("\n".join(lines).encode()).hexdigest(),
    }


@pytest.mark.parametrize(("block", "copies"), [(1024, 256), (3, 2)])
def test_repair_matches_plain_python(spark, monkeypatch, block, copies):
    monkeypatch.setattr(conversations, "_BLOCK", block)
    monkeypatch.setattr(conversations, "_COPIES", copies)
    rng = random.Random(6)
    rows = _rows(rng, 120) + [(4, i, "user" if i % 3 else "assistant", f"Turn {i}.") for i in range(200)]
    rows += [(5, None, "user", "Once.")] * 9 + [(6, 0, None, None)]
    frame = spark.createDataFrame([*rows, (None, 0, "user", "Lost.")], SCHEMA).selectExpr("*", "'x' as place", "0 as cost")
    repair = Repair(frame)
    found = repair.report().join(conversation_digests(repair.repaired()), "conv_id", "left").collect()
    got = {r["conv_id"]: r.asDict() for r in found}
    assert len(found) == len(got) == 6
    for conv in range(1, 7):
        expected = _plain([r for r in rows if r[0] == conv])
        if not got[conv]["sha256"]:  # nothing is left of it
            got[conv]["sha256"] = sha256().hexdigest()
        assert {k: got[conv][k] for k in expected} == expected


def test_no_conversations(spark):
    repair = Repair(spark.createDataFrame([], SCHEMA))
    assert repair.report().collect() == []
    assert conversation_digests(repair.repaired()).collect() == []
