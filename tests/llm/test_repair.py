"""Conversation repair against a search over all edits. All chat turns are made up for the tests."""

import hashlib
import heapq
import random
import re

import pytest

from changeflow.llm.repair import repair_report, repair_turns

TURNS = "conv_id long, turn long, role string, text string, place int, fault string"


def _cheapest(rows: list[tuple]) -> tuple[int, str, list[str]]:
    """Cost, audit and text of the best repair, by trying edits in order of cost and audit."""
    faults, seen = [], set()
    for role, text in rows:
        end = text.strip(" \t\n\x0b\f\r")[-1:]
        faults.append("b" if not end else "d" if (role, text) in seen else "" if end in ".!?" else "t")
        seen.add((role, text))
    queue, done = [(0, "", 0, "", [])], set()
    while queue:
        cost, audit, at, roles, text = heapq.heappop(queue)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, audit, text, faults
        state = (at, roles[-1:])
        if state in done or not re.fullmatch("s?(ua)*u?", roles):
            continue
        done.add(state)
        for role in ("user", "assistant"):
            heapq.heappush(queue, (cost + 2, audit + "I", at, roles + role[0], [*text, role + ":"]))
        if at < len(rows):
            role, said = rows[at]
            heapq.heappush(queue, (cost + 3, audit + "D", at + 1, roles, text))
            if faults[at] in ("", "t"):
                extra = cost + len(faults[at])
                heapq.heappush(queue, (extra, audit + "K", at + 1, roles + (role[:1] or "?"), [*text, f"{role}:{said}"]))
                for to in ("user", "assistant"):
                    heapq.heappush(queue, (extra + 2, audit + "R", at + 1, roles + to[0], [*text, f"{to}:{said}"]))


def _report(rows: list[tuple]) -> tuple:
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "", r[2] or ""))
    cost, audit, text, faults = _cheapest([(r or "", t or "") for _, r, t in rows])
    numbers = {t for t, _, _ in rows if t is not None}
    initials = [(r or "")[:1] for _, r, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    return gaps, faults.count("b"), faults.count("d"), faults.count("t"), illegal, cost, audit, hashlib.sha256("\n".join(text).encode()).hexdigest()


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(4)
    found = {None: [(0, "user", "Hello."), (1, "assistant", "Hi.")]}
    for c in range(150):
        turn = lambda: (rng.choice([None, *range(14)]), rng.choice(["system", "user", "assistant", "user", "assistant", "tool", "", None]),
                        rng.choice(["", None, " \n", *(f"{w}{e}" for w in "abcdefgh" for e in (".", "", "! \t"))]))
        found[c] = [turn() for _ in range(rng.choice([1, 2, 5, 12, 30]))]
        found[c] += rng.sample(found[c], 1)
    return found


@pytest.mark.parametrize("chunk", [3, 4096])
def test_repair_matches_search(spark, conversations, chunk):
    turns = spark.createDataFrame([(c, *r, 7, "x") for c, rows in conversations.items() for r in rows], TURNS)
    every = spark.createDataFrame([(c,) for c in [*conversations, 1000]], "conv_id long")
    found = {r[0]: tuple(r[1:]) for r in repair_report(turns, every, chunk).collect()}
    assert found.pop(1000) == (0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
    assert found == {c: _report(rows) for c, rows in conversations.items()}


def test_repaired_conversations_need_no_repair(spark, conversations):
    turns = spark.createDataFrame([(c, *r, 7, "x") for c, rows in conversations.items() for r in rows], TURNS)
    kept = repair_turns(turns).where("edit <> 'delete'").groupBy("conv_id").agg({"role": "count"}).collect()
    assert all(n > 1 for _, n in kept)
    assert repair_turns(turns.limit(0)).count() == 0
    assert repair_report(turns.limit(0), turns).count() == len(conversations)
