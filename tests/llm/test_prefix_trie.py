"""The prefix trie against one built turn by turn. All chat turns are made up for the tests."""

import hashlib
import random

import pytest

from changeflow.llm.prefix_trie import prefix_trie

TURNS = "conv_id long, turn long, role string, text string, depth int, parent string"


def _plain(conversations: dict[int, list[tuple]]) -> set[tuple]:
    members: dict[tuple, list[int]] = {}
    for c, turns in sorted(conversations.items()):
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
    found = set()
    for top, convs in members.items():
        below = [k for k in members if k[:len(top)] == top]
        leaves = [k for k in below if not any(len(m) == len(k) + 1 and m[:-1] == k for m in below)]
        saved = sum((len(members[k]) - 1) * len(k[-1][1]) for k in below if k)
        ends = ",".join(str(c) for c in convs if len(conversations[c]) == len(top))
        found.add((convs[0], len(top), members[top[:-1]][0] if top else None, len(convs), sum(len(k) == len(top) + 1 for k in below), len(leaves), saved,
                   hashlib.sha256(ends.encode()).hexdigest()))
    return found


@pytest.fixture(scope="module")
def conversations():
    rng = random.Random(8)
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(["", "yes", "no", "grün"]))
    found = {c: [turn() for _ in range(rng.randrange(7))] for c in rng.sample(range(-50, 3000), 150)}
    long = [turn() for _ in range(70)]
    found |= {4000 + c: long[:rng.choice([1, 30, 69, 70])] for c in range(40)}
    return found | {5000 + c: [("user", "yes"), ("assistant", "no")] for c in range(60)}


@pytest.mark.parametrize("block", [1, 7, 1 << 14])
def test_trie_matches_plain_one(spark, conversations, block):
    rows = [(c, k if k else None, r or None, t or None, 1, "x") for c, turns in conversations.items() for k, (r, t) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    every = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    turns = spark.createDataFrame([*rows, (None, 0, "user", "nobody's", 1, "x")], TURNS)
    found = [tuple(r) for r in prefix_trie(turns, every, block).collect()]
    want = _plain(conversations)
    assert len(found) == len(want) and {*found} == want


def test_few_conversations(spark):
    turns = spark.createDataFrame([], TURNS)
    assert prefix_trie(turns).count() == 0
    one = spark.createDataFrame([(7,)], "conv_id long")
    assert [tuple(r) for r in prefix_trie(turns, one).collect()] == [(7, 0, None, 1, 0, 1, 0, hashlib.sha256(b"7").hexdigest())]
