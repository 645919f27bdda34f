"""SimHash classes against plain comparison of all pairs. All texts are made up for the tests."""

import random

import numpy as np
import pytest
import xxhash

from changeflow.llm import simhash


def _plain(text: str) -> int:
    words = "".join(c.lower() if c < "\x80" else c for c in text).encode().split()
    grams = [b" ".join(words[i:i + 3]) for i in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _classes(prints: list[int]) -> list[int]:
    """Least position reachable from each fingerprint."""
    found = list(range(len(prints)))
    changed = True
    while changed:
        changed = False
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= 2 and found[j] < found[i]:
                    found[i], changed = found[j], True
    return found


@pytest.mark.parametrize("piece", [20, 1 << 20])
def test_fingerprint(monkeypatch, piece):
    monkeypatch.setattr(simhash, "PIECE", piece)
    rng = random.Random(2)
    texts = ["", " \n", "One", "one TWO", "Ä B c\x0bd", "a b \x1c c d", "x " * 500]
    texts += [" ".join(rng.choice("red green Blue stone river".split()) for _ in range(rng.randrange(90))) for _ in range(50)]
    assert [simhash.simhash(t.encode()) for t in texts] == [_plain(t) for t in texts]


def test_close_fingerprints_share_an_anchor():
    rng = np.random.default_rng(1)
    left = rng.integers(0, 1 << 64, 3000, np.uint64)
    one, two = (np.uint64(1) << rng.integers(0, 64, (2, 3000)).astype(np.uint64))
    right = left ^ one ^ two  # equal where both flip the same bit
    at = [{(r, a) for r, a in zip(*map(np.ndarray.tolist, simhash.anchors(side)), strict=True)} for side in (left, right)]
    assert {r for r, _ in at[0] & at[1]} == set(range(3000))
    assert max(len(s) for s in at) < 20 * 3000


def test_classes_match_all_pairs(spark, monkeypatch):
    rng = random.Random(5)
    base = " ".join(str(rng.randrange(1000)) for _ in range(400)).split()
    texts = [None, "", "a", "A", "b c", "b c"]
    for _ in range(60):
        words = list(base)
        for _ in range(rng.randrange(12)):
            words[rng.randrange(400)] = "edit"
        texts.append(" ".join(words))
    texts += [" ".join(str(rng.randrange(50)) for _ in range(rng.randrange(8))) for _ in range(80)]
    rows = [(i, t, "x", 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, rows[3], (None, "a", "x", 0), (None, "nobody else", "x", 0)], "doc_id long, text string, fingerprint string, class_id int")
    found = simhash.simhash_classes(docs).collect()
    prints = [_plain(t or "") for t in texts]
    want = _classes(prints)
    assert len(set(want)) > 20 and max(map(want.count, want)) > 20
    assert len(found) == len(rows) + 3
    assert {(r.id, r.fingerprint % (1 << 64), r.class_id) for r in found if r.id is not None} == {(i, p, c) for i, (p, c) in enumerate(zip(prints, want, strict=True))}
    assert sorted(str(r.class_id) for r in found if r.id is None) == ["2", "None"]
    assert simhash.simhash_classes(docs.limit(0)).count() == 0
