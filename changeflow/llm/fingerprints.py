"""Document fingerprints: the ``size`` least hashes of a text's word shingles.

Such a sketch stands for the whole set of shingles. Sketches of the parts of a
text, or of many texts, merge into the sketch of their union. Two sketches give
the resemblance of their sets and how much of one lies in the other, and the
greatest hash kept tells how many distinct shingles there are.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow import shipping
from changeflow.llm.hashing import bounded, shingle_hashes, text_buffer

#: Hashes of a sketch keep 48 bits, six bytes each.
BITS = 48


def sketch(grams: np.ndarray, size: int) -> np.ndarray:
    """The least ``size`` distinct hashes, ascending."""
    return np.unique(grams >> np.uint64(64 - BITS))[:size]


def merge(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
    """The sketch of the union of two sketched sets."""
    return np.union1d(a, b)[:size]


def resemblance(a: np.ndarray, b: np.ndarray, size: int) -> float:
    """Jaccard similarity of two sketched sets; two empty sets are alike."""
    both = np.concatenate([a, b])
    both.sort(kind="stable")
    twin = both[1:] == both[:-1]
    union = len(both) - int(np.count_nonzero(twin))
    if union <= size:
        return (len(both) - union) / union if union else 1.0
    last = np.flatnonzero(np.concatenate(([True], ~twin)))[size]  # where the union's next hash begins
    return int(np.count_nonzero(twin[:last - 1])) / size


def containment(a: np.ndarray, b: np.ndarray, size: int) -> float:
    """The share of the first sketched set that lies in the second; an empty set lies in any."""
    if not len(a):
        return 1.0
    alike, n, m = resemblance(a, b, size), distinct(a, size), distinct(b, size)
    return min(1.0, alike / (1 + alike) * (n + m) / n)


def distinct(a: np.ndarray, size: int) -> float:
    """How many distinct shingles a sketch stands for; exact below ``size``."""
    return float(len(a)) if len(a) < size else (size - 1) * 2.0**BITS / (float(a[-1]) + 1)


def to_text(a: np.ndarray) -> str:
    """A sketch as text, eight characters for each hash."""
    return base64.b64encode(a.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()).decode()


def from_text(text: str) -> np.ndarray:
    raw = np.frombuffer(base64.b64decode(text), np.uint8).reshape(-1, 6)
    return np.pad(raw, ((0, 0), (2, 0))).reshape(-1).view(">u8").astype(np.uint64)


def add_fingerprints(df: DataFrame, texts: dict[str, str], alike: dict[str, tuple[str, str]] | None = None,
                     words: int = 5, size: int = 256) -> DataFrame:
    """Replace text columns by fingerprints, and compare them.

    ``texts`` maps each new column to a text column, ``alike`` each further new
    column to two of the new fingerprints whose resemblance it gets. All other
    columns stay. A null text is empty; texts without words have the empty
    fingerprint, and texts with fewer than ``words`` words are one shingle.
    New names must differ from those of the columns that stay.
    """
    shipping.ensure()
    alike = alike or {}
    stay = [c for c in df.columns if c not in texts.values()]
    if clash := {*texts, *alike} & {*stay}:
        raise ValueError(f"columns exist already: {sorted(clash)}")
    names = {**{f"s{k}": c for k, c in enumerate(stay)}, **{f"t{k}": c for k, c in enumerate(dict.fromkeys(texts.values()))}}
    inner = {c: n for n, c in names.items()}

    def run(batches):
        for batch in (part for whole in batches for part in bounded(whole, *(n for n in names if n[0] == "t"))):
            columns = {c: batch[inner[c]].fill_null("") for c in dict.fromkeys(texts.values())}
            coded = pa.concat_arrays(list(columns.values())).dictionary_encode()  # a text in several columns counts once
            grams, bounds = shingle_hashes(*text_buffer(coded.dictionary), words)
            found = [sketch(grams[lo:hi], size) for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
            code = dict(zip(columns, np.split(coded.indices.to_numpy(), len(columns)), strict=True))
            printed = [to_text(s) for s in found]
            out = [batch[n] for n in names if n[0] == "s"]
            out += [pa.array([printed[k] for k in code[c]], pa.string()) for c in texts.values()]
            out += [pa.array([resemblance(found[i], found[j], size) for i, j in zip(code[texts[a]], code[texts[b]], strict=True)], pa.float64())
                    for a, b in alike.values()]
            yield pa.RecordBatch.from_arrays(out, [*(n for n in names if n[0] == "s"), *(f"f{k}" for k in range(len(texts) + len(alike)))])

    inputs = df.select(*(_column(c).alias(n) for n, c in names.items()))
    fields = [f"{f.name} {f.dataType.simpleString()}" for f in inputs.schema if f.name[0] == "s"]
    fields += [f"f{k} string" for k in range(len(texts))] + [f"f{k + len(texts)} double" for k in range(len(alike))]
    return inputs.mapInArrow(run, ", ".join(fields)).toDF(*stay, *texts, *alike)


def merge_fingerprints(df: DataFrame, keys: list[str], fingerprint: str = "fingerprint", size: int = 256) -> DataFrame:
    """One fingerprint for all rows of a key: that of the union of their texts.

    Rows merge within their task first, then by key and one of 32 shares, then
    by key, so a key with most of the rows never meets in one task unmerged.
    """
    shipping.ensure()

    def merged(batches):
        held: dict[tuple, np.ndarray] = {}
        for batch in batches:
            for *key, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = from_text(text or "")
                held[tuple(key)] = merge(held[tuple(key)], found, size) if tuple(key) in held else found
            if len(held) > 50_000:
                yield out(held)
                held = {}
        yield out(held)

    def out(held):
        columns = list(zip(*((*k, to_text(v)) for k, v in held.items()), strict=True)) or [[]] * len(schema)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.types, strict=True)], schema.names)

    rows = df.select(*keys, fingerprint)
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = to_arrow_schema(rows.schema)
    share = F.pmod(F.xxhash64(fingerprint), F.lit(32))
    once = rows.mapInArrow(merged, rows.schema).repartition(*keys, share).mapInArrow(merged, rows.schema)
    # what is left of a key are some rows for each share
    return once.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(merged, rows.schema)


def _column(name: str) -> Column:
    return F.col(f"`{name}`")
