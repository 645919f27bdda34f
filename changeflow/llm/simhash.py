"""Near copies by SimHash: fingerprints of 64 bits that differ in two bits at most.

Fingerprints that are close are found through anchors: the words of a code of
which one lies near every possible fingerprint. The code joins two Golay codes
of 23 bits and a Hamming code of 15, all perfect: in each block exactly one
word lies within the block's radius (3, 3 and 1). Two fingerprints at distance
two or less have a point between them at most one bit from either. So each
fingerprint is copied to all anchors within the radius plus one, 15 on average,
and any two close ones meet at the anchor of that point. There are 2**35
anchors, so the fingerprints at one stay few as a corpus grows. The last three
bits have no part in the anchors; they only count when fingerprints are compared.
"""

from __future__ import annotations

import re
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow import shipping
from changeflow.llm.components import components, save

#: Blocks of the code: first bit, length, generator polynomial and covering radius.
CODE = ((0, 23, 0b110001110101, 3), (23, 23, 0b110001110101, 3), (46, 15, 0b10011, 1))
#: Bits in which linked fingerprints may differ.
DISTANCE = 2
SEED = 42
PIECE = 1 << 20


def _word_lists(text: bytes):
    """The words of a text, in lists from about a megabyte each."""
    lo = 0
    for space in re.finditer(rb"\s", text) if len(text) > PIECE else ():
        if space.start() - lo >= PIECE:
            yield text[lo:space.start()].split()
            lo = space.start()
    yield text[lo:].split()


def simhash(text: bytes, words: int = 3) -> int:
    """Each bit says whether over half of the text's shingles, repeats included, have it set in their hash."""
    ones, total, held = np.zeros(64, np.int64), 0, []
    for more in _word_lists(text.lower()):
        held += more
        if len(held) >= words:
            ones += _ones(held, words)
            total += len(held) - words + 1
            held = held[len(held) - words + 1:]
    if not total and held:
        ones, total = _ones(held, len(held)), 1
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def _ones(held: list[bytes], words: int) -> np.ndarray:
    """How many runs of so many words have each bit set in their hash."""
    joined, stops = b" ".join(held), np.cumsum([len(w) + 1 for w in held]) - 1
    starts = [0, *(stops[:len(held) - words] + 1).tolist()]
    hashes = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, stops[words - 1:].tolist(), strict=True)]
    return np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)


@cache
def _errors(length: int, generator: int, radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainder of each single bit, and by remainder the one error within the radius and all errors one bit beyond it (filled up with -1)."""
    degree = generator.bit_length() - 1
    single, rest = [], 1
    for _ in range(length):
        single.append(rest)
        rest <<= 1
        rest ^= generator if rest >> degree else 0
    near, beyond = np.zeros(1 << degree, np.int64), [[] for _ in range(1 << degree)]
    for weight in range(radius + 2):
        for bits in combinations(range(length), weight):
            remainder = 0
            for b in bits:
                remainder ^= single[b]
            error = sum(1 << b for b in bits)
            if weight <= radius:
                near[remainder] = error
            else:
                beyond[remainder].append(error)
    widest = max(map(len, beyond))
    return np.array(single), near, np.array([b + [-1] * (widest - len(b)) for b in beyond])


def anchors(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and anchors of all pairs of a fingerprint and an anchor within the covering radius plus one."""
    home, moves = np.zeros(len(fingerprints), np.int64), []
    for first, length, generator, radius in CODE:
        block = (fingerprints >> np.uint64(first)).astype(np.int64) & ((1 << length) - 1)
        single, near, beyond = _errors(length, generator, radius)
        remainder = np.zeros(len(block), np.int64)
        for k, s in enumerate(single):
            remainder ^= (block >> k & 1) * s
        home |= (block ^ near[remainder]) << first
        row, at = np.nonzero(beyond[remainder] >= 0)
        moves.append((row, (near[remainder[row]] ^ beyond[remainder[row], at]) << first))
    rows = np.concatenate([np.arange(len(home)), *(r for r, _ in moves)])
    return rows, np.concatenate([home, *(home[r] ^ m for r, m in moves)])


def _fingerprint(batches):
    for batch in batches:
        texts = batch["text"].fill_null("").cast(pa.large_binary())
        prints = np.array([simhash(t.as_py()) for t in texts], np.uint64).view(np.int64)
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(prints, pa.int64())], ["id", "fingerprint"])


def _place(batches):
    for batch in batches:
        prints = batch["fingerprint"].to_numpy()
        rows, at = anchors(prints.view(np.uint64))
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(prints[rows])], ["anchor", "fingerprint"])


def close_fingerprints(prints: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct ``fingerprint`` values that differ in two bits at most; a pair may come more than once.

    A fingerprint has at most 2080 others so close, so the pairs grow with the
    number of distinct fingerprints. Nulls have none.
    """
    shipping.ensure()
    placed = prints.select("fingerprint").where("fingerprint is not null").distinct().mapInArrow(_place, "anchor long, fingerprint long")
    left, right = placed.withColumnRenamed("fingerprint", "a"), placed.withColumnRenamed("fingerprint", "b")
    return left.join(right, "anchor").where((F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= DISTANCE)).select("a", "b")


def simhash_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``fingerprint`` (a long) and ``class_id``, the least id reachable by links, for every row.

    Words stand between ASCII white space, and A-Z count as a-z. A text of
    fewer than three words is one shingle. A null text is empty; texts without
    words share the fingerprint zero and are linked like any other. Repeated
    rows stay. Rows without an id take part, but name a class only by the ids
    of others. Other columns play no part.

    Texts are read once. Equal fingerprints count once in the search, so copies
    cost nothing there.
    """
    shipping.ensure()
    texts = docs.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{text_col}`").alias("text"))
    prints = save(texts.mapInArrow(_fingerprint, "id long, fingerprint long"), "simhash")
    classes = prints.groupBy("fingerprint").agg(F.min("id").alias("first"))
    roots = components(close_fingerprints(classes)).withColumnRenamed("node", "fingerprint")
    classes = classes.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    named = classes.join(classes.groupBy("root").agg(F.min("first").alias("class_id")), "root")
    return prints.join(named.select("fingerprint", "class_id"), "fingerprint").select("id", "fingerprint", "class_id")


def near_copies_by_simhash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and class of near copies of each of the ``documents``."""
    found = simhash_classes(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), F.col("class_id").alias("component_id"))
