"""Encoding with the pieces and scores of a SentencePiece model, also for giant texts.

The ids are those of the segmentation with the greatest sum of scores, which is
the encoding of a unigram model. Decoding gives back every text exactly.

Giant texts are cut into chunks that different tasks encode. Near a boundary
the best piece may reach from one chunk into the next, so the state there is
how far it reaches. Each chunk yields a matrix: the best score from every state
at its start to every state at its end. Matrices combine by (max, +), which is
associative. The best states follow, and between known states every chunk is
encoded by itself.
"""

from __future__ import annotations

import math
import os
import re
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow import shipping

#: Characters of a chunk; longer texts are cut.
CHUNK = 1 << 15
#: Bytes of memory for the words that a task remembers, and what each takes besides its text and ids.
CACHE_BYTES, ENTRY_BYTES = 160_000_000, 190
#: What a character without a piece costs below the least score, as in the sentencepiece library.
UNKNOWN = 10.0
_WORD = re.compile(r"(?<=[^ ])(?= )")
_open: dict[str, "Pieces"] = {}


class Pieces:
    """The vocabulary of a SentencePiece model file with byte fallback. Inside, a space stands for itself."""

    def __init__(self, path: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=path)
        special = lambda i: model.is_control(i) or model.is_unknown(i) or model.is_unused(i)
        every = range(model.get_piece_size())
        self.bytes = {int(model.id_to_piece(i)[3:5], 16): i for i in every if model.is_byte(i)}
        plain = [i for i in every if not special(i) and not model.is_byte(i)]
        self.text = {i: model.id_to_piece(i).replace("▁", " ") for i in plain}
        self.packed = {t: i.to_bytes(4, "little") for i, t in self.text.items()}
        self.scores = {t: model.get_score(i) for i, t in self.text.items()}
        self.reach = max(map(len, self.scores))
        self.unknown = min(self.scores.values()) - UNKNOWN
        self.splits = not any(_WORD.search(t) for t in self.scores)  # no piece goes on past the end of a word
        lengths: dict[str, set[int]] = {}
        for t in self.scores:
            if len(t) > 2:
                lengths.setdefault(t[:3], {1, 2}).add(len(t))
        self.lengths = {t: sorted(n) for t, n in lengths.items()}  # of the pieces that may match, by three characters
        self.table = [b""] * model.get_piece_size()
        for i, t in self.text.items():
            self.table[i] = t.encode()
        for b, i in self.bytes.items():
            self.table[i] = bytes((b,))
        self.known: dict[str, bytes] = {}  # ids of words by their text after the space
        self.size = 0

    def forward(self, text: str, starts: int, n: int) -> np.ndarray:
        """Best scores to each position from each of the first ``starts`` ones, by pieces that begin before ``n``."""
        best = np.full((len(text) + 1, starts), -math.inf)
        best[np.arange(starts), np.arange(starts)] = 0
        for p in range(n):
            for q in range(p + 1, min(p + self.reach, len(text)) + 1):
                score = self.scores.get(text[p:q], self.unknown if q == p + 1 else None)
                if score is not None:
                    np.maximum(best[q], best[p] + score, out=best[q])
        return best

    def word(self, text: str) -> tuple[float, bytes]:
        """Score and packed ids of the best segmentation of one word; the first of equal ones by its last piece."""
        best, last = [0.0] + [-math.inf] * len(text), [0] * (len(text) + 1)
        scores, lengths = self.scores, self.lengths
        for p in range(len(text)):
            at = best[p]
            for n in lengths.get(text[p:p + 3], (1, 2)):
                q = p + n
                if q > len(text):
                    break
                score = scores.get(text[p:q])
                if score is None:
                    if n > 1:
                        continue
                    score = self.unknown
                if at + score > best[q]:
                    best[q], last[q] = at + score, p
        parts, q = [], len(text)
        while q:
            piece = text[last[q]:q]
            parts.append(self.packed.get(piece) or b"".join([self.bytes[b].to_bytes(4, "little") for b in piece.encode()]))
            q = last[q]
        return best[-1], b"".join(parts[::-1])

    def words(self, text: str) -> list[str]:
        return [w for w in _WORD.split(text) if w] if self.splits else [text]

    def encode(self, text: str) -> bytes:
        start = b""
        if self.splits and text[:1] == " " and text[-1:] != " " and "  " not in text:
            words = text[1:].split(" ")
        else:
            words = self.words(text)
            if words and words[0][0] != " ":
                start = self.word(words.pop(0))[1]
            words = [w[1:] for w in words]
        if self.size > CACHE_BYTES:
            self.known.clear()
            self.size = 0
        for w in [w for w in {*words} if w not in self.known]:
            self.known[w] = ids = self.word(" " + w)[1]
            self.size += len(w) + len(ids) + ENTRY_BYTES
        return start + b"".join(map(self.known.__getitem__, words))

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.table.__getitem__, ids.tolist())).decode("utf-8", "replace")[1:]

    def transfer(self, text: str, n: int) -> np.ndarray:
        """The chunk's matrix: ``text`` is the chunk of ``n`` characters with what pieces can reach after it."""
        text += "\0" * (n + self.reach - 1 - len(text))
        cuts = [m.end() for m in _WORD.finditer(text, 0, n) if m.end() >= self.reach - 1] if self.splits else []
        if not cuts:
            return self.forward(text, self.reach, n)[n:n + self.reach].T
        first, last = cuts[0], cuts[-1]
        head = self.forward(text[:first], self.reach, first)[first]
        body = sum(self.word(w)[0] * n for w, n in Counter(self.words(text[first:last])).items())
        tail = self.forward(text[last:], 1, n - last)[n - last:n - last + self.reach, 0]
        return head[:, None] + (body + tail)[None, :]


def combine(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The (max, +) product of two chunks' matrices: the matrix of both together."""
    return (a[:, :, None] + b[None, :, :]).max(1)


def best_states(matrices: list[np.ndarray]) -> list[int]:
    """The state at each boundary of the best path that starts and ends with a cut."""
    start = np.where(np.eye(len(matrices[0])) > 0, 0, -math.inf)
    scores = [m[0] for m in accumulate(matrices, combine, initial=start)]
    states = [0]
    for before, m in zip(scores[-2::-1], matrices[::-1], strict=True):
        states.append(int(np.argmax(before + m[:, states[-1]])))
    return states[::-1]


def pieces(path: str) -> Pieces:
    if path not in _open:
        _open[path] = Pieces(path)
    return _open[path]


def encode_pieces(docs: DataFrame, model: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text. Returns ``id``, ``n_pieces`` and ``ids`` (little-endian unsigned 32-bit integers).

    As usual for these models, a space is put before the text. A null text is
    empty; an empty text is that space alone. Repeated rows are encoded one by
    one. ``docs`` has to give the same rows in the same order when read again.
    """
    shipping.ensure()
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.concat(F.lit(" "), F.coalesce(F.col(text_col), F.lit(""))).alias("text"))

    def whole(batches):
        enc = pieces(model)
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array([enc.encode(t) for t in batch["text"].to_pylist()], pa.binary())], ["id", "ids"])

    short = rows.where(F.length("text") <= CHUNK).mapInArrow(whole, "id long, ids binary")
    number = F.explode(F.expr(f"sequence(0, cast((length(text) - 1) / {CHUNK} as int))"))
    reach = pieces(model).reach
    chunks = rows.where(F.length("text") > CHUNK).withColumn("doc", F.monotonically_increasing_id()).withColumn("chunk", number)
    chunks = chunks.select("id", "doc", "chunk", F.length("text").alias("size"), F.substring("text", F.col("chunk") * CHUNK + 1, F.lit(CHUNK + reach)).alias("text"))

    def matrices(batches):
        enc = pieces(model)
        for batch in batches:
            found = [enc.transfer(t[:CHUNK + enc.reach - 1], min(CHUNK, s - k * CHUNK)).tobytes()
                     for t, k, s in zip(*(batch[c].to_pylist() for c in ("text", "chunk", "size")), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["doc"], batch["chunk"], pa.array(found, pa.binary())], ["doc", "chunk", "matrix"])

    def path(table: pa.Table) -> pa.Table:
        table = table.sort_by("chunk")
        states = best_states([np.frombuffer(m, np.float64).reshape(reach, reach) for m in table["matrix"].to_pylist()])
        return pa.table({"doc": table["doc"], "chunk": table["chunk"], "enter": states[:-1], "leave": states[1:]})

    def between(batches):
        enc = pieces(model)
        for batch in batches:
            found = [enc.encode(t[a:min(CHUNK, s - k * CHUNK) + b])
                     for t, k, s, a, b in zip(*(batch[c].to_pylist() for c in ("text", "chunk", "size", "enter", "leave")), strict=True)]
            yield pa.RecordBatch.from_arrays([batch["id"], batch["doc"], batch["chunk"], pa.array(found, pa.binary())], ["id", "doc", "chunk", "ids"])

    states = chunks.mapInArrow(matrices, "doc long, chunk int, matrix binary").groupBy("doc").applyInArrow(path, "doc long, chunk int, enter long, leave long")
    parts = chunks.join(states, ["doc", "chunk"]).mapInArrow(between, "id long, doc long, chunk int, ids binary")
    joined = F.reduce(F.sort_array(F.collect_list(F.struct("chunk", "ids"))), F.lit(b""), lambda all_, p: F.concat(all_, p["ids"]))
    giant = parts.groupBy("doc").agg(F.first("id").alias("id"), joined.alias("ids")).select("id", "ids")
    return short.unionByName(giant).select("id", (F.length("ids") / 4).cast("long").alias("n_pieces"), "ids")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """The texts (``text``) of ``encode_pieces``, with ``id``, ``n_pieces`` and a CRC-32 of the ids."""
    shipping.ensure()

    def run(batches):
        enc = pieces(model)
        for batch in batches:
            texts = [enc.decode(np.frombuffer(i, "<u4")) for i in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(texts, pa.string())], ["id", "n_pieces", "ids_crc32", "text"])

    return encoded.select("id", "n_pieces", F.crc32("ids").alias("ids_crc32"), "ids").mapInArrow(run, "id long, n_pieces long, ids_crc32 long, text string")


def piece_round_trip(spark: SparkSession, data_dir: str, model: str | None = None) -> DataFrame:
    """Encode all ``documents`` and decode them again: pieces, a CRC-32 of their ids, and a digest of the decoded text."""
    model = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    decoded = decode_pieces(encode_pieces(spark.read.parquet(f"{data_dir}/documents.parquet"), model), model)
    return decoded.select(F.col("id").alias("doc_id"), "n_pieces", "ids_crc32", F.sha2("text", 256).alias("text_sha256"))
