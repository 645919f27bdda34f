"""Which documents are fit for training: text evidence joined with that of their site.

A classifier learnt from labelled documents gives each document the odds of
being junk and of being toxic. Sites differ, so the odds are combined with a
posterior for the document's host and for the path below it. Both come from
grouped sums of the documents' probabilities. A path with few documents is
drawn towards its host, a host with few towards the corpus.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow import shipping
from changeflow.llm.encoding import forget_words
from changeflow.llm.hashing import bounded, shingle_hashes, text_buffer

#: Labelled documents to learn from, at most.
LABELLED = 40_000
#: Documents that a site's prior counts for, and standard errors that a word's weight is lowered by.
PRIOR, ERRORS = 50.0, 3.0
HEADS = ("junk", "toxic")
_LEVELS = 12
_PLAIN = np.arange(256, dtype=np.uint8)
_PLAIN[[b for b in range(128) if not chr(b).isalnum()]] = 0x20  # ASCII signs part words
_CLASSES = {"upper": str.isupper, "digit": str.isdigit, "sign": lambda c: not c.isalnum() and not c.isspace(), "space": str.isspace}
_IS = {name: np.array([b < 128 and f(chr(b)) for b in range(256)]) for name, f in _CLASSES.items()}


def features(texts: pa.ChunkedArray | pa.Array) -> tuple[list[np.ndarray], np.ndarray]:
    """The distinct hashed words of each text, and its form: levels of a few ratios and of its length."""
    forget_words()
    data, offsets = text_buffer(texts)
    size = np.maximum(np.diff(offsets), 1)
    shares = [np.diff(np.concatenate(([0], np.cumsum(table[data])))[offsets]) / size for table in _IS.values()]
    words, bounds = shingle_hashes(_PLAIN[data], offsets, 1)
    words = words.view(np.int64)
    found = [np.unique(words[lo:hi]) for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
    count = np.maximum(np.diff(bounds), 1)
    # distinct words fall behind all words as texts grow, at about the power 0.85
    ratios = np.column_stack([*shares, np.array([len(f) for f in found]) / count**0.85, size / count / 20, np.log2(count + 1) ** 2 / _LEVELS**2])
    return found, np.minimum(_LEVELS - 1, np.sqrt(ratios) * _LEVELS).astype(np.int64)


class Model:
    """For each head: how much each telling word tells, and the log-odds of a text's form and its most telling word.

    ``hashes`` of the words ascend; the last is the greatest there is, so that every hash has a place.
    """

    def __init__(self, hashes: np.ndarray, words: np.ndarray, form: np.ndarray):
        self.hashes, self.words, self.form = hashes, words, form

    def most_telling(self, words: np.ndarray) -> np.ndarray:
        at = np.searchsorted(self.hashes, words)
        return self.words[at[self.hashes[at] == words]].max(0, initial=0)

    def evidence(self, texts: pa.ChunkedArray | pa.Array) -> np.ndarray:
        """One row a text: its levels as ones and zeros, the most telling word of each head, and a one."""
        words, levels = features(texts)
        top = np.array([self.most_telling(f) for f in words]).reshape(-1, len(HEADS))
        ones = (levels[:, :, None] == np.arange(_LEVELS)).reshape(len(levels), levels.shape[1] * _LEVELS)
        return np.column_stack([ones, top, np.ones(len(levels))])

    def log_odds(self, texts: pa.ChunkedArray | pa.Array) -> np.ndarray:
        return self.evidence(texts) @ self.form


def fit(docs: DataFrame, labels: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> Model:
    """Learn from the documents that ``labels`` (doc_id, quality, toxic) names.

    At most LABELLED of the labels are used, chosen by a hash of their id; that
    bounds the words that tell something, which are broadcast, and what the
    regression holds. Null labels count
    as good and harmless. Without labelled documents every document is fit.
    """
    chosen = labels.where(f"{id_col} is not null").select(F.col(id_col).alias("key"), (F.coalesce("quality", F.lit(1)) == 0).alias("junk"), (F.coalesce("toxic", F.lit(0)) == 1).alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("key"), "key").limit(LABELLED)
    known = docs.select(F.col(id_col).alias("key"), F.col(text_col).alias("text")).join(F.broadcast(chosen), "key").select("text", "junk", "toxic")

    def marks(batch: pa.RecordBatch) -> np.ndarray:
        return np.column_stack([np.ones(len(batch), bool), batch["junk"].to_numpy(False), batch["toxic"].to_numpy(False)]).astype(np.int64)

    def count(batches):
        for batch in (part for whole in batches for part in bounded(whole, "text")):
            found = features(batch["text"])[0]
            words, at = np.unique(np.concatenate([*found, np.zeros(0, np.int64)]), return_inverse=True)
            own = np.repeat(marks(batch), [len(f) for f in found], axis=0)
            sums = [np.bincount(at, c, len(words)).astype(np.int64) for c in own.T]
            yield pa.RecordBatch.from_arrays([pa.array(words), *map(pa.array, sums)], ["word", "docs", "junk", "toxic"])

    shipping.ensure()
    total = known.agg(F.count("*").alias("docs"), *(F.count_if(h).alias(h) for h in HEADS)).first()
    counted = known.mapInArrow(count, "word long, docs long, junk long, toxic long").groupBy("word").agg(*(F.sum(c).alias(c) for c in ("docs", *HEADS)))

    def weight(head: str) -> Column:
        with_it, without = F.col(head) + 0.5, F.col("docs") - F.col(head) + 0.5
        tells = F.log(with_it / (total[head] + 1)) - F.log(without / (total["docs"] - total[head] + 1))
        return F.greatest(F.lit(0.0), tells - ERRORS * F.sqrt(1 / with_it + 1 / without))  # what is certain of it

    telling = counted.select("word", *(weight(h).alias(h) for h in HEADS)).where(" or ".join(f"{h} > 0" for h in HEADS)).toPandas().sort_values("word")
    hashes = np.append(telling["word"].to_numpy(np.int64), np.iinfo(np.int64).max)
    model = Model(hashes, np.vstack([telling[[*HEADS]].to_numpy(np.float64), np.zeros((1, len(HEADS)))]), np.zeros(0))

    def describe(batches):
        for batch in (part for whole in batches for part in bounded(whole, "text")):
            rows = np.column_stack([model.evidence(batch["text"]), marks(batch)[:, 1:]]).astype(np.float32)
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in rows], pa.binary())], ["row"])

    rows = [r[0] for r in known.mapInArrow(describe, "row binary").collect()]  # a few for each label at most
    if not rows:
        width = model.evidence(pa.array([""])).shape[1]
        return Model(model.hashes, model.words, np.vstack([np.zeros((width - 1, len(HEADS))), np.full((1, len(HEADS)), -10.0)]))
    rows = np.frombuffer(b"".join(rows), np.float32).reshape(len(rows), -1).astype(np.float64)
    return Model(model.hashes, model.words, np.column_stack([_regress(rows[:, :-2], rows[:, k]) for k in (-2, -1)]))


def _regress(x: np.ndarray, y: np.ndarray, ridge: float = 1.0, steps: int = 25) -> np.ndarray:
    """Logistic regression by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(len(w)), x.T @ (y - p) - ridge * w)
        w += step * min(1.0, 5 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < 1e-6:
            break
    return w


def score_documents(docs: DataFrame, model: Model, host: Column | str = "source", path: Column | str = "lang", text_col: str = "text") -> DataFrame:
    """``docs`` with ``verdict``: ``junk`` and ``toxic`` (probabilities given text and site), ``site`` (junk at its path) and ``keep``.

    ``host`` and ``path`` name a document's site; nulls are a site of their
    own. A null or empty text has no words and is judged by its form. Rows are
    judged one by one. ``verdict`` must be a new name.
    """
    if "verdict" in docs.columns:
        raise ValueError("column exists already: verdict")
    shipping.ensure()
    shared = docs.sparkSession.sparkContext.broadcast((model.hashes, model.words, model.form))  # LABELLED bounds it

    @F.arrow_udf("struct<junk: double, toxic: double>")
    def log_odds(texts: pa.Array) -> pa.Array:
        model = Model(*shared.value)
        odds = np.concatenate([model.log_odds(part) for part in bounded(texts)] or [np.zeros((0, len(HEADS)))])
        return pa.StructArray.from_arrays([pa.array(odds[:, 0]), pa.array(odds[:, 1])], ["junk", "toxic"])

    as_column = lambda c: F.col(c) if isinstance(c, str) else c
    scored = docs.withColumn("verdict", F.struct(log_odds(text_col).alias("odds"), as_column(host).alias("host"), as_column(path).alias("path")))
    chance = lambda odds: 1 / (1 + F.exp(-F.greatest(F.lit(-30.0), F.least(F.lit(30.0), odds))))
    logit = lambda p: F.log(p / (1 - p))
    paths = scored.select("verdict.*").groupBy("host", "path").agg(F.count("*").alias("n"), *(F.sum(chance(F.col(f"odds.{h}"))).alias(h) for h in HEADS))
    hosts = paths.groupBy(F.col("host").alias("h")).agg(F.sum("n").alias("host_n"), *(F.sum(h).alias(f"host_{h}") for h in HEADS))
    corpus = hosts.agg(F.sum("host_n").alias("n"), *(F.sum(f"host_{h}").alias(h) for h in HEADS)).first()
    overall = {h: min(max((corpus[h] or 0.0) / (corpus["n"] or 1), 1e-6), 1 - 1e-6) for h in HEADS}

    def at_path(head: str) -> Column:
        at_host = (F.col(f"host_{head}") + PRIOR * overall[head]) / (F.col("host_n") + PRIOR)
        return (F.col(head) + PRIOR * at_host) / (F.col("n") + PRIOR)

    sites = paths.join(hosts, F.col("host").eqNullSafe(F.col("h")))
    sites = sites.select(F.struct("host", "path").alias("place"), F.struct(*(at_path(h).alias(h) for h in HEADS)).alias("site"))
    own, site = scored["verdict"], sites["site"]  # documents may have columns of these names too
    joined = scored.join(sites, F.struct(own["host"].alias("host"), own["path"].alias("path")).eqNullSafe(sites["place"]), "left")
    junk, toxic = (chance(own["odds"][h] + logit(site[h]) - float(np.log(overall[h] / (1 - overall[h])))) for h in HEADS)
    verdict = F.struct(junk.alias("junk"), toxic.alias("toxic"), site["junk"].alias("site"), ((junk < 0.5) & (toxic < 0.5)).alias("keep"))
    return joined.select(*(scored[f"`{c}`"] for c in docs.columns), verdict.alias("verdict"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every one of ``documents`` with its probabilities of being junk and toxic, and whether to keep it."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = fit(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_documents(docs.select("doc_id", "source", "lang", "text"), model).select("doc_id", "source", "lang", "verdict.*")
