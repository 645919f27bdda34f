"""Several outputs of a streaming query, written together or not at all.

A ledger is a folder with one subfolder for each output. A micro-batch writes
to all of them under a name of its own and is then entered in ``commits``.
Readers only see what is entered there, so an order's verdict never shows
without the decision that follows from it. A micro-batch that is repeated after a
crash is written anew if it had not been entered, and skipped if it had.
Nothing is overwritten or deleted.

There are three kinds of output. A *feed* only grows. A *table* has one current
row for each key; a micro-batch writes the rows that changed, and every
``WHOLE_EVERY`` batches the whole table, where readers start. A *note* is a
small table of which only the last version counts.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

COMMITS = "batch_id long, attempt string"
WHOLE_EVERY = 20


@dataclass
class Changes:
    """What a micro-batch writes: rows for feeds, changed rows of tables, and new versions of notes.

    ``cached`` lists persisted frames that are not needed once all is written.
    """

    feeds: dict[str, DataFrame] = field(default_factory=dict)
    tables: dict[str, DataFrame] = field(default_factory=dict)
    notes: dict[str, DataFrame] = field(default_factory=dict)
    cached: list[DataFrame] = field(default_factory=list)


class Ledger:
    """Reads and writes the outputs below ``root``. ``keys`` names the tables and the columns that identify their rows."""

    def __init__(self, spark: SparkSession, root: str, keys: dict[str, Sequence[str]] | None = None):
        self.spark, self.root, self.keys = spark, root, keys or {}
        self.attempts = self._attempts()

    def _attempts(self) -> dict[int, str]:
        """The attempt that counts of every committed batch, in order."""
        try:
            rows = self.spark.read.schema(COMMITS).parquet(os.path.join(self.root, "commits"))
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}
        return dict(sorted((r[0], r[1]) for r in rows.groupBy("batch_id").agg(F.min("attempt")).collect()))

    def _folder(self, name: str, batch_id: int, attempt: str) -> str:
        return os.path.join(self.root, name, f"batch_id={batch_id}", f"attempt={attempt}")

    def commit(self, batch_id: int, changes: Changes) -> None:
        """Write a micro-batch to all its outputs, then enter it."""
        if batch_id in self.attempts:
            return
        attempt = f"a{uuid.uuid4().hex}"  # a leading letter keeps it a string when partitions are inferred
        tables = changes.tables
        if batch_id % WHOLE_EVERY == 0:
            tables = {name: self._whole(name, rows) for name, rows in tables.items()}
        for name, rows in {**changes.feeds, **tables, **changes.notes}.items():
            rows.write.parquet(self._folder(name, batch_id, attempt))
        entry = self.spark.createDataFrame([(batch_id, attempt)], COMMITS)
        entry.coalesce(1).write.mode("append").parquet(os.path.join(self.root, "commits"))
        self.attempts[batch_id] = attempt

    def _whole(self, name: str, changed: DataFrame) -> DataFrame:
        types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in changed.schema)
        return self.table(name, types).join(changed, self.keys[name], "left_anti").select(changed.columns).unionByName(changed)

    def _read(self, name: str, schema: str, batches: list[int]) -> DataFrame:
        if not batches:
            return self.spark.createDataFrame([], f"{schema}, batch_id long")
        paths = [self._folder(name, b, self.attempts[b]) for b in batches]
        return self.spark.read.schema(f"{schema}, batch_id long").option("basePath", os.path.join(self.root, name)).parquet(*paths).drop("attempt")

    def feed(self, name: str) -> DataFrame:
        """All rows of a feed, with the ``batch_id`` that wrote them."""
        entered = self.spark.createDataFrame([*self.attempts.items()], COMMITS)
        return self.spark.read.parquet(os.path.join(self.root, name)).join(entered, ["batch_id", "attempt"], "left_semi").drop("attempt")

    def table(self, name: str, schema: str) -> DataFrame:
        """The current rows of a table; an empty one before the first commit."""
        batches = list(self.attempts)
        start = max((b for b in batches if b % WHOLE_EVERY == 0), default=0)
        rows, keys = self._read(name, schema, [b for b in batches if b >= start]), list(self.keys[name])
        rest = [c for c in rows.columns if c not in (*keys, "batch_id")]
        return rows.groupBy(*keys).agg(F.max_by(F.struct(*rest), "batch_id").alias("_row")).select(*keys, "_row.*")

    def note(self, name: str, schema: str) -> DataFrame:
        """The last version of a note; an empty one before the first commit."""
        return self._read(name, schema, list(self.attempts)[-1:]).drop("batch_id")
