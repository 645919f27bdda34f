"""Ordered per-key folds: sequential logic that no built-in aggregate expresses.

Some results depend on processing a key's records one after another with
state carried between them (a stock reservation that only grows when an
order passes, sessions that merge as late records arrive). Such a fold is
run as: hash-partition by key, sort each partition by (key, order), and
stream the sorted rows through a Python step function with
``mapInPandas``. Rows arrive in Arrow batches, state is kept only for the
current key, and keys run in parallel across partitions; no key is ever
collected into one in-memory group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from .. import shipping

Step = Callable[[object, dict], tuple[object, list[dict]]]


def ordered_fold(df: DataFrame, keys: Sequence[str], order: Sequence[str], init: Callable[[], object],
                 step: Step, schema: StructType | str, num_partitions: int | None = None) -> DataFrame:
    """Fold each key's rows in ``order`` through ``step(state, row) -> (state, out_rows)``.

    ``init()`` gives a new key's state. ``out_rows`` are dicts matching
    ``schema``. Only the columns the step reads should be selected before
    calling, since every selected column crosses into Python.
    """
    shipping.ensure()
    keys = list(keys)
    parted = df.repartition(num_partitions, *keys) if num_partitions else df.repartition(*keys)
    parted = parted.sortWithinPartitions(*keys, *order)
    out_schema = schema

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current = None
        state = None
        for pdf in batches:
            out: list[dict] = []
            for row in pdf.to_dict("records"):
                key = tuple(row[k] for k in keys)
                if key != current:
                    current, state = key, init()
                state, emitted = step(state, row)
                out.extend(emitted)
            if out:
                yield pd.DataFrame(out)

    return parted.mapInPandas(run, out_schema)
