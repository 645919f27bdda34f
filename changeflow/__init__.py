"""changeflow: event feeds and the changing tables derived from them, on Spark.

Operators are plain functions from DataFrames to DataFrames (``operators``),
column expressions live in ``functions``, readers, decoders and writers in
``sources``, ready-made jobs in ``plans`` and long-running checkpointed
jobs in ``streaming``.
"""

__version__ = "0.1.0"
