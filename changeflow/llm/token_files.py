"""Token ids of a corpus as flat binary files that training code can map into memory.

A written corpus is a folder with, for each part,

* ``<part>.ids``: the ids of its documents end to end, little-endian unsigned
  integers of the width named in the manifest;
* ``<part>.docs``: per document its id and its end offset, two little-endian
  signed 64-bit integers, offsets counted from the part's first token;

and ``manifest.json``: the integer width and, in order, each part's name,
documents, tokens and base. A part's base is the number of ids before it, the
prefix sum of the parts' sizes, so base + offset places a document in the
whole corpus. Parts ascend by document id.
"""

from __future__ import annotations

import json
import uuid

import numpy as np
import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow import shipping
from changeflow.llm.encoding import default_tokenizer, encoder
from changeflow.session import scratch_path

#: Document id that a row without one gets in the files.
NO_ID = -(1 << 63)
PART = "part int, name string, docs long, tokens long"


def _files(folder: str, local_map: bool = False) -> tuple[pafs.FileSystem, str]:
    """The file system of a folder (any that pyarrow knows: file, hdfs, s3, gs) and the path there."""
    fs, path = pafs.FileSystem.from_uri(folder if "://" in folder else "file://" + folder.removeprefix("file:"))
    if local_map and isinstance(fs, pafs.LocalFileSystem):
        fs = pafs.LocalFileSystem(use_mmap=True)
    return fs, path


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, id_col: str = "doc_id", text_col: str = "text",
                      end_id: int = 2, parts: int | None = None) -> list[dict]:
    """Encode every whole text, append ``end_id`` and write the ids in ascending document id.

    A null text is empty and gives the end id alone. Rows with equal ids (and
    rows without one, which come first) are ordered by their text. Each attempt
    of a task writes files of its own name; the manifest lists those of the
    attempts that succeeded. ``folder`` must be new and visible to all
    executors. Returns the manifest's parts.
    """
    spark = docs.sparkSession
    parts = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange(parts, "id", F.xxhash64("text")).sortWithinPartitions("id", "text")

    shipping.ensure()

    def write(batches):
        enc, task = encoder(tokenizer), TaskContext.get()
        end = np.array([end_id], enc.dtype).tobytes()
        name = f"part-{task.partitionId():06d}-{uuid.uuid4().hex[:12]}"
        fs, path = _files(folder)
        total = count = 0
        with fs.open_output_stream(f"{path}/{name}.ids") as ids, fs.open_output_stream(f"{path}/{name}.docs") as index:
            for batch in batches:
                packed = [ids + end for ids in enc.each(batch["text"].fill_null("").to_pylist())]
                entry = np.empty((len(packed), 2), "<i8")
                entry[:, 0] = batch["id"].fill_null(NO_ID).to_numpy()
                entry[:, 1] = total + np.cumsum([len(p) // enc.dtype.itemsize for p in packed], dtype=np.int64)
                ids.write(b"".join(packed))
                index.write(entry.tobytes())
                total, count = int(entry[-1, 1]) if len(packed) else total, count + len(packed)
        yield pa.RecordBatch.from_arrays([pa.array([task.partitionId()], pa.int32()), pa.array([name]), pa.array([count]), pa.array([total])],
                                         ["part", "name", "docs", "tokens"])

    fs, path = _files(folder)
    fs.create_dir(path, recursive=True)
    manifest, base = [], 0
    for row in sorted(ordered.mapInArrow(write, PART).collect()):  # one row a part
        if row["docs"]:
            manifest.append({"name": row["name"], "docs": row["docs"], "tokens": row["tokens"], "base": base})
            base += row["tokens"]
    with fs.open_output_stream(f"{path}/manifest.json") as out:
        out.write(json.dumps({"dtype": encoder(tokenizer).dtype.str, "parts": manifest}, indent=1).encode())
    return manifest


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a written corpus: ``id``, ``start`` (ids before it), ``n_tokens`` and ``ids``.

    ``ids`` holds the document's ids as little-endian unsigned 32-bit integers.
    Each task maps one part's file and hands its documents on in bounded batches.
    """
    fs, path = _files(folder)
    with fs.open_input_stream(f"{path}/manifest.json") as f:
        manifest = json.loads(f.read())
    dtype = np.dtype(manifest["dtype"])

    shipping.ensure()

    def read(batches):
        fs, path = _files(folder, local_map=True)
        for batch in batches:
            for part in batch.to_pylist():
                with fs.open_input_file(f"{path}/{part['name']}.docs") as f:
                    entry = np.frombuffer(f.read_buffer(), "<i8").reshape(-1, 2)
                ends = np.concatenate(([0], entry[:, 1]))
                with fs.open_input_file(f"{path}/{part['name']}.ids") as f:
                    for lo, hi in slices(ends, 1 << 22):
                        data = f.read_at(int(ends[hi] - ends[lo]) * dtype.itemsize, int(ends[lo]) * dtype.itemsize)
                        yield _documents(entry[lo:hi, 0], ends[lo:hi + 1], part["base"], np.frombuffer(data, dtype))

    schema = "id long, start long, n_tokens long, ids binary"
    if not manifest["parts"]:
        return spark.createDataFrame([], schema)
    parts = spark.createDataFrame([(p["name"], p["base"]) for p in manifest["parts"]], "name string, base long")
    return parts.repartition(len(manifest["parts"])).mapInArrow(read, schema)


def slices(ends: np.ndarray, size: int):
    """Cut 0..n so that each cut spans about ``size`` units of the running total ``ends``."""
    lo, n = 0, len(ends) - 1
    while lo < n:
        hi = min(n, max(lo + 1, int(np.searchsorted(ends, ends[lo] + size))))
        yield lo, hi
        lo = hi


def _documents(ids: np.ndarray, ends: np.ndarray, base: int, tokens: np.ndarray) -> pa.RecordBatch:
    wide = tokens.astype("<u4")
    offsets = ((ends - ends[0]) * 4).astype(np.int32)
    packed = pa.Array.from_buffers(pa.binary(), len(ids), [None, pa.py_buffer(offsets), pa.py_buffer(wide)])
    return pa.RecordBatch.from_arrays([pa.array(ids, mask=ids == NO_ID), pa.array(ends[:-1] + base), pa.array(np.diff(ends)), packed],
                                      ["id", "start", "n_tokens", "ids"])


def corpus_token_index(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Write all ``documents`` as token files and describe each from what the files hold.

    Per document: its start in the corpus, its number of ids with the end id,
    and the CRC-32 of those ids as little-endian unsigned 32-bit integers.
    """
    folder = scratch_path(spark, f"token-files-{uuid.uuid4().hex}")
    write_token_files(spark.read.parquet(f"{data_dir}/documents.parquet"), folder, tokenizer or default_tokenizer())
    read = read_token_files(spark, folder)
    return read.select(F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
