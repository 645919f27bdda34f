"""Exact similarity join of documents on their word n-grams.

Two documents link when their sets of n-grams have a Jaccard similarity of at
least ``percent`` / 100. The join finds the classes of linked documents:

1. Sets fall into bands by size, so that linked sets lie in one band or in
   neighbouring ones. A band allows at most d differences, and each set is cut
   into more than d parts by hash value, so two linked sets share a whole part. A
   part's content names a tile; only tiles that several sets share go on.
2. Within a tile, hashed bitmaps of the sets are compared. An element that only
   one of two sets has flips one bit, so the bits in which their maps differ
   bound the difference from below and the overlap from above. Maps grow with
   their sets, so they tell long texts apart as well as short ones.
3. What passes is settled by intersecting sorted arrays. Each task returns only
   links that connect its sets, at most one fewer than it has sets.

Steps 2 and 3 run three times. The first two try each set with its nearest
earlier one alone, which connects most of a group of near copies. The third
settles every pair that is still in different classes: sets that such pairs
connect travel together, once for each such company however many tiles it
shares. So no link is lost, and no row stands for a pair of a large group.
"""

from __future__ import annotations

import bisect

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow import shipping
from changeflow.llm import repeats
from changeflow.llm.components import components, save
from changeflow.llm.encoding import forget_words
from changeflow.llm.hashing import mix, shingle_hashes, text_buffer

#: 64-bit words of the smallest bitmap, text hashed at once.
MAP_WORDS, BATCH_BYTES = 8, 2 << 20
#: Sets of a tile that are compared at once, and their n-grams.
BLOCK, BLOCK_GRAMS = 4096, 1 << 21
SETS = "id long, grams int, part long, tiles array<long>, map binary, members binary"
NEAREST = "a long, b long, differ int"
COMPANIES = "company long, part long"
LINKS = "a long, b long"


class Bands:
    """Size bands for a similarity of ``percent`` / 100, and how many differences each allows."""

    def __init__(self, percent: int):
        self.percent, self.low, self.edges = percent, [1], {}
        while self.low[-1] < 1 << 40:
            self.low.append(max(self.low[-1] + 1, -(-self.low[-1] * 100 // percent)))

    def differences(self, total: int) -> int:
        """The most elements that only one of two linked sets has, for sizes that sum to ``total``."""
        return total * (100 - self.percent) // (100 + self.percent)

    def parts(self, band: int) -> tuple[int, int]:
        """How many parts the sets of a band are cut into, and how many of them may be empty.

        Empty parts are alike in any two sets and tell nothing. With as many
        parts to spare, two linked sets share one that is not empty, unless
        both have more empty ones; such sets are rare and keep them.
        """
        parts = self.differences(2 * (self.low[band + 1] - 1)) + 1
        spare = 1 + int(3 * parts * np.exp(-self.low[band] / parts))
        return parts + spare, spare

    def tiles(self, members: np.ndarray) -> np.ndarray:
        """The tile keys of one set, given as sorted distinct hashes."""
        band = bisect.bisect_right(self.low, len(members)) - 1
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(members))))
        found = []
        for b in (band, band + 1):
            parts, spare = self.parts(b)
            if parts not in self.edges:
                self.edges[parts] = np.array([k * (1 << 64) // parts for k in range(parts)], np.uint64)
            cut = np.append(np.searchsorted(members, self.edges[parts]), len(members))
            name = mix(np.arange(parts, dtype=np.uint64) + np.uint64(b << 40))
            keys = mix((sums[cut[1:]] - sums[cut[:-1]]) ^ name)
            full = cut[1:] > cut[:-1]
            found.append(keys[full] if np.count_nonzero(~full) <= spare else keys)
        return np.concatenate(found)


def bitmap(members: np.ndarray) -> bytes:
    """Each element flips one bit. A map has two bits an element or more; its size is a power of two."""
    bits = max(64 * MAP_WORDS, 1 << (2 * len(members) - 1).bit_length())
    flips = np.bincount((members & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(flips.astype(bool)).tobytes()


def _folded(maps: list[bytes]) -> np.ndarray:
    """Maps as rows of 64-bit words, the greater ones folded to the size of the least."""
    words = min(map(len, maps)) // 8
    return np.stack([np.bitwise_xor.reduce(np.frombuffer(m, np.uint64).reshape(-1, words), axis=0) for m in maps])


class _Sets:
    """The distinct n-gram sets of one batch."""

    def __init__(self, texts: pa.ChunkedArray, words: int, bands: Bands):
        forget_words()
        grams, bounds = shingle_hashes(*text_buffer(texts), words)
        self.name, self.size, self.members, self.tiles, seen = [], [], {}, {}, set()
        for k, (lo, hi) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)):
            members = np.unique(grams[lo:hi])
            # the sum of well-mixed members names the set
            name = int(mix(np.array([mix(members ^ np.uint64(0x5BD1E995)).sum(dtype=np.uint64)]))[0].astype(np.int64)) if len(members) else None
            self.name.append(name)
            self.size.append(len(members))
            if name is not None and name not in seen:
                seen.add(name)
                self.members[k], self.tiles[k] = members, bands.tiles(members)

    def keys(self) -> tuple[np.ndarray, np.ndarray]:
        if not self.tiles:
            return np.zeros(0, np.uint64), np.zeros(0, bool)
        keys, count = np.unique(np.concatenate([np.unique(t) for t in self.tiles.values()]), return_counts=True)
        return keys, count > 1


class _Rivals:
    """Sets that are compared with each other, and the classes they are in."""

    def __init__(self, rows: pa.Table, maps: list[bytes], percent: int):
        self.name, self.size = rows["part"].to_numpy(), rows["grams"].to_numpy().astype(np.int64)
        self.root, self.percent = rows["root"].to_numpy().copy(), percent
        self.side = rows["side"].to_numpy() if "side" in rows.column_names else np.full(len(maps), -1)
        self.maps = _folded(maps)

    def close(self):
        """Pairs of a set and an earlier one in another class that may link, and how many bits differ, slice by slice."""
        n, words = self.maps.shape
        short = np.bitwise_xor.reduce(self.maps.reshape(n, -1, MAP_WORDS), axis=1)
        for lo in range(0, n, 256):
            rows, hi = slice(lo, lo + 256), min(n, lo + 256)
            limit = (self.size[rows, None] + self.size[None, :hi]) * (100 - self.percent) // (100 + self.percent)
            differ = sum(np.bitwise_count(short[rows, None, w] ^ short[None, :hi, w]).astype(np.int32) for w in range(MAP_WORDS))
            fit = (differ <= limit) & (self.root[rows, None] != self.root[None, :hi])
            fit &= (self.side[rows, None] != self.side[None, :hi]) | (self.side[rows, None] < 0)
            i, j = np.nonzero(np.tril(fit, lo - 1))
            differ, limit = differ[i, j], limit[i, j]
            i += lo
            if words > MAP_WORDS:
                step = max(1, (1 << 20) // words)
                for k in range(0, len(i), step):
                    differ[k:k + step] = np.bitwise_count(self.maps[i[k:k + step]] ^ self.maps[j[k:k + step]]).sum(1, dtype=np.int32)
                fit = differ <= limit
                i, j, differ = i[fit], j[fit], differ[fit]
            if len(i):
                yield i, j, differ


def _each(key: str, compare, schema: str):
    """Apply ``compare`` to the rows of each key; rows arrive sorted by it."""
    names = [c.split()[0] for c in schema.split(", ")]

    def found(table: pa.Table, cuts: list[int]):
        parts = [p for lo, hi in zip(cuts, cuts[1:]) if hi - lo > 1 for p in compare(table.slice(lo, hi - lo))]
        if parts:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*parts)], names)

    def run(batches):
        rest = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([rest, table]).combine_chunks() if rest is not None else table
            keys = table[key].to_numpy()
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist()]
            yield from found(table, cuts)
            rest = table.slice(cuts[-1])
        if rest is not None:
            yield from found(rest, [0, len(rest)])

    return run


def _nearest(percent: int):
    """Each set's nearest earlier one in another class."""

    def compare(rows: pa.Table):
        sets = _Rivals(rows, rows["map"].to_pylist(), percent)
        for i, j, differ in sets.close():
            order = np.lexsort((differ, i))
            first = order[np.diff(i[order], prepend=-1) > 0]
            yield sets.name[j[first]], sets.name[i[first]], differ[first]

    return _each("meeting", compare, NEAREST)


def _companies(percent: int):
    """The sets that pairs which may link connect, under a name made from all of them."""

    def compare(rows: pa.Table):
        sets = _Rivals(rows, rows["map"].to_pylist(), percent)
        label = np.arange(len(sets.name))
        for i, j, _ in sets.close():
            while (apart := label[i] != label[j]).any():
                a, b = label[i[apart]], label[j[apart]]
                up = np.arange(len(label))
                np.minimum.at(up, np.maximum(a, b), np.minimum(a, b))
                while (up[up] != up).any():
                    up = up[up]
                label = up[label]
        names = np.zeros(len(label), np.uint64)
        np.add.at(names, label, mix(sets.name.view(np.uint64) ^ np.uint64(0x5BD1E995)))
        some = np.bincount(label, minlength=len(label))[label] > 1
        yield names[label[some]].view(np.int64), sets.name[some]

    return _each("meeting", compare, COMPANIES)


def _links(percent: int):
    """Links between the sets of a company that connect all whose similarity is as asked for."""

    def compare(rows: pa.Table):
        members = [np.frombuffer(m.as_buffer(), np.uint64) for m in rows["members"]]
        sets = _Rivals(rows, [bitmap(m) for m in members], percent)
        left, right = [], []
        for i, j, _ in sets.close():
            cuts = [0, *(np.flatnonzero(np.diff(i)) + 1).tolist(), len(i)]
            for lo, hi in zip(cuts, cuts[1:]):
                me, others = i[lo], j[lo:hi]
                others = others[sets.root[others] != sets.root[me]]
                if not len(others):
                    continue
                theirs, mine = np.concatenate([members[k] for k in others]), members[me]
                same = mine[np.minimum(np.searchsorted(mine, theirs), len(mine) - 1)] == theirs
                starts = np.cumsum(sets.size[others]) - sets.size[others]
                shared = np.add.reduceat(same, starts, dtype=np.int64)
                others = others[100 * shared >= percent * (sets.size[me] + sets.size[others] - shared)]
                classes, first = np.unique(sets.root[others], return_index=True)
                left += [sets.name[me]] * len(first)
                right += sets.name[others[first]].tolist()
                sets.root[np.isin(sets.root, classes)] = sets.root[me]
        yield np.array(left, np.int64), np.array(right, np.int64)

    return _each("company", compare, LINKS)


def _with_roots(sets: DataFrame, roots: DataFrame | None) -> DataFrame:
    if roots is None:
        return sets.withColumn("root", F.col("part"))
    return sets.join(roots.withColumnRenamed("node", "part"), "part", "left").withColumn("root", F.coalesce("root", "part"))


def _meetings(tiles: DataFrame, roots: DataFrame | None) -> DataFrame:
    """The sets of each tile that has several classes, sorted by ``meeting``.

    A large tile is dealt into blocks. Without ``roots`` each block meets
    itself alone, with them each two blocks of the tile meet.
    """
    tiles = _with_roots(tiles, roots)
    blocks = F.ceil(F.greatest(F.count("*") / BLOCK, F.sum("grams") / BLOCK_GRAMS)).cast("int").alias("blocks")
    sizes = tiles.groupBy("tile").agg(blocks, F.min("root").alias("lo"), F.max("root").alias("hi"))
    tiles = tiles.join(sizes.where("lo <> hi").drop("lo", "hi"), "tile").withColumn("own", F.pmod(F.xxhash64("tile", "part"), "blocks").cast("int"))
    tiles = tiles.withColumn("other", F.col("own") if roots is None else F.explode(F.expr("sequence(0, blocks - 1)")))
    # where a block meets itself, every pair counts; where it meets another, only pairs across the two
    side = F.when(F.col("own") == F.col("other"), -1).otherwise(F.col("own")).alias("side")
    meeting = F.xxhash64("tile", F.least("own", "other"), F.greatest("own", "other")).alias("meeting")
    return tiles.select(meeting, "part", "grams", "map", "root", side).repartition("meeting").sortWithinPartitions("meeting", "part")


def _distinct_tiles(sets: DataFrame) -> DataFrame:
    """The members of each tile. Near copies share many tiles; of tiles with the same members one is enough."""
    shared = sets.where("tiles is not null")
    tiles = shared.select(F.explode("tiles").alias("tile"), "part").distinct()
    content = [F.bit_xor(F.xxhash64("part", F.lit(k))).alias(f"content{k}") for k in range(2)]
    groups = tiles.groupBy("tile").agg(F.count("*").alias("n"), *content).where("n > 1")
    chosen = groups.groupBy("n", "content0", "content1").agg(F.min("tile").alias("tile")).select("tile")
    maps = shared.select("part", "grams", "map").dropDuplicates(["part"])
    return tiles.join(chosen, "tile").join(maps, "part")


def _settle(companies: DataFrame, members: DataFrame, roots: DataFrame | None, percent: int) -> DataFrame:
    """Links between the sets of each company."""
    rows = _with_roots(companies, roots).join(members, "part").select("company", "part", "root", "grams", "members")
    return rows.repartition("company").sortWithinPartitions("company", "part").mapInArrow(_links(percent), LINKS)


def _classes(tiles: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """The root of each set that links with others."""
    roots = None
    for step in (_nearest, _nearest, _companies):
        meetings = _meetings(tiles, roots)
        if step is _nearest:
            pairs = meetings.mapInArrow(_nearest(percent), NEAREST).groupBy("b").agg(F.min_by("a", F.struct("differ", "a")).alias("a"))
            companies = pairs.select(F.xxhash64("a", "b").alias("company"), F.explode(F.array("a", "b")).alias("part"))
        else:
            companies = meetings.mapInArrow(_companies(percent), COMPANIES).distinct()
        # written first: followed by more Python in one stage, each task would hold two worker processes
        links = save(_settle(companies, members, roots, percent), "links")
        roots = components(links if roots is None else links.unionByName(roots.toDF("a", "b")))
    return roots


def similarity_classes(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``grams`` (distinct n-grams) and ``class_id``.

    The class is the least id that links reach. Words are runs of bytes other
    than ASCII white space, A-Z in lower case; a text with fewer than ``words``
    of them has one n-gram, its whole sequence. A text without words, or null,
    has none and is a class by itself. Copies link. Repeated ids stay rows of
    their own; a null id stays null and names no class. Equality of n-grams and
    of whole sets is that of 64-bit hashes.
    """
    shipping.ensure()
    bands = Bands(percent)
    batches, _ = repeats.in_batches(docs, {"id": id_col, "text": text_col}, text_col, BATCH_BYTES)
    by_batch = batches.withColumn("id", F.col("id").cast("long")).groupBy("batch")
    spans = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def tile_keys(rows: pa.Table) -> pa.Table:
        return repeats.pack_keys(rows["batch"][0].as_py(), 1, _Sets(rows["text"], words, bands).keys()[0], spans)

    def shared(rows: pa.Table, answers: pa.Table) -> pa.Table:
        sets = _Sets(rows["text"], words, bands)
        keys, twice = sets.keys()
        known = twice | repeats.repeated_flags(keys, answers, 1, spans)
        n = rows.num_rows
        tiles, maps, members = [None] * n, [None] * n, [None] * n
        for k, own in sets.tiles.items():
            own = own[known[np.searchsorted(keys, own)]]
            if len(own):
                tiles[k], maps[k], members[k] = own.view(np.int64), bitmap(sets.members[k]), sets.members[k].tobytes()
        return pa.table({"id": rows["id"], "grams": pa.array(sets.size, pa.int32()), "part": pa.array(sets.name, pa.int64()),
                         "tiles": pa.array(tiles, pa.list_(pa.int64())), "map": pa.array(maps, pa.binary()), "members": pa.array(members, pa.binary())})

    answers = repeats.find_repeated(by_batch.applyInArrow(tile_keys, repeats.KEYS), spans)
    sets = save(by_batch.cogroup(answers.groupBy("batch")).applyInArrow(shared, SETS), "gram-sets")
    members = sets.where("members is not null").select("part", "grams", "members").dropDuplicates(["part"])
    roots = _classes(save(_distinct_tiles(sets), "tiles"), members, percent)
    named = sets.select("id", "grams", "part").join(roots.withColumnRenamed("node", "part"), "part", "left")
    named = named.withColumn("root", F.coalesce("root", "part"))
    least = named.where("root is not null").groupBy("root").agg(F.min("id").alias("class_id"))
    return named.join(least, "root", "left").select("id", "grams", F.coalesce("class_id", "id").alias("class_id"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of ``documents`` that share nine tenths of their three-word runs."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = similarity_classes(docs, words=3, percent=90)
    return found.select(F.col("id").alias("doc_id"), F.col("grams").cast("long").alias("n_shingles"), F.col("class_id").alias("component_id"))
