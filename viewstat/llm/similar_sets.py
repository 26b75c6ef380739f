"""Groups of near-duplicate documents: an exact join on the Jaccard similarity of word n-grams.

Two texts are linked if their sets of ``N``-word shingles have a similarity of at
least ``PERCENT``; groups are what links connect. Nothing is estimated, and no
link between different texts is lost:

* A set that equals another has its answers, so equal sets are one node.
* Shingles are ordered from rare to common. Sets that are similar enough share a
  shingle in the first part of that order, so only these parts are indexed.
* The list of a shingle is split into blocks by set size, and within them the
  positions of a shared shingle bound the overlap. Blocks and pairs that can't
  reach the threshold are skipped.
* In each block one set is the pivot. Every set is first compared with the smallest
  of its pivots, and takes over the group of one it is linked to; then sets are
  compared with pivots of other groups, and last with all sets of other groups. A
  large group of copies so costs one comparison for each member, not for each pair.
* Sets have sketches, of 256 and of ``WIDE`` bits, that give a lower bound of how many shingles
  two sets don't share. Pairs beyond what the threshold allows are never compared.

Words are runs of characters other than blank, tab, line feed, vertical tab, form
feed and return; A to Z count as a to z. Defined results: a text with fewer than
``N`` words is one shingle; a null text or one without words has none and no
links; repeated rows and equal texts are linked; an empty table gives an empty
result; columns named like the added ones are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewstat.llm.arrays import mix, slices, stream, words
from viewstat.operators.graph import connected_components
from viewstat.session import fresh_dir

N = 5
PERCENT = 80
#: Shingles are counted in so many buckets; the order may use counts that are too high.
COUNTERS = 1 << 20
#: Bits of the sketches that decide which pairs are compared in full.
WIDE = 2048
#: A task remembers so many sets that it has listed.
DONE = 1 << 20
#: Keys of texts to read again are sent to every executor if there are at most so many, 16 bytes each.
FEW = 1 << 20
_U = np.uint64
_STEP = 0x9E3779B97F4A7C15


def shingle_sets(texts: pa.Array, n: int = N) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of each text, in ascending order."""
    data, offsets = stream(texts)
    start, _, code = words(data, offsets)
    ends = np.searchsorted(start, offsets)
    joined = np.zeros(max(0, len(code) - n + 1), dtype=_U)
    for i in range(n):
        joined *= _U(_STEP)
        joined += code[i : i + len(joined)]
    joined = mix(joined)
    for a, b in zip(ends[:-1].tolist(), ends[1:].tolist()):
        if b - a >= n:
            yield np.unique(joined[a : b - n + 1])
        elif b > a:
            whole = 0
            for c in code[a:b].tolist():
                whole = (whole * _STEP + c + b - a) % (1 << 64)
            yield mix(np.array([whole], dtype=_U))
        else:
            yield joined[:0]


def node_of(shingles: np.ndarray) -> int:
    """The same number for equal sets; 0 for an empty one."""
    if not len(shingles):
        return 0
    return int(mix(np.array([shingles.sum(dtype=_U) + _U(len(shingles))], dtype=_U)).view(np.int64)[0]) or 1


def sketch(shingles: np.ndarray, bits: int = 256) -> np.ndarray:
    """Whether the number of shingles with each of ``bits`` codes is odd, in numbers of 64 bits.

    A shingle that only one of two sets has changes one bit, so two sketches
    differ in no more bits than there are such shingles.
    """
    odd = np.bincount((shingles & _U(bits - 1)).astype(np.int64), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _table(columns: dict[str, tuple[list, type]]) -> pa.RecordBatch:
    joined = {k: np.concatenate(v) if v else np.zeros(0) for k, (v, _) in columns.items()}
    return pa.RecordBatch.from_arrays([pa.array(joined[k].astype(t)) for k, (_, t) in columns.items()], list(columns))


#: One pass gives two kinds of rows: what is known of each text, and counts of the shingles of a task.
READ = "part int, counts binary, __key bigint, node bigint, n bigint, s0 bigint, s1 bigint, s2 bigint, s3 bigint, wide binary"


def read_sets(docs: DataFrame, text: str = "text") -> DataFrame:
    """For each text the number of its set, its size and its sketch; and how common shingles are."""
    part = COUNTERS // 64
    schema = pa.schema([(c.split()[0], {"int": pa.int32(), "binary": pa.binary()}.get(c.split()[1], pa.int64())) for c in READ.split(", ")])

    def read(batches):
        total = np.zeros(COUNTERS, dtype=np.uint32)
        for batch in slices(batches, text):
            found, seen, wide = [], [], []
            for s in shingle_sets(batch.column(text)):
                wide.append(sketch(s, WIDE).tobytes())
                found.append((node_of(s), len(s), *sketch(s)))
                seen.append(s >> _U(44))
            if found:
                total += np.bincount(np.concatenate(seen).astype(np.int64), minlength=COUNTERS).astype(np.uint32)
            none = [pa.nulls(batch.num_rows, pa.int32()), pa.nulls(batch.num_rows, pa.binary())]
            numbers = np.array(found, dtype=np.int64).reshape(-1, 6).T
            yield pa.RecordBatch.from_arrays([*none, batch.column("__key"), *map(pa.array, numbers), pa.array(wide, pa.binary())], schema=schema)
        counts = [pa.array(range(64), pa.int32()), pa.array([total[i * part : (i + 1) * part].tobytes() for i in range(64)])]
        yield pa.RecordBatch.from_arrays([*counts, *[pa.nulls(64, pa.int64())] * 7, pa.nulls(64, pa.binary())], schema=schema)

    return docs.mapInArrow(read, READ)


def shingle_levels(read: DataFrame) -> np.ndarray:
    """How common the shingles of each bucket are, as the logarithm of their count over all documents."""

    def add(table: pa.Table) -> pa.Table:
        total = sum(np.frombuffer(x.as_py(), np.uint32).astype(np.uint64) for x in table.column("counts"))
        level = np.log2(total + 1).astype(np.uint8)
        return pa.table({"part": table.column("part")[:1], "levels": pa.array([level.tobytes()])})

    counts = read.where("part IS NOT NULL").select("part", "counts")
    found = sorted(counts.groupBy("part").applyInArrow(add, "part int, levels binary").collect())
    return np.frombuffer(b"".join(bytes(x.levels) for x in found), np.uint8) if found else np.zeros(COUNTERS, np.uint8)


def _sizes_match(n: Column, m: Column) -> Column:
    return (100 * F.least(n, m)) >= PERCENT * F.greatest(n, m)


def _can_match(a: str, b: str) -> Column:
    """Whether two sets with a first common shingle at these positions can be similar enough."""
    n, m = F.col(f"{a}.n"), F.col(f"{b}.n")
    shared = F.least(n - F.col(f"{a}.at"), m - F.col(f"{b}.at"))
    return _sizes_match(n, m) & (100 * shared >= PERCENT * (n + m - shared))


def _sketches_match(a: str, b: str) -> Column:
    """Whether the sketches leave room for enough common shingles."""
    differ = sum((F.bit_count(F.col(f"{a}.s{i}").bitwiseXOR(F.col(f"{b}.s{i}"))) for i in range(4)), F.lit(0))
    return (100 + PERCENT) * differ <= (100 - PERCENT) * (F.col(f"{a}.n") + F.col(f"{b}.n"))


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Of the pairs (a, b) those whose sets are similar enough."""
    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("x")).join(pairs, "a")
    other = sets.select(F.col("node").alias("b"), F.col("shingles").alias("y")).join(pairs.select("b").distinct(), "b", "left_semi")

    def compare(batches):
        for batch in batches:
            (x, i), (y, j) = stream(batch.column("x")), stream(batch.column("y"))
            x, y = np.frombuffer(x.tobytes(), _U), np.frombuffer(y.tobytes(), _U)
            good = np.zeros(batch.num_rows, dtype=bool)
            for k in range(batch.num_rows):
                one, other = x[i[k] // 8 : i[k + 1] // 8], y[j[k] // 8 : j[k + 1] // 8]
                merged = np.sort(np.concatenate([one, other]))
                shared = int((merged[1:] == merged[:-1]).sum())
                good[k] = 100 * shared >= PERCENT * (len(merged) - shared)
            yield batch.select(["a", "b"]).filter(pa.array(good))

    return one.join(other, "b").select("a", "b", "x", "y").mapInArrow(compare, "a bigint, b bigint")


def _groups(links: DataFrame) -> DataFrame:
    """(node, part) for every node with a link: nodes joined by links have the same part."""
    edges = links.select(F.col("a").alias("node"), F.col("b").alias("item")).unionByName(links.select(F.col("b").alias("node"), F.col("b").alias("item")))
    return connected_components(edges.select("node"), edges).select("node", F.col("component").alias("part"))


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(``key``, n_shingles, component_id): the smallest key that links lead to."""
    spark = docs.sparkSession
    docs = docs.select(F.col(key).cast("bigint").alias("__key"), text)

    def stored(table: DataFrame, name: str) -> DataFrame:
        path = fresh_dir(spark, name)
        table.write.parquet(path)
        return spark.read.parquet(path)

    read = stored(read_sets(docs, text), "sets")
    described = read.where("part IS NULL").drop("part", "counts")
    levels = spark.sparkContext.broadcast(shingle_levels(read))  # COUNTERS bytes

    def rarest(s: np.ndarray) -> np.ndarray:
        """The shingles of which similar sets share one."""
        first = len(s) - -(-PERCENT * len(s) // 100) + 1
        order = levels.value[(s >> _U(44)).astype(np.int64)].astype(_U) << _U(56) | s >> _U(8)
        return s[np.argsort(order)[:first]] if first < len(s) else s

    def index(batches):
        done: set[int] = set()
        for batch in slices(batches, text):
            out = {"token": ([], np.int64), "node": ([], np.int64), "n": ([], np.int32), "at": ([], np.int32)}
            for s in shingle_sets(batch.column(text)):
                node = node_of(s)
                # a task lists equal sets once, however many copies it reads
                if node == 0 or node in done:
                    continue
                done = done if len(done) < DONE else set()
                done.add(node)
                chosen = rarest(s)
                first = len(chosen)
                for name, x in (("token", chosen.view(np.int64)), ("node", np.full(first, node)), ("n", np.full(first, len(s))), ("at", np.arange(first))):
                    out[name][0].append(x)
            yield _table(out)

    def sets(batches):
        for batch in slices(batches, text):
            found = [(node_of(s), s.tobytes()) for s in shingle_sets(batch.column(text))]
            own = pa.array([node for node, _ in found], pa.int64())
            # of several texts with one key, the one that is meant
            yield pa.RecordBatch.from_arrays([own, pa.array([s for _, s in found], pa.binary())], ["node", "shingles"]).filter(pc.equal(own, batch.column("node")))

    entries = docs.select(text).mapInArrow(index, "token bigint, node bigint, n int, at int")
    everywhere = Window.partitionBy("token")
    shared = entries.withColumns({"least": F.min("node").over(everywhere), "most": F.max("node").over(everywhere)}).where("least < most").drop("least", "most")
    band = F.floor(F.log(F.col("n")) / F.log(F.lit(100 / PERCENT))).cast("int")
    listed = stored(shared.distinct().withColumn("band", band), "lists")
    levels.unpersist()

    first = described.where("node != 0").groupBy("node").agg(F.min("__key").alias("__key"), *[F.first(c).alias(c) for c in ("n", "s0", "s1", "s2", "s3", "wide")])
    first = stored(first.join(listed.select("node").distinct(), "node", "left_semi"), "known")

    # all sets against the pivots of their blocks, the smallest one first
    pivot = listed.groupBy("token", "band").agg(F.min(F.struct("node", "n", "at")).alias("b"))
    near = listed.select("token", "band", F.struct("node", "n", "at").alias("a")).join(pivot, ["token", "band"])
    tried = near.where((F.col("a.node") != F.col("b.node")) & _can_match("a", "b")).select(F.col("a.node").alias("a"), F.col("b.node").alias("b")).distinct()
    x, y = (first.select(F.col("node").alias(end), F.struct("n", "s0", "s1", "s2", "s3").alias(name)) for end, name in (("a", "x"), ("b", "y")))
    tried = stored(tried.join(x, "a").join(y, "b").where(_sketches_match("x", "y")).select("a", "b"), "pivots")

    def likely(pairs: DataFrame) -> DataFrame:
        """Of the pairs (a, b) those whose wide sketches leave room for enough common shingles."""
        for end, size, wide in (("a", "n", "x"), ("b", "m", "y")):
            pairs = pairs.join(first.select(F.col("node").alias(end), F.col("n").alias(size), F.col("wide").alias(wide)), end)

        def compare(batches):
            for batch in batches:
                (x, _), (y, _) = stream(batch.column("x")), stream(batch.column("y"))
                differ = np.bitwise_count(x ^ y).reshape(batch.num_rows, WIDE // 8).sum(axis=1, dtype=np.int64)
                sizes = batch.column("n").to_numpy() + batch.column("m").to_numpy()
                yield batch.select(["a", "b"]).filter(pa.array((100 + PERCENT) * differ <= (100 - PERCENT) * sizes))

        return pairs.select("a", "b", "n", "m", "x", "y").mapInArrow(compare, "a bigint, b bigint")

    def verified(pairs: DataFrame) -> DataFrame:
        """The links among ``pairs``; only sets that occur in a pair are built and moved."""
        ends = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        wanted = stored(first.join(ends, "node", "left_semi").select("node", "__key"), "wanted")
        if wanted.count() <= FEW:
            wanted = F.broadcast(wanted)
        shingles = docs.join(wanted, "__key").select("node", text).mapInArrow(sets, "node bigint, shingles binary")
        return stored(_verified(pairs, stored(shingles, "shingles")), "links")

    def placed(pairs: DataFrame, parts: DataFrame) -> DataFrame:
        """``pairs`` with the groups ``p`` and ``q`` of their ends; a set without links is its own group."""
        for end, name in (("a", "p"), ("b", "q")):
            pairs = pairs.join(parts.select(F.col("node").alias(end), F.col("part").alias(name)), end, "left").withColumn(name, F.coalesce(name, end))
        return pairs

    tried = stored(likely(tried), "likely")
    links = verified(stored(tried.groupBy("a").agg(F.min("b").alias("b")), "pairs"))
    # a set has one link here, to a smaller one: following two of them names nearly all groups, and
    # sets that get different names are only compared once more
    further = links.select(F.col("a").alias("b"), F.col("b").alias("c"))
    parts = stored(links.join(further, "b", "left").select(F.col("a").alias("node"), F.coalesce("c", "b").alias("part")), "groups")
    apart = placed(tried.join(links, ["a", "b"], "left_anti"), parts).where("p != q")
    links = links.unionByName(verified(stored(apart.select("a", "b"), "pairs")))
    parts = stored(_groups(links), "groups")

    # what is left: sets of different groups
    split = listed.join(parts, "node", "left").withColumn("part", F.coalesce("part", "node"))
    open_lists = split.groupBy("token").agg(F.min("part").alias("p"), F.max("part").alias("q")).where("p < q").select("token")
    split = split.join(open_lists, "token").join(first.drop("__key", "n", "wide"), "node").select("token", "band", F.struct("node", "n", "at", "part", "s0", "s1", "s2", "s3").alias("a"))
    other = split.select("token", F.explode(F.array(F.col("band"), F.col("band") + 1)).alias("band"), (F.col("band")).alias("own"), F.col("a").alias("b"))
    rest = split.join(other, ["token", "band"]).where((F.col("a.part") != F.col("b.part")) & ((F.col("own") != F.col("band")) | (F.col("a.node") < F.col("b.node"))) & _can_match("a", "b") & _sketches_match("a", "b"))
    pairs = rest.select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")).distinct()
    more = verified(stored(likely(pairs), "pairs"))
    if not more.isEmpty():
        parts = stored(_groups(links.unionByName(more)), "groups")

    found = described.join(parts, "node", "left").withColumn("part", F.coalesce("part", "node"))
    least = found.where("node != 0").groupBy("part").agg(F.min("__key").alias("component_id"))
    return found.join(least, "part", "left").select(F.col("__key").alias(key), F.col("n").alias("n_shingles"), F.coalesce("component_id", "__key").alias("component_id"))


def run_similar_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document."""
    return similar_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
