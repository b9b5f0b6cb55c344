"""Near-duplicate documents: SuperMinHash signatures, banding, verification and union-find grouping.

The steps, each a table that the next one reads:

1. *Sketches.* A document is its set of word shingles. Equal sets share one fingerprint and are one
   node from here on, so thousands of copies cost no more than one text.
2. *Banding.* Nodes whose signatures agree in a whole band meet in a bucket.
3. *Verification.* Each node of a bucket is compared with the bucket's leader, drawn at random, on the
   full shingle sets. So a bucket of any size yields only as many comparisons as it has nodes.
4. *Grouping.* Links join nodes into components.
5. *The strays.* Nodes that share a bucket with a component but are not part of it yet may still be linked
   with some member. Two sets that are linked share one of their least common shingles, so only nodes that
   meet there are compared: texts of one template that differ in what was filled in never do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chandlery.llm.shared import settle
from chandlery.sources import read_table

BANDS, ROWS = 24, 5  # two sets with 80% in common miss each other in all bands once in 14,000 times

_FACTORS = np.array([0xD1342543DE82EF95, 0xC2B2AE3D27D4EB4F, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB,
                     0x8EBC6AF09C88C6E3, 0x589965CC75374CC3, 0x1D8E4E27C47D124F, 0xEB44ACCAB455D165], np.uint64)
_STEPS = np.arange(1, BANDS * ROWS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15 >> 8)
_SHIFTS = tuple(map(np.uint64, (30, 27, 31, 32)))
_MIXERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW = np.uint64(0xFFFFFFFF)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit integers evenly, one to one."""
    x = (x ^ (x >> _SHIFTS[0])) * _MIXERS[0]
    x = (x ^ (x >> _SHIFTS[1])) * _MIXERS[1]
    return x ^ (x >> _SHIFTS[2])


def shingles(text: bytes, size: int = 4) -> np.ndarray:
    """The distinct runs of ``size`` words, as sorted hashes; a shorter text is one run."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashed = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    count = max(1, len(words) - size + 1)
    total = np.full(count, len(words) if len(words) < size else size, np.uint64)
    for k in range(min(size, len(words))):
        total += hashed[k:k + count] * _FACTORS[k % len(_FACTORS)]
    return np.unique(mix(total))


def super_minhash(items: np.ndarray, length: int = BANDS * ROWS) -> np.ndarray:
    """The signature of a set: each item gives every slot a rank, all different; the lowest stays.

    Round ``j`` draws for each item the slot that gets its rank ``j``, as one step of a shuffle. It ends
    as soon as every slot holds a lower rank than the next round could give. Small sets need nearly
    all rounds, so theirs are drawn at once.
    """
    if len(items) < 64:
        rounds = np.arange(length, dtype=np.uint64)
        drawn = mix(items[:, None] + _STEPS[:length])
        slots = (rounds + (((drawn >> _SHIFTS[3]) * (np.uint64(length) - rounds)) >> _SHIFTS[3])).astype(np.intp)
        rows, order = np.arange(len(items)), np.tile(np.arange(length), (len(items), 1))
        for j in range(length):
            chosen = order[rows, slots[:, j]]
            order[rows, slots[:, j]], order[:, j] = order[:, j], chosen
        ranks = np.empty_like(drawn)
        np.put_along_axis(ranks, order, (drawn & _LOW) | (rounds << _SHIFTS[3]), axis=1)
        return ranks.min(axis=0)
    signature, earlier = np.full(length, np.iinfo(np.uint64).max, np.uint64), []
    for j in range(length):
        drawn = mix(items + _STEPS[j])
        slot = j + (((drawn >> _SHIFTS[3]) * np.uint64(length - j)) >> _SHIFTS[3]).astype(np.intp)
        earlier.append(slot)
        for k in range(j - 1, -1, -1):  # what stands in the drawn place after the swaps so far
            slot = np.where(slot == earlier[k], k, slot)
        np.minimum.at(signature, slot, (drawn & _LOW) | np.uint64(j << 32))
        if int(signature.max()) >> 32 <= j:
            break
    return signature


def sketches_of(sets: list[np.ndarray]) -> tuple[list[bytes], np.ndarray]:
    """Fingerprints and band keys of non-empty shingle sets."""
    signatures = np.array([super_minhash(s) for s in sets]).reshape(-1, BANDS, ROWS)
    bands = mix((signatures * _FACTORS[:ROWS]).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64))
    return [s.sum().tobytes() + (s * (s >> _SHIFTS[3])).sum().tobytes() for s in sets], bands.view(np.int64)


def sketch_documents(documents: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and, unless the text has no words, its node and band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles((t.as_py() or "").encode()) for t in batch.column(1)]
            full = [i for i, s in enumerate(sets) if len(s)]
            columns = [[None] * len(sets) for _ in range(2)]
            if full:
                for column, values in zip(columns, sketches_of([sets[i] for i in full])):
                    for i, value in zip(full, values):
                        column[i] = value
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(map(len, sets), pa.int64()), pa.array(columns[0], pa.binary()),
                 pa.array(columns[1], pa.list_(pa.int64()))], ["doc_id", "n_shingles", "node", "bands"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, node binary, bands array<long>")


def verified(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full sets have at least ``percent`` percent of their union in common."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, held = None, None
        for batch in batches:
            keep = []
            for b, text_a, text_b in zip(*(batch.column(c).to_pylist() for c in ("b", "text_a", "text_b"))):
                if b != last:
                    last, held = b, shingles(text_b.encode())
                own = shingles(text_a.encode())
                common = len(np.intersect1d(own, held, assume_unique=True))
                keep.append(100 * common >= percent * (len(own) + len(held) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    with_a = pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
    return (with_a.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(run, "a binary, b binary"))


def components(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node it can reach: ``node``, ``root``.

    Union-find over tables: in turn, each node hands its larger and its smaller neighbours over to the
    smallest one, until all trees are flat. A round costs two joins over the links and the number of
    rounds grows with the logarithm of the longest chain. Minima are aggregated before they are joined
    back, so a node with any number of links is no single task's load.
    """
    def hand_over(edges: DataFrame, larger: bool) -> DataFrame:
        least = edges.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("m", "u"))
        met = edges.join(least, "u")
        moved = met.where(F.col("v") > F.col("u")) if larger else met.where(F.col("v") != F.col("m"))
        moved = moved.select(F.col("v").alias("u"), F.col("m").alias("v"))
        return (moved if larger else moved.union(least.select("u", F.col("m").alias("v")))).distinct()

    state, edges = None, links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v")
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        edges = settle(hand_over(hand_over(both, True), False), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = now


def common_shingles(members: DataFrame, texts: DataFrame, samples: int = 16) -> DataFrame:
    """For each ``group``, the shingles that several of up to ``samples`` members hold, and how many do.

    This only decides in which order shingles are looked at, never which texts are compared in the end.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counted = [np.unique(np.concatenate([shingles(t.encode()) for t in own]), return_counts=True)
                       for own in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([s[n > 1].view(np.int64) for s, n in counted], pa.list_(pa.int64())),
                 pa.array([n[n > 1] for _, n in counted], pa.list_(pa.int64()))], ["group", "common", "holders"])

    sample = members.groupBy("group", F.pmod(F.xxhash64("node"), F.lit(samples)).alias("place")).agg(F.min("node").alias("node"))
    return (sample.join(texts, "node").groupBy("group").agg(F.collect_list("text").alias("texts"))
            .mapInArrow(run, "group binary, common array<long>, holders array<long>"))


def telling_shingles(members: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The shingles by which each member of a ``group`` can be found: ``group``, ``node``, ``root``, ``shingle``, ``short``.

    A group's shingles stand in one order, the least common first. Of two linked sets, the larger misses at
    most ``100 - percent`` percent of itself, the smaller even less. So the two share one among the first of
    each that exceed what may be missed. ``short`` marks the fewer ones that are enough for the smaller set; a
    meeting needs one of them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, common, holders = None, None, None
        for batch in batches:
            found, short = [], []
            for i, (group, text) in enumerate(zip(batch.column("group").to_pylist(), batch.column("text").to_pylist())):
                if group != last:
                    last = group
                    common, holders = (np.append(batch.column(c)[i].values.to_numpy(), 0) for c in ("common", "holders"))
                    common = common.view(np.uint64)
                own = shingles(text.encode())
                at = np.searchsorted(common[:-1], own)
                own = own[np.lexsort((own, np.where(common[at] == own, holders[at], 0)))]
                found.append(own[:len(own) - -(-percent * len(own) // 100) + 1].view(np.int64))
                short.append(len(own) - -(-2 * percent * len(own) // (100 + percent)) + 1)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("group", "node", "root")), pa.array(found, pa.list_(pa.int64())), pa.array(short, pa.int32())],
                ["group", "node", "root", "shingles", "short"])

    return (members.join(texts, "node").join(common_shingles(members, texts), "group")
            .select("group", "node", "root", "text", "common", "holders")
            .mapInArrow(run, "group binary, node binary, root binary, shingles array<long>, short int")
            .select("group", "node", "root", "short", F.posexplode("shingles").alias("place", "shingle"))
            .select("group", "node", "root", "shingle", (F.col("place") < F.col("short")).alias("short")))


def stray_links(members: DataFrame, texts: DataFrame, percent: int, few: int = 32) -> DataFrame:
    """Links between nodes of a ``group`` that have different roots, as ``a``, ``b``.

    Where up to ``few`` nodes meet at a shingle, they are compared pair by pair. Those that meet in larger
    numbers are compared in blocks, which takes fewer rows.
    """
    telling = settle(telling_shingles(members, texts, percent), "telling-shingles")
    meetings = (telling.groupBy("group", "shingle")
                .agg(F.count("*").alias("nodes"), F.max("short").alias("useful"), (F.min("root") != F.max("root")).alias("mixed"))
                .where("useful and mixed").select("group", "shingle", "nodes"))
    met = settle(telling.join(meetings, ["group", "shingle"]), "meetings")

    left, right = (met.where(F.col("nodes") <= few).select("group", "shingle", F.col("node").alias(x), F.col("root").alias(f"root_{x}"),
                                                          F.col("short").alias(f"short_{x}")) for x in "ab")
    pairs = (left.join(right, ["group", "shingle"]).where("a < b and root_a != root_b and (short_a or short_b)")
             .select("a", "b").distinct())
    crowd = met.where(F.col("nodes") > few).select("group", "node", "root").distinct()
    strays = crowd.where(F.col("root") != F.col("group")).select("group", "node")
    return verified(pairs, texts, percent).union(compared_in_blocks(strays, crowd.select("group", "node"), texts, percent))


def compared_in_blocks(strays: DataFrame, members: DataFrame, texts: DataFrame, percent: int, block: int = 64) -> DataFrame:
    """Links between the strays of each group and all its members, as ``a``, ``b``.

    Both sides are packed into blocks of about ``block`` texts, and a row is a pair of blocks. So even a
    large group of texts that nearly match makes few rows, and only true links leave a task.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, others in zip(batch.column(0), batch.column(1)):
                own, others = own.as_py(), others.as_py()
                sets = [shingles(o["text"].encode()) for o in others]
                sizes, everything = np.array(list(map(len, sets))), np.concatenate(sets)
                owner, links = np.repeat(np.arange(len(sets)), sizes), []
                for stray in own:
                    items = shingles(stray["text"].encode())
                    met = items[np.minimum(np.searchsorted(items, everything), len(items) - 1)] == everything
                    common = np.bincount(owner[met], minlength=len(sets))
                    near = np.flatnonzero(100 * common >= percent * (len(items) + sizes - common))
                    links += [(stray["node"], others[k]["node"]) for k in near if others[k]["node"] != stray["node"]]
                yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.binary()) for k in (0, 1)], ["a", "b"])

    blocks = members.groupBy("group").agg(F.ceil(F.count("*") / block).alias("blocks"))

    def packed(side: DataFrame, name: str) -> DataFrame:
        return (side.join(blocks, "group").join(texts, "node")
                .groupBy("group", F.pmod(F.xxhash64("node"), F.col("blocks")).alias(f"{name}_block"))
                .agg(F.collect_list(F.struct("node", "text")).alias(name)))

    return (packed(strays, "own").join(packed(members, "others"), "group").select("own", "others")
            .mapInArrow(run, "a binary, b binary"))


def find_near_duplicates(documents: DataFrame, percent: int = 80) -> DataFrame:
    """One row per document (``doc_id``, ``text``): ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their sets of four-word shingles share at least ``percent`` percent of
    their union; ``component_id`` is the smallest id that links lead to, and that document is kept.
    Texts that are null or have no words are linked with nothing and kept. Rows that repeat an id are
    judged by their own text. A null id is kept only in a group without any other id.
    """
    sketches = settle(sketch_documents(documents), "sketches")
    nodes = (sketches.where("node is not null").groupBy("node")
             .agg(F.min("doc_id").alias("doc_id"), F.any_value("bands").alias("bands")))
    banded = nodes.select("node", "doc_id", F.explode("bands").alias("band"))
    leaders = (banded.groupBy("band").agg(F.count("*").alias("members"),
                                          F.min(F.struct(F.xxhash64("node", "band"), "node"))["node"].alias("leader"))
               .where("members > 1").drop("members"))
    buckets = settle(banded.join(leaders, "band"), "buckets")

    wanted = buckets.groupBy("node").agg(F.any_value("doc_id").alias("doc_id"))
    texts = settle(documents.select("doc_id", "text").join(wanted, "doc_id").select("node", "text")
                   .where("text is not null"), "candidates")

    starred = buckets.where("node != leader").select(F.col("node").alias("a"), F.col("leader").alias("b")).distinct()
    links = settle(verified(starred, texts, percent), "links")
    roots = components(links)

    placed = (buckets.drop("leader", "doc_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    main = (placed.groupBy("band", "root").count().groupBy("band")
            .agg(F.max(F.struct("count", "root"))["root"].alias("main"), F.count("*").alias("groups")).where("groups > 1"))
    split = placed.join(main.drop("groups"), "band")
    strays = split.where("root != main").select(F.col("main").alias("group"), "node", "root").distinct()
    mains = strays.select("group").distinct()
    members = (mains.join(roots, F.col("group") == F.col("root")).select("group", "node", "root")
               .union(mains.select("group", F.col("group").alias("node"), F.col("group").alias("root"))).union(strays).distinct())
    more = settle(stray_links(members, texts, percent), "more-links")
    if not more.isEmpty():
        roots = components(more.union(roots.select(F.col("node").alias("a"), F.col("root").alias("b"))))

    grouped = nodes.select("node", "doc_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    known = grouped.join(smallest, "root").select("node", "component_id", F.lit(True).alias("_grouped"))
    component = F.when(F.col("_grouped"), F.col("component_id")).otherwise(F.col("doc_id"))
    return (sketches.select("doc_id", "n_shingles", "node").join(known, "node", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates every document belongs to, and which one of each group is kept."""
    return find_near_duplicates(read_table(spark, folder, "documents"))


def keep_one_of_each_group(spark: SparkSession, documents: DataFrame, folder: str) -> DataFrame:
    """The documents without near-duplicates of an earlier one, with their own columns.

    Documents without words stay, as do all rows without an id. Rows that repeat an id stay or go together.
    """
    dropped = find_near_duplicates(documents).where(~F.col("kept")).select("doc_id").distinct()
    return documents.join(dropped, "doc_id", "left_anti").select(*documents.columns)
