"""Near-duplicate texts: Jaccard similarity of word shingles, with adaptive multi-match prefixes.

Two similar sets share some of their rarest members, so each text is first looked
at through its rarest shingles, its prefix. The longer the prefix, the more of it
must be shared; texts that share less are set aside. The others form groups of
similar size that no link leaves. Inside a group, texts that would have many
candidates get a longer prefix and must share as many more of its shingles before
a pair is verified. Only links that connect something new are verified and kept,
so a large group of copies costs no pair of every two.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pawgrid.llm.common import collect_blocks, materialize, read, share, small_batches
from pawgrid.llm.components import components
from pawgrid.llm.words import WHITE_SPACE, bounds, mix, stretches
from pawgrid.operators.common import broadcast_checked

SHINGLE_WORDS, SIMILARITY = 3, 90
#: A text with more candidates than this needs one more shared shingle, up to the most.
CANDIDATES, MOST_MATCHES = 32, 4
#: Texts of a group in one block, and shingles that they have together; larger groups are dealt to several.
BLOCK, BLOCK_SHINGLES = 2000, 1_000_000
#: Texts of a large group, on average, that each of its blocks sees.
SEEN_BY_ALL = 20
#: Width of a size band, in steps of the largest size ratio of linked sets.
BAND_STEPS = 2
#: Bytes of a block in which counts are added up.
COUNT_BLOCK = 1 << 16
#: Rows up to which small key tables are broadcast.
BROADCAST_ROWS = 1_000_000


def shingle_sets(texts: pd.Series, width: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's shingles; a text with fewer words has its whole sequence as one."""
    parts = [(s.text, s.words()) for s in stretches(texts, WHITE_SPACE)]
    if not parts:
        return
    words, start = np.concatenate([p[1] for p in parts]), bounds(np.concatenate([p[0] for p in parts]), len(texts))
    for a, b in zip(start[:-1], start[1:]):
        n = min(width, b - a)
        if not n:
            yield words[:0]
            continue
        h = np.full(b - a - n + 1, n, dtype=np.uint64)
        for k in range(n):
            h = mix(h * np.uint64(31) + words[a + k: b - n + 1 + k])
        yield np.unique(h)


def prefix_length(size: int, similarity: int, matches: int = 1) -> int:
    """Rarest members of a set of ``size`` of which any similar set shares at least ``matches``."""
    return min(size, size - -(-size * similarity // 100) + matches)


def prefix_matches(size: int, similarity: int) -> int:
    """Shared members that the prefixes of two sets must have, the smaller one being of ``size``."""
    return 1 + (size - -(-size * similarity // 100)) // 2


def _slot_counts(df: DataFrame, hashes: Callable[[pd.DataFrame], Iterator[np.ndarray]], bits: int,
                 bitmap: bool = False) -> np.ndarray:
    """How many rows have a hash in each of 2^``bits`` slots, up to 255; as a ``bitmap``, where it is two or more.

    There is one table of counts for each core, not for each partition, so what
    is shuffled does not grow with their number. The tables are added in blocks.
    """
    small_batches(df.sparkSession)
    block = min(COUNT_BLOCK, 1 << bits)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(1 << bits, dtype=np.uint8)
        for batch in batches:
            for h in hashes(batch):
                slots = h >> np.uint64(64 - bits)
                counts[slots] += counts[slots] < 255
        blocks = counts.reshape(-1, block)
        used = np.flatnonzero(blocks.any(axis=1))
        for part in np.array_split(used, len(used) // 64 + 1):
            yield pd.DataFrame({"block": part, "counts": [blocks[i].tobytes() for i in part]})

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        total = np.zeros(block, dtype=np.uint16)
        for counts in rows["counts"]:
            np.minimum(total + np.frombuffer(counts, dtype=np.uint8), 255, out=total)
        packed = np.packbits(total > 1) if bitmap else total.astype(np.uint8)
        return pd.DataFrame({"block": rows["block"].iloc[:1], "counts": [packed.tobytes()]})

    tables = df.coalesce(df.sparkSession.sparkContext.defaultParallelism).mapInPandas(count, "block long, counts binary")
    out = np.zeros(((1 << bits) // block, block // 8 if bitmap else block), dtype=np.uint8)
    for i, counts in collect_blocks(tables.groupBy("block").applyInPandas(add, "block long, counts binary")):
        out[i] = np.frombuffer(counts, dtype=np.uint8)
    return out.ravel()


def _table_bits(rows: int, each: int) -> int:
    """Size of a table of counts, as a power of two, for so many rows with about 2^``each`` slots a row."""
    return int(np.clip(np.ceil(np.log2(rows + 1)) + each, 16, 26))


def duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """Per row: doc_id, n_shingles and component_id, the smallest doc_id reachable over links.

    Texts are linked when they share at least ``similarity`` per cent of the
    shingles that either has. Null and empty texts have no shingles and no
    links. Rows that repeat an id give a row each; other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    load = share(spark, _slot_counts(docs.select("text"), lambda batch: shingle_sets(batch["text"], width),
                                     _table_bits(docs.count(), 6)))

    def prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = load()
        shift = np.uint64(64 - int(np.log2(len(counts))))
        for batch in batches:
            rows = []
            for s in shingle_sets(batch["text"], width):
                n = prefix_length(len(s), similarity, prefix_matches(len(s), similarity))
                rarest = s[np.lexsort((s, counts[s >> shift]))[:n]] if len(s) else s
                rows.append((len(s), int(mix(s).sum().astype(np.int64)) if len(s) else None, rarest.astype(np.int64)))
            out = pd.DataFrame(rows, columns=["n_shingles", "key", "prefix"]).astype({"key": "Int64"})
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out

    sets = materialize(docs.mapInPandas(prefixes, "doc_id long, n_shingles long, key long, prefix array<long>"))

    # Texts with equal sets are one class, named by its smallest id. Prefixes stay where they were written.
    classes = materialize(sets.filter("n_shingles > 0 and doc_id is not null").groupBy("key", "n_shingles").agg(
        F.min("doc_id").alias("doc_id")))
    named = sets.join(broadcast_checked(classes.select("doc_id", "key"), BROADCAST_ROWS), ["doc_id", "key"], "left_semi")
    # Most prefix members stand in no other prefix. A bitmap tells nearly all of them before anything is shuffled.
    bits = _table_bits(classes.count(), 8)
    load_met = share(spark, _slot_counts(named.select("prefix"), lambda batch: (
        p.astype(np.uint64) for p in batch["prefix"]), bits, bitmap=True))

    @F.pandas_udf("array<long>")
    def met_elsewhere(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        bitmap = load_met()
        for prefixes in batches:
            slots = [p.astype(np.uint64) >> np.uint64(64 - bits) for p in prefixes]
            yield pd.Series([p[(bitmap[s >> np.uint64(3)] >> (7 - (s & np.uint64(7))).astype(np.uint8)) & 1 > 0]
                             for p, s in zip(prefixes, slots)], dtype=object)

    # Linked sets differ little in size, so they share a size band; those near its upper end are in the next one too.
    # Groups form within a band, so texts of different sizes never chain them together.
    steps = F.log("n_shingles") / (1.0001 * float(np.log(100 / similarity)))
    bands = F.array_distinct(F.array(F.floor(steps / BAND_STEPS), F.floor((steps + 1) / BAND_STEPS)))
    node = F.xxhash64("doc_id", "band").alias("node")
    # Dealt by token once: the grouping and the join both work on these partitions.
    tokens = named.select("doc_id", "n_shingles", F.explode(met_elsewhere("prefix")).alias("token")
                          ).repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "token")
    shared = tokens.select("token", "doc_id", F.explode(bands).alias("band")).groupBy("token", "band").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).filter("low < high").groupBy("token").agg(
            F.collect_set("band").alias("shared"))
    # A smaller set's prefix shares this many members with that of any set it is linked with.
    apart = 100 - similarity
    needed = F.expr(f"1 + (n_shingles - n_shingles * {apart} div 100) * {apart} div 200").alias("needed")
    met = materialize(tokens.join(shared.hint("merge"), "token").select(
        "doc_id", needed, "token", F.explode(F.array_intersect(bands, "shared")).alias("band")).select(
            node, "needed", F.xxhash64("token", "band").alias("place")))
    # A text that shares too few of its prefix with all others together has no link.
    enough = met.groupBy("node").agg(F.count("*").alias("n"), F.first("needed").alias("least")).filter(
        "n >= least").select("node")
    met = materialize(met.join(enough, "node", "left_semi").select("node", "place"))
    low = met.groupBy("place").agg(F.min("node").alias("low"))
    groups = components(met.join(low, "place").select(F.col("node").alias("a"), F.col("low").alias("b")))
    members = materialize(classes.select("doc_id", "n_shingles", F.explode(bands).alias("band")).select(
        "doc_id", "n_shingles", node).distinct().join(groups, "node").drop("node"))
    linked = components(_links(docs, members, width, similarity))

    found = classes.join(broadcast_checked(linked, BROADCAST_ROWS), F.col("doc_id") == F.col("node"), "left").select(
        "key", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
    return (sets.drop("prefix").join(found, ["key", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def _links(docs: DataFrame, members: DataFrame, width: int, similarity: int) -> DataFrame:
    """Links (a, b) that connect the texts of each group; ``members`` has doc_id, n_shingles and component.

    A large group is dealt to blocks. First each block is linked by itself,
    together with a few texts that all blocks of the group see. What that leaves
    outside the group's largest part then meets all other blocks; the largest
    part, already connected, is not compared with itself again.
    """
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES)).cast("int")
    sized = members.join(members.groupBy("component").agg(blocks.alias("blocks"), F.count("*").alias("n")), "component")
    own = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    everywhere = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("n")) < SEEN_BY_ALL
    cells = F.when(everywhere, F.sequence(F.lit(0), F.col("blocks") - 1)).otherwise(F.array(own))
    first = materialize(_compare(docs, sized.select(
        "doc_id", "component", F.lit(None).cast("long").alias("part"), F.explode(cells).alias("i"), F.lit(0).alias("j")),
        width, similarity))

    large = materialize(sized.filter("blocks > 1").select("doc_id", "n_shingles", "component"))
    if large.isEmpty():
        return first
    parts = components(first).withColumnRenamed("component", "part")
    large = materialize(large.join(parts, F.col("doc_id") == F.col("node"), "left").select(
        "doc_id", "n_shingles", "component", F.coalesce("part", "doc_id").alias("part")))
    largest = large.groupBy("component", "part").count().groupBy("component").agg(
        F.max_by("part", F.struct("count", "part")).alias("largest"))
    split = large.join(largest, "component").withColumn("outside", F.col("part") != F.col("largest"))
    counts = split.groupBy("component", "outside").agg(blocks.alias("blocks")).groupBy("component").agg(
        F.coalesce(F.max(F.when(F.col("outside"), F.col("blocks"))), F.lit(0)).alias("outer"),
        F.max(F.when(~F.col("outside"), F.col("blocks"))).alias("inner")).filter("outer > 0")
    # Blocks 0 to outer - 1 hold the texts outside and meet every block; the others meet only those.
    hashed = F.xxhash64("doc_id", F.lit(2))
    block = F.when(F.col("outside"), F.pmod(hashed, F.col("outer"))).otherwise(
        F.col("outer") + F.pmod(hashed, F.col("inner"))).cast("int")
    partners = F.when(F.col("outside"), F.col("outer") + F.col("inner")).otherwise(F.col("outer"))
    met = split.join(counts, "component").withColumn("block", block).withColumn(
        "other", F.explode(F.sequence(F.lit(0), partners - 1)))
    return first.unionByName(_compare(docs, met.select(
        "doc_id", "component", "part", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j")),
        width, similarity))


def _compare(docs: DataFrame, cells: DataFrame, width: int, similarity: int) -> DataFrame:
    """Links between the texts of each cell (component, i, j); texts of one known ``part`` are connected already."""
    texts = docs.join(broadcast_checked(cells, BROADCAST_ROWS), "doc_id")

    def link(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("doc_id").sort_values("doc_id")
        ids = rows["doc_id"].to_numpy()
        found = connect(list(shingle_sets(rows["text"], width)), similarity, rows["part"].fillna(rows["doc_id"]).to_numpy())
        return pd.DataFrame({"a": ids[[a for a, _ in found]], "b": ids[[b for _, b in found]]}, dtype="int64")

    return texts.groupBy("component", "i", "j").applyInPandas(link, "a long, b long")


def connect(sets: list[np.ndarray], similarity: int, parts: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links between similar sets, enough to connect all that are connected; sets of one part are so already."""
    if len(sets) < 2:
        return []
    members, at, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    start = np.cumsum([0, *map(len, sets)])
    prefixes, matches = [], np.ones(len(sets), dtype=np.int64)
    for i, s in enumerate(sets):
        own = at[start[i]: start[i + 1]]
        own = own[np.argsort(uses[own], kind="stable")]  # ties keep the order of the hashes
        while matches[i] < MOST_MATCHES and uses[own[:prefix_length(len(s), similarity, matches[i])]].sum() > (
                CANDIDATES * matches[i] * prefix_length(len(s), similarity, matches[i])):
            matches[i] += 1
        prefixes.append(own[:prefix_length(len(s), similarity, matches[i])])
    holders = np.repeat(np.arange(len(sets)), [len(p) for p in prefixes])
    flat = np.concatenate(prefixes)
    order = np.argsort(flat, kind="stable")
    holders, begin = holders[order], np.searchsorted(flat[order], np.arange(len(members) + 1))

    root = np.arange(len(sets)) if parts is None else np.unique(parts, return_inverse=True)[1]
    size = np.array([len(s) for s in sets])
    found = []
    for i in range(1, len(sets)):
        shared = np.bincount(np.concatenate([holders[begin[t]: begin[t + 1]] for t in prefixes[i]]),
                             minlength=len(sets))[:i]
        fits = (shared >= np.minimum(np.minimum(matches[:i], matches[i]), size[i])) & (
            100 * np.minimum(size[:i], size[i]) >= similarity * np.maximum(size[:i], size[i]))
        for j in np.flatnonzero(fits)[np.argsort(-shared[fits], kind="stable")]:
            if root[i] == root[j]:
                continue
            both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * both >= similarity * (size[i] + size[j] - both):
                found.append((i, int(j)))
                root[root == root[i]] = root[j]
    return found


def near_duplicates_job(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents linked by nine tenths of their three-word shingles."""
    return duplicates(read(spark, root, "documents"))
