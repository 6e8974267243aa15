"""Exact near-duplicate join of shingle sets in the metric space of Jaccard distances.

Sets are near if at most a fifth of their union is not shared, a distance of 0.2.
Jaccard distances keep the triangle inequality, so pivots can divide the work:

1. Every shingle is a small pivot of its own, and sets that hold it lie around it. Two near sets
   share one of their rarest shingles, so each set visits the regions of its rarest ones only.
2. A region takes the least of its sets as name; regions of one name are one. There, small bitmaps give lower
   bounds of the distances, and sets that are near no other leave before any text moves.
3. In a small region, distances to a first pivot tell which sets have to be compared.
4. A large region chooses more pivots. Each set goes to the nearest one, and also
   to those whose region may hold a near set of it. The new regions are joined in the same way.

Only links that connect something new are kept, and regions whose sets are all connected are done.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.llm.common import read_rows, text_bytes, written
from streamlens.llm.graph import components

WORDS = 5  # of a shingle
PERCENT = 80  # least share of the union that near sets have in common
REACH = 1 - PERCENT / 100
SLACK = 1e-9  # above the rounding error of a distance
FREQUENT_DOCS, FREQUENT = 100, 100_000  # so many shingles, found in more documents than that, sort behind all others
SMALL_SETS, SMALL_WORDS = 4096, 8_000_000  # a region up to this size is joined in one task
PIVOTS, MOST_PIVOTS = 64, 512  # of a large region; twice as many with every cut
PART_SETS = 4096  # of a large region that one task compares with the pivots
FILTER_BITS = 26


def shingle_set(text: bytes, n: int = WORDS) -> np.ndarray:
    """Sorted hashes of the distinct ``n``-word shingles of ``text``; a shorter text is one shingle, a blank one has none."""
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    n = min(n, len(words))
    mixed = np.full(len(words) - n + 1, n, np.uint64)
    for k in range(n):
        mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashes[k:len(words) - n + 1 + k]
    return np.unique(mixed * np.uint64(0xD6E8FEB86659FD93))


def rarest(shingles: np.ndarray, frequent: np.ndarray) -> tuple[np.ndarray, int]:
    """The shingles of which a near set holds one, and how many of them suffice if that set is not smaller.

    All sets agree on one order: the hash's, with the ``frequent`` shingles (sorted) last.
    """
    n = len(shingles)
    if n and len(frequent):
        late = frequent[np.minimum(np.searchsorted(frequent, shingles), len(frequent) - 1)] == shingles
        shingles = np.concatenate((shingles[~late], shingles[late]))
    return shingles[:n + 1 - -(-PERCENT * n // 100)] if n else shingles, n + 1 - -(-2 * PERCENT * n // (100 + PERCENT))


def parities(shingles: np.ndarray) -> bytes:
    """A bitmap of about a bit a shingle, telling whether an odd number of them fall on each place.

    Two bitmaps differ in no more places than their sets differ in shingles.
    """
    width = max(64, 1 << (len(shingles) - 1).bit_length()) if len(shingles) else 64
    return np.packbits(np.bincount((shingles & np.uint64(width - 1)).astype(np.int64), minlength=width) & 1).tobytes()


def signed(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64)


def index(docs: DataFrame, frequent: np.ndarray, n_words: int) -> DataFrame:
    """``row, doc_id, n_shingles, id, keys, few, bits``: what is known of each document, with a hash of its set as ``id``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, keys, few, bits = [], [], [], [], []
            for text in text_bytes(batch["text"]):
                own = shingle_set(text, n_words)
                chosen, enough = rarest(own, frequent)
                sizes.append(len(own))
                ids.append(xxhash.xxh64_intdigest(own.tobytes()))
                keys.append(signed(chosen))
                few.append(enough if len(own) else 0)
                bits.append(parities(own))
            yield pa.RecordBatch.from_arrays(
                [batch["row"], batch["doc_id"], pa.array(sizes, pa.int64()), pa.array(signed(np.array(ids, np.uint64))),
                 pa.ListArray.from_arrays(np.cumsum([0, *map(len, keys)], dtype=np.int32), pa.array(np.concatenate([np.empty(0, np.int64), *keys]))),
                 pa.array(few, pa.int32()), pa.array(bits, pa.binary())], ["row", "doc_id", "n_shingles", "id", "keys", "few", "bits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"row long, doc_id {kind}, n_shingles long, id long, keys array<long>, few int, bits binary")


def frequent_shingles(docs: DataFrame, n_words: int) -> np.ndarray:
    """Shingles that many documents share. Any choice keeps the join exact; this one keeps its regions small."""
    keys = index(docs, np.empty(0, np.uint64), n_words).select(F.explode("keys").alias("key"))
    found = keys.groupBy("key").count().where(F.col("count") > FREQUENT_DOCS).orderBy(F.desc("count"), "key").limit(FREQUENT)
    return np.sort(np.array([key for key, _ in found.collect()], np.int64).view(np.uint64))


def likely_in(rows: DataFrame, column: str, known: DataFrame) -> DataFrame:
    """``rows`` without most of those whose ``column`` (a hash) is not in ``known``; a bitmap of fixed size tells.

    This keeps rows from moving that a join on ``column`` would drop.
    """
    spot = F.col(column).bitwiseAND(F.lit((1 << FILTER_BITS) - 1))
    blocks = (known.select(spot.alias("spot")).groupBy(F.shiftright("spot", 15).alias("block"))
              .agg(F.bitmap_construct_agg(F.col("spot").bitwiseAND(F.lit(32767))).alias("bits")).collect())
    bits = np.zeros((1 << FILTER_BITS) >> 3, np.uint8)
    for block, found in blocks:
        bits[block << 12:(block + 1) << 12] = np.frombuffer(found, np.uint8)
    shared = rows.sparkSession.sparkContext.broadcast(bits)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch[column].to_numpy() & ((1 << FILTER_BITS) - 1)
            yield batch.filter(pa.array((shared.value[at >> 3] >> (at & 7) & 1).astype(bool)))

    return rows.mapInArrow(run, rows.schema)


class Sets:
    """Shingle sets laid end to end, to be compared with one set at a time."""

    def __init__(self, sets: list[np.ndarray]):
        self.sizes = np.array([len(s) for s in sets])
        self.ends = np.cumsum(self.sizes)
        self.values, self.own = np.unique(np.concatenate(sets), return_inverse=True)

    def shared(self, at: int, low: int, high: int) -> np.ndarray:
        """Number of shingles that set ``at`` shares with each of the sets from ``low`` up to ``high``."""
        mark = np.zeros(len(self.values), np.int64)
        mark[self.own[self.ends[at] - self.sizes[at]:self.ends[at]]] = 1
        start = self.ends[low] - self.sizes[low]
        return np.add.reduceat(mark[self.own[start:self.ends[high - 1]]], (self.ends - self.sizes)[low:high] - start)


def near(shared: np.ndarray, union: np.ndarray) -> np.ndarray:
    return 100 * shared >= PERCENT * union


def may_be_near(sizes: np.ndarray, bitmaps: list[bytes]) -> np.ndarray:
    """Which sets of a region have another one there that :func:`parities` do not prove to be too far away."""
    kept = np.zeros(len(sizes), bool)
    widths = np.array([len(b) for b in bitmaps])
    for width in np.unique(widths):
        # Near sets differ by a fifth in size at most, so their bitmaps have one width or twice the other's; halves fold into one.
        same, wide = np.flatnonzero(widths == width), np.flatnonzero(widths == 2 * width)
        both = np.concatenate((same, wide))
        folded = np.frombuffer(b"".join(bitmaps[i] for i in wide), np.uint8).reshape(-1, 2, width)
        bits = np.concatenate((np.frombuffer(b"".join(bitmaps[i] for i in same), np.uint8).reshape(-1, width), folded[:, 0] ^ folded[:, 1])).view(np.uint64)
        for at, own in enumerate(same):
            others, n, m = both[at + 1:], sizes[own], sizes[both[at + 1:]]
            apart = np.bitwise_count(bits[at + 1:] ^ bits[at]).sum(1, dtype=np.int64)
            found = others[((100 + PERCENT) * apart <= (100 - PERCENT) * (n + m)) & (PERCENT * np.maximum(n, m) <= 100 * np.minimum(n, m))]
            kept[found] = True
            kept[own] |= len(found) > 0
    return kept


def candidates(members: DataFrame, bitmaps: DataFrame, small_sets: int = SMALL_SETS) -> DataFrame:
    """``members`` (``region, id, size``) without sets that are near no other of their region; ``bitmaps`` holds ``id, bits``.

    Regions of more than ``small_sets`` sets stay as they are.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
        for _, own in groupby(rows, itemgetter(0)):
            region, ids, sizes, bits = zip(*own)
            kept = may_be_near(np.array(sizes), list(bits))
            if kept.any():
                yield pa.RecordBatch.from_arrays([pa.array(np.array(c)[kept]) for c in (region, ids, sizes)], ["region", "id", "size"])

    regions = members.groupBy("region").count()
    sized = written(members.join(regions.hint("merge"), "region"), "regions")
    small = sized.where(F.col("count") <= small_sets).drop("count").join(bitmaps.hint("merge"), "id").select("region", "id", "size", "bits")
    return (small.repartition("region").sortWithinPartitions("region").mapInArrow(run, "region long, id long, size long")
            .unionAll(sized.where(F.col("count") > small_sets).select("region", "id", "size")))


def join_region(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Pairs of positions in ``sets`` that connect all near ones.

    Sets are taken by their distance to the first one; two near sets differ in it by at most ``REACH``.
    """
    shared = Sets(sets).shared(0, 0, len(sets))
    sizes = np.array([len(s) for s in sets])
    away = 1 - shared / (sizes + sizes[0] - shared)
    order = np.argsort(away, kind="stable")
    away, ranked = away[order], Sets([sets[i] for i in order])
    last = np.searchsorted(away, away + REACH + SLACK, "right")
    group, links = np.arange(len(sets)), []
    for at in range(len(sets) - 1):
        low, high = at + 1, int(last[at])
        if high <= low or (group[low:high] == group[at]).all():
            continue
        common = ranked.shared(at, low, high)
        found = low + np.flatnonzero(near(common, ranked.sizes[low:high] + ranked.sizes[at] - common))
        for other in found.tolist():
            if group[other] != group[at]:
                group[group == group[other]] = group[at]
                links.append((int(order[at]), int(order[other])))
    return links


def small_links(placed: DataFrame, n_words: int) -> DataFrame:
    """Links ``a, b`` within the regions of ``placed`` (``region, id, text``), each joined in one task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(batch["region"].to_pylist(), batch["id"].to_pylist(), text_bytes(batch["text"])))
        for _, own in groupby(rows, itemgetter(0)):
            sets = {id_: shingle_set(text, n_words) for _, id_, text in own}
            ids = list(sets)
            pairs = np.array([(ids[a], ids[b]) for a, b in join_region(list(sets.values()))], np.int64).reshape(-1, 2)
            if len(pairs):
                yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return placed.repartition("region").sortWithinPartitions("region", "id").mapInArrow(run, "a long, b long")


def distances(placed: DataFrame, n_words: int) -> DataFrame:
    """``region, id, size, pivot, away, nearest, linked, done``: sets of large regions with the pivots that are near enough to matter.

    ``done`` marks the pivots themselves, which have met every set of their region.

    ``placed`` has ``region, part, member, id, text``: each part of a region holds all its pivots (``member`` is false) and some of its sets.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, pivots, table = None, {}, None
        for batch in batches:
            out = []
            columns = (batch[c].to_pylist() for c in ("region", "part", "member", "id"))
            for region, number, member, id_, text in zip(*columns, text_bytes(batch["text"])):
                own = shingle_set(text, n_words)
                if part != (region, number):
                    part, pivots, table = (region, number), {}, None
                if not member:
                    pivots[id_] = own
                    continue
                if table is None:
                    sizes, names = np.array([len(s) for s in pivots.values()]), np.array(list(pivots))
                    values = np.concatenate(list(pivots.values()))
                    order = np.argsort(values, kind="stable")
                    table = values[order], np.repeat(np.arange(len(sizes)), sizes)[order]
                low, high = (np.searchsorted(table[0], own, side) for side in ("left", "right"))
                times = high - low
                hits = np.repeat(high - np.cumsum(times), times) + np.arange(times.sum())
                shared = np.bincount(table[1][hits], minlength=len(sizes))
                union = sizes + len(own) - shared
                away = 1 - shared / union
                home, linked = int(away.argmin()), near(shared, union)
                out += [(region, id_, len(own), int(names[p]), float(away[p]), int(names[home]), bool(linked[p]), id_ in pivots)
                        for p in np.flatnonzero(away <= away[home] + 2 * REACH + SLACK).tolist()]
            kinds = pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.bool_(), pa.bool_()
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out) if out else [()] * 8, kinds)],
                                             ["region", "id", "size", "pivot", "away", "nearest", "linked", "done"])

    return (placed.repartition("region", "part").sortWithinPartitions("region", "part", "member", "id")
            .mapInArrow(run, "region long, id long, size long, pivot long, away double, nearest long, linked boolean, done boolean"))


def connected(pairs: pd.DataFrame) -> pd.DataFrame:
    """``region, pivot, root`` for the pivots in ``pairs`` (``region, nearest, pivot``) of one region: connected ones share a root."""
    root: dict[int, int] = {}

    def find(a: int) -> int:
        while root.setdefault(a, a) != a:
            a = root[a]
        return a

    for a, b in zip(pairs["nearest"].tolist(), pairs["pivot"].tolist()):
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return pd.DataFrame({"region": pairs["region"].iloc[0], "pivot": list(root), "root": [find(a) for a in root]})


def near_links(members: DataFrame, texts: DataFrame, n_words: int = WORDS, small_sets: int = SMALL_SETS) -> DataFrame:
    """Links ``a, b`` that connect all near sets sharing a region of ``members`` (``region, id, size``).

    ``texts`` holds a text (``id, text``) for every set. Regions of up to ``small_sets`` sets are joined at once, larger ones cut first.
    """
    links, pivots = None, PIVOTS
    members = members.withColumn("root", F.col("id"))
    while True:
        kinds = members.groupBy("region", "root").agg(F.count("*").alias("sets"), F.sum("size").alias("words"))
        regions = kinds.groupBy("region").agg(F.sum("sets").alias("sets"), F.sum("words").alias("words"), F.max_by("root", "sets").alias("most")).where("sets > 1")
        is_small = (F.col("sets") <= small_sets) & ((F.col("words") <= SMALL_WORDS) | (F.col("sets") == 2))
        members = written(members.join(regions.hint("merge"), "region").withColumn("small", is_small), "regions")
        found = written(small_links(members.where("small").select("region", "id").join(texts.hint("merge"), "id"), n_words), "links")
        links = found if links is None else links.unionAll(found)
        large = members.where("NOT small")
        if large.isEmpty():
            return links
        # Pivots meet all sets of their region. Those outside its largest connected group come first, as only they may need a link.
        parts = F.ceil(F.col("sets") / PART_SETS).cast("int")
        first = F.row_number().over(Window.partitionBy("region").orderBy(F.col("root") == F.col("most"), F.xxhash64("region", "id"), "id"))
        chosen = large.withColumn("first", first).where(F.col("first") <= pivots)
        rows = (chosen.select("region", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"), F.lit(False).alias("member"), "id")
                .unionAll(large.select("region", F.pmod(F.xxhash64("id"), parts).cast("int"), F.lit(True), "id")))
        measured = written(distances(rows.join(texts.hint("merge"), "id"), n_words), "distances")
        # A set links to its nearest pivot, and through it that pivot to the others near the set.
        home = F.col("pivot") == F.col("nearest")
        own = measured.where("linked AND id <> pivot").where(home).select(F.col("id").alias("a"), F.col("pivot").alias("b"))
        pairs = written(measured.where("linked").select("region", "nearest", "pivot").distinct(), "links")
        links = links.unionAll(own).unionAll(pairs.where(~home).select("nearest", "pivot"))
        roots = pairs.groupBy("region").applyInPandas(connected, "region long, pivot long, root long").withColumnRenamed("pivot", "nearest")
        # A set may be near one of a pivot's region only if it lies within that region's radius and the reach.
        rest = measured.where("NOT done").withColumn("home", home)
        radius = rest.where("home").groupBy("region", "pivot").agg(F.max("away").alias("radius"))
        cells = written(rest.join(radius.hint("merge"), ["region", "pivot"]).where(F.col("away") <= F.col("radius") + REACH + SLACK), "cells")
        # Where most sets would visit many pivots, cutting gains nothing: the region goes on whole, without its pivots.
        gain = cells.groupBy("region").agg((F.count("*") <= 2 * F.count_if("home")).alias("cut"))
        near_home = F.min("away").over(Window.partitionBy("region", "id")) <= REACH + SLACK
        named = (cells.withColumn("near_home", near_home).join(gain.hint("merge"), "region").where("cut OR home").join(roots.hint("merge"), ["region", "nearest"], "left")
                 .select(F.when(F.col("cut"), F.xxhash64("region", "pivot")).otherwise(F.col("region")).alias("region"), "id", "size",
                         F.when(F.col("near_home"), F.coalesce("root", "nearest")).otherwise(F.col("id")).alias("root")))
        named = written(named, "cells")
        undone = named.groupBy("region").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("region")
        members = named.join(undone.hint("merge"), "region", "left_semi")
        pivots = min(2 * pivots, MOST_PIVOTS)


def jaccard_groups(docs: DataFrame, n_words: int = WORDS, small_sets: int = SMALL_SETS) -> DataFrame:
    """``doc_id, n_shingles, component_id`` for every row of ``docs`` (``doc_id, text``).

    Documents link when their sets of ``n_words``-word shingles share ``PERCENT`` of their union;
    ``component_id`` is the smallest id reachable over links. Null and blank texts have no shingles, link
    with nothing and name themselves. Rows that repeat an id stay; a null id never names a component unless all its members' ids are null.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row"))
    marked = written(index(docs, frequent_shingles(docs, n_words), n_words), "shingles")
    keys = marked.select("id", F.col("n_shingles").alias("size"), "few", F.posexplode("keys").alias("at", "key"))
    # Two near sets share one of their rarest shingles, and it is among the few rarest of the smaller one.
    regions = written(keys.groupBy("key").agg(F.min("id").alias("region"), F.max("id").alias("last"), F.max(F.col("at") < F.col("few")).alias("few"))
                      .where("region < last AND few").select("key", "region"), "regions")
    members = written(likely_in(keys.select("id", "size", "key"), "key", regions).join(regions.hint("merge"), "key")
                      .select("region", "id", "size").distinct(), "regions")
    members = written(candidates(members, marked.select("id", "bits").dropDuplicates(["id"]), small_sets), "regions")
    chosen = marked.join(members.select("id").distinct().hint("merge"), "id", "left_semi").groupBy("id").agg(F.min("row").alias("row"))
    chosen = written(chosen, "texts")
    texts = likely_in(docs.select("row", "text"), "row", chosen).join(chosen.hint("merge"), "row").dropDuplicates(["row"]).select("id", "text")
    groups = components(near_links(members, written(texts, "texts"), n_words, small_sets), "links").withColumnRenamed("node", "id")
    sets = marked.where("n_shingles > 0").groupBy("id").agg(F.min("doc_id").alias("first_id"))
    named = written(sets.join(groups.hint("merge"), "id", "left").withColumn("root", F.coalesce("root", "id")), "classes")
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = named.join(smallest.hint("merge"), "root").select("id", "component_id")
    return marked.join(classes.hint("merge"), "id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def shared_text_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of shingles and near-duplicate group of every document."""
    return jaccard_groups(read_rows(spark, base_dir, "documents", "doc_id", "text"))
