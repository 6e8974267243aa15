"""SimHash near-duplicates through a byte-position inverted index.

Fingerprints of 64 bits that differ in at most three bits agree in at least
five of their eight bytes. The index lists fingerprints under (positions,
bytes) keys chosen so that every such pair meets in some list. Within a list,
pairs are kept whose count of shared positional bytes reaches that minimum, and
are then verified bit by bit. Lists return only a spanning forest of their
links, so a large group of near copies costs one row a fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.llm.common import read_rows, text_bytes, written
from streamlens.llm.graph import components

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
LONG_LIST = 2048  # a longer list is split by more of its fingerprints' bits
BYTES = [0xFF << 8 * p for p in range(8)]
HALF_BYTES = [0xF << 4 * p for p in range(16)]
# Any five of eight positions hold three of the first four or of the last four.
TRIPLES = [sum(three) for half in (BYTES[:4], BYTES[4:]) for three in combinations(half, 3)]


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the lower-cased word shingles of ``text``; 0 if it has no word."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    n = max(1, len(words) - shingle_words + 1)
    spans = zip(starts[:n].tolist(), ends[-n:].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):  # bounds the memory of a very long text
        part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id, fp`` of ``docs`` (``doc_id, text``); ``fp`` holds the 64 bits as a signed long."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(t, shingle_words) for t in text_bytes(batch["text"])], np.uint64)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(prints.view(np.int64))], ["doc_id", "fp"])

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(run, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fp long")


def signed(mask: int) -> int:
    """The 64 bits of ``mask`` as a signed long."""
    return mask - (mask >> 63 << 64)


def split_by(masks: list[int], parts: list[int], more: int) -> tuple[list[int], list[tuple[int, int]]]:
    """Masks that hold ``more`` of the ``parts`` beside one of ``masks``: all of them, and which belong to which."""
    pairs = [(m, m | sum(new)) for m in masks for new in combinations([p for p in parts if not p & m], more)]
    return sorted({finer for _, finer in pairs}), pairs


def listed(prints: DataFrame, pairs: list[tuple[int, int]]) -> DataFrame:
    """``prints`` (``fp`` and the mask ``at`` of its list) in the lists of all finer masks that ``pairs`` names for it."""
    finer = prints.sparkSession.createDataFrame([(signed(a), signed(b)) for a, b in pairs], "at long, finer long")
    found = prints.join(F.broadcast(finer), "at")  # the same few masks for any input
    return found.select(F.col("finer").alias("at"), F.col("fp").bitwiseAND(F.col("finer")).alias("bytes"), "fp").distinct()


def list_links(keys: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links within each run of equal ``keys`` (sorted)."""
    n = len(keys)
    root = np.arange(n)
    links: list[tuple[int, int]] = []
    left = np.arange(n)
    for gap in range(1, n):
        left = left[left + gap < n]
        left = left[keys[left] == keys[left + gap]]
        if not len(left):
            break
        apart = left[root[left] != root[left + gap]]
        differ = prints[apart] ^ prints[apart + gap]
        shared = (differ.view(np.uint8).reshape(-1, 8) == 0).sum(1)
        near = shared >= 8 - max_bits
        near[near] = np.bitwise_count(differ[near]) <= max_bits
        found = apart[near]
        for link in zip(found.tolist(), (found + gap).tolist()):
            a, b = link
            while root[a] != a:
                a = root[a]
            while root[b] != b:
                b = root[b]
            if a != b:
                root[max(a, b)] = min(a, b)
                links.append(link)
        while len(found) and (root[root] != root).any():
            root = root[root]
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return prints[pairs[:, 0]], prints[pairs[:, 1]]


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that connect all of ``prints`` (distinct ``fp``) within ``max_bits`` of each other."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the index guarantees links of up to 3 differing bits")
    def sized(lists: DataFrame) -> DataFrame:
        return lists.withColumn("n", F.count("*").over(Window.partitionBy("at", "bytes"))).where("n > 1")

    keys = F.array(*[F.struct(F.lit(signed(m)).alias("at"), F.col("fp").bitwiseAND(F.lit(signed(m))).alias("bytes")) for m in TRIPLES])
    lists = sized(prints.select("fp", F.inline(keys)))
    # Near fingerprints share five bytes, two more than the three of the key. Of the six half-bytes left,
    # three bits touch three at most. Lists by all of these differ in 12 bits, so none is longer than 4,096.
    fives, five_of = split_by(TRIPLES, BYTES, 2)
    long = sized(listed(lists.where(F.col("n") > LONG_LIST), five_of))
    longest = listed(long.where(F.col("n") > LONG_LIST), split_by(fives, HALF_BYTES, 3)[1])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Lists arrive whole and sorted; the last one of a batch may go on in the next.
        names = ["at", "bytes", "fp"]
        kept = [np.empty(0, np.int64)] * 3
        for batch in with_end(batches):
            if batch is not None:
                kept = [np.concatenate((k, batch[c].to_numpy())) for k, c in zip(kept, names)]
            at, low, fp = kept
            if not len(at):
                continue
            new = np.concatenate(([0], np.cumsum((np.diff(at) != 0) | (np.diff(low) != 0))))
            cut = len(at) if batch is None else int(np.searchsorted(new, new[-1]))
            a, b = list_links(new[:cut], fp[:cut].view(np.uint64), max_bits)
            kept = [k[cut:] for k in kept]
            yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

    def linked(df: DataFrame) -> DataFrame:
        return (df.select("at", "bytes", "fp").repartition("at", "bytes").sortWithinPartitions("at", "bytes", "fp")
                .mapInArrow(run, "a long, b long"))

    short = F.col("n") <= LONG_LIST
    return linked(lists.where(short)).unionAll(linked(long.where(short))).unionAll(linked(longest))


def with_end(batches: Iterator) -> Iterator:
    yield from batches
    yield None


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fp, component_id`` for every row of ``docs`` (``doc_id, text``).

    Documents link when their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest id reachable over links. Null and blank
    texts have fingerprint 0 and link like others. Rows that repeat an id stay;
    a null id never names a component unless all its members' ids are null.
    """
    marked = written(fingerprints(docs, shingle_words), "simhash")
    prints = written(marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")), "simhash")
    groups = components(near_links(prints.select("fp"), max_bits), "simhash")
    named = (prints.join(groups.withColumnRenamed("node", "fp"), "fp", "left")
             .withColumn("root", F.coalesce("root", "fp")))
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = written(named.join(smallest, "root").select("fp", "component_id"), "simhash")
    return marked.join(classes, "fp").select("doc_id", "fp", "component_id")


def simhash_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_rows(spark, base_dir, "documents", "doc_id", "text"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
