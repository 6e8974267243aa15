"""Pack tokenized documents into fixed-length sequences, sum-of-squares style.

Every document is cut at multiples of the sequence length; whole cuts are full
sequences. Its rest goes online to the fill level that keeps the sum of squared
counts of partly filled windows smallest, which leaves few windows open. When a
partition ends, the windows still open are topped up with pieces of one another.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_type

from streamlens.llm.common import batch_of, read_rows

SEQUENCE = 1024
MAX_OPEN = 2048  # open windows a task keeps before it closes them
END_ID = 0  # follows every document
VOCABULARY = "byte_bpe_50k.json"
# How byte-level BPE vocabularies of this kind cut a text before merging.
PATTERN = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
PROBE = "Don't  stop:\n\n\tnaïve 漢字 x² + 1234 — it'll   do.  "


def byte_ranks(vocabulary: str) -> dict[bytes, int]:
    """Tokens as bytes, with their ids, from the JSON text of a byte-level BPE tokenizer.

    Such a file writes bytes that do not print as characters from 256 on.
    """
    prints = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in prints]
    byte_of = {chr(b): b for b in prints} | {chr(256 + k): b for k, b in enumerate(rest)}
    model = json.loads(vocabulary)
    special = {t["content"] for t in model["added_tokens"]}
    return {bytes(byte_of[c] for c in t): i for t, i in model["model"]["vocab"].items() if t not in special}


def encoder(vocabulary: str):
    """A function from text to ids: those of the tokenizer file, which knows some special strings.

    The same merges run several times faster here than in the library the file
    belongs to, which reads only texts with such a string; a probe makes sure that both give the same ids.
    """
    import tiktoken
    from tokenizers import Tokenizer

    fast = tiktoken.Encoding("corpus", pat_str=PATTERN, mergeable_ranks=byte_ranks(vocabulary), special_tokens={})
    plain = Tokenizer.from_str(vocabulary)
    special = [t["content"] for t in json.loads(vocabulary)["added_tokens"]]
    exact = lambda text: plain.encode(text, add_special_tokens=False).ids
    if fast.encode_ordinary(PROBE) != exact(PROBE):
        return exact

    def fast_where_plain(text: str) -> list[int]:
        return exact(text) if any(s in text for s in special) else fast.encode_ordinary(text)
    return fast_where_plain


class Windows:
    """Partly filled windows by fill level. A piece is (document, start, ids)."""

    def __init__(self, length: int):
        self.length = length
        self.count = np.zeros(length + 1, np.int64)
        self.at: list[list[list]] = [[] for _ in range(length + 1)]
        self.open = 0

    def add(self, piece: tuple) -> list | None:
        """Place ``piece``; returns the window if it is full now.

        Moving a window from level h to h + size changes the sum of squares by
        2 * (count[h + size] - count[h]) + 2; a new or a full window counts once.
        """
        size, n = len(piece[2]), self.length
        change = 2 * (self.count[size:n + 1] - self.count[:n + 1 - size]) + 2
        change[0] = 2 * self.count[size] + 1
        change[1:][self.count[1:n + 1 - size] == 0] = np.iinfo(np.int64).max
        if size < n and self.count[n - size]:
            change[n - size] = 1 - 2 * self.count[n - size]
        level = int(change.argmin())
        window = self.at[level].pop() if level else []
        self.count[level] -= bool(level)
        self.open += not level
        window.append(piece)
        level += size
        if level == n:
            self.open -= 1
            return window
        self.at[level].append(window)
        self.count[level] += 1
        return None

    def close(self) -> Iterator[list]:
        """Empty all windows: the least filled are cut up to fill the others.

        What is left at last is cut at powers of two, which need no padding.
        """
        windows = [w for level in reversed(self.at) for w in level]
        spare: list = []
        while windows:
            window = windows.pop(0)
            room = self.length - sum(len(p[2]) for p in window)
            while room and (spare or windows):
                spare = spare or windows.pop()
                doc, start, ids = spare.pop()
                window.append((doc, start, ids[:room]))
                if len(ids) > room:
                    spare.append((doc, start + room, ids[room:]))
                room -= len(window[-1][2])
            if room:
                spare = window
            else:
                yield window
        while spare:
            left = sum(len(p[2]) for p in spare)
            room, window = 1 << (left.bit_length() - 1), []
            while room:
                doc, start, ids = spare.pop()
                window.append((doc, start, ids[:room]))
                if len(ids) > room:
                    spare.append((doc, start + room, ids[room:]))
                room -= len(window[-1][2])
            yield window
        self.__init__(self.length)


def pack(docs: DataFrame, vocabulary: str, length: int = SEQUENCE) -> DataFrame:
    """Pieces of the rows of ``docs`` (``doc_id, text``) and the sequence each lies in.

    Returns ``doc_id, start, length, ids, doc_tokens, sequence_id, offset``.
    ``vocabulary`` is the JSON text of a byte-level BPE tokenizer. Null text is
    empty; each row, also one that repeats an id, is packed whole with an end id.
    A task packs its own rows in the order it reads them, so a repeated task
    gives the same pieces; no row moves to another task.
    """
    shipped = docs.sparkSession.sparkContext.broadcast(vocabulary)  # one tokenizer file

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext
        encode = encoder(shipped.value)
        windows = Windows(length)
        first = TaskContext.get().partitionId() << 40
        made, rows = 0, []

        def put(window: list) -> None:
            nonlocal made
            at = 0
            for (doc, total), start, ids in window:
                rows.append((doc, start, len(ids), ids.tobytes(), total, first + made, at))
                at += len(ids)
            made += 1

        def out() -> pa.RecordBatch:
            batch = batch_of(rows, schema)
            rows.clear()
            return batch

        for batch in batches:
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.array([*encode(text.as_py() or ""), END_ID], "<u4")
                doc = doc, len(ids)
                for start in range(0, len(ids), length):
                    part = ids[start:start + length]
                    window = [(doc, start, part)] if len(part) == length else windows.add((doc, start, part))
                    if window:
                        put(window)
                if windows.open >= MAX_OPEN:
                    for window in windows.close():
                        put(window)
                if len(rows) >= 5000:
                    yield out()
        for window in windows.close():
            put(window)
        if rows:
            yield out()

    docs = docs.select("doc_id", "text")
    kind = to_arrow_type(docs.schema["doc_id"].dataType)
    schema = pa.schema({"doc_id": kind, "start": pa.int64(), "length": pa.int64(), "ids": pa.binary(),
                        "doc_tokens": pa.int64(), "sequence_id": pa.int64(), "offset": pa.int64()})
    return docs.mapInArrow(run, from_arrow_schema(schema))


def read_vocabulary(folder: str | None = None) -> str:
    """JSON text of the tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as f:
        return f.read()


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its ids."""
    pieces = pack(read_rows(spark, base_dir, "documents", "doc_id", "text"), read_vocabulary())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
