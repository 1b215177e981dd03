"""Packing of documents into token sequences of one length, online and in bounded space.

Each task keeps a fixed number of open sequences.  What is left of a document
after its full sequences goes whole into the open sequence that it fills best.
Where none has room, the fullest is topped up with the beginning of the piece
and emitted, and the rest is placed again.  What is open at a task's end is
merged with the leftovers of other tasks, end to end.  So only the last
sequence of each merging task is padded.

A null or empty text is a document of its end id alone.  Rows that repeat are
packed each.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.common import read_documents, stored
from tickloom.llm.token_ids import texts_to_encode, tokenizer_path, with_ids

LENGTH = 2048
OPEN = 64
#: Leftover sequences merged by one task.
MERGED = 10_000
PIECES = "doc_id long, start long, doc_tokens long, ids binary, sequence_id long, offset long, open boolean"
NAMES = [field.split()[0] for field in PIECES.split(", ")]


class OpenSequences:
    """Places pieces best-fit into at most ``limit`` open sequences; collects rows of ``PIECES``."""

    def __init__(self, first_id: int, length: int, limit: int):
        self.next_id, self.length, self.limit = first_id, length, limit
        self.free: list[tuple[int, int]] = []  # room left and sequence, least room first
        self.pieces: dict[int, list[tuple]] = {}
        self.done: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Place a whole document."""
        start, total = 0, len(ids)
        while start < total:
            room, sequence = self._room_for(total - start)
            end = min(total, start + room)
            at = self.length - room
            self.pieces[sequence].append((doc_id, start, total, ids[start:end].tobytes(), sequence, at))
            room -= end - start
            if room:
                insort(self.free, (room, sequence))
            else:
                self.done += [(*piece, False) for piece in self.pieces.pop(sequence)]
            start = end

    def _room_for(self, size: int) -> tuple[int, int]:
        """Take out the open sequence to fill next: the tightest that fits, a new one, or the fullest."""
        fit = bisect_left(self.free, (size, -1))
        if size < self.length and fit < len(self.free):
            return self.free.pop(fit)
        if size >= self.length or len(self.free) < self.limit:
            self.next_id += 1
            self.pieces[self.next_id] = []
            return self.length, self.next_id
        return self.free.pop(0)

    def take_done(self) -> list[tuple]:
        done, self.done = self.done, []
        return done

    def take_open(self) -> list[tuple]:
        return [(*piece, True) for pieces in self.pieces.values() for piece in pieces]


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.bool_()]
    columns = list(zip(*rows, strict=True)) if rows else [[]] * len(NAMES)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], NAMES)


def pack(docs: DataFrame, tokenizer: str, length: int = LENGTH, open_sequences: int = OPEN) -> DataFrame:
    """One row per piece of a document: ``doc_id, start, doc_tokens, ids, sequence_id, offset``.

    ``ids`` are little-endian unsigned 32-bit. Tasks name their sequences by their own number, so a
    task that runs again gives the same names.
    """

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequences = OpenSequences(TaskContext.get().partitionId() << 32, length, open_sequences)
        for doc_ids, ids in with_ids(batches, tokenizer):
            for doc_id, each in zip(doc_ids, ids, strict=True):
                sequences.add(doc_id, each)
            yield _batch(sequences.take_done())
        yield _batch(sequences.take_open())

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence, at = (1 << 62) + (TaskContext.get().partitionId() << 32), 0
        for batch in batches:
            rows = []
            for piece in batch.to_pylist():
                ids, start = piece["ids"], piece["start"]
                while ids:
                    part, ids = ids[: 4 * (length - at)], ids[4 * (length - at) :]
                    rows.append((piece["doc_id"], start, piece["doc_tokens"], part, sequence, at, False))
                    start, at = start + len(part) // 4, at + len(part) // 4
                    if at == length:
                        sequence, at = sequence + 1, 0
            yield _batch(rows)

    packed = stored(texts_to_encode(docs).mapInArrow(fill, PIECES), "packed-pieces")
    left = packed.where("open")
    tasks = 1 + left.select("sequence_id").distinct().count() // MERGED
    merged = left.repartition(tasks, "sequence_id").sortWithinPartitions("sequence_id", "offset").mapInArrow(merge, PIECES)
    return packed.where("not open").unionByName(merged).drop("open")


def packed_documents(spark: SparkSession, base: str) -> DataFrame:
    """Every piece of every document with its place in a sequence and the checksum of its ids."""
    pieces = pack(read_documents(spark, base), tokenizer_path("byte_bpe_50k.json"))
    length = F.floor(F.octet_length("ids") / 4).cast("long").alias("length")
    return pieces.select(
        "doc_id", "start", length, F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
