"""Token files: each shard's ids as a wavelet matrix, readable without unpacking.

A shard holds consecutive documents in ascending ``doc_id`` order.  Its ids are
stored as bit planes, highest bit first; each plane orders the ids by the
planes before it.  With running counts of ones a plane answers rank and
select, and through all planes the file tells the token at a place, how often
a token occurs before a place, and where it occurs.

A file is a row of a Parquet table, so any store that Spark writes can hold it.
Shards are cut by token count within ranges of ``doc_id``: a long document
makes its shard longer, not more numerous.  Null ids come first; a null text is
a document of its end id alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.llm.common import read_documents
from tickloom.llm.token_ids import texts_to_encode, tokenizer_path, with_ids
from tickloom.llm.workers import send_package
from tickloom.session import run_folder

#: A shard is closed once it has so many tokens.
SHARD_TOKENS = 2_000_000
#: Bits between two stored counts of ones.
STEP = 512
FILE = (
    "shard long, n_tokens long, doc_ids array<long>, doc_tokens array<long>, "
    "zeros array<long>, planes array<binary>, ones array<binary>"
)


@dataclass
class WaveletMatrix:
    """``planes`` are packed bits, ``ones`` the ones before every ``STEP`` bits, ``zeros`` the zeros of each plane."""

    size: int
    planes: list[np.ndarray]
    ones: list[np.ndarray]
    zeros: list[int]

    @classmethod
    def build(cls, ids: np.ndarray) -> WaveletMatrix:
        depth = max(1, int(ids.max()).bit_length()) if len(ids) else 1
        ids = ids.astype(np.uint16 if depth <= 16 else np.uint32)
        matrix = cls(len(ids), [], [], [])
        for level in reversed(range(depth)):
            bits = (ids >> level & 1).view(np.uint16 if depth <= 16 else np.uint32).astype(bool)
            plane = np.packbits(bits)
            counts = np.bitwise_count(np.pad(plane, (0, -len(plane) % (STEP // 8)))).reshape(-1, STEP // 8)
            matrix.planes.append(plane)
            matrix.ones.append(np.concatenate(([0], np.cumsum(counts.sum(axis=1, dtype=np.uint32)))).astype("<u4"))
            ids = np.concatenate((ids[~bits], ids[bits]))
            matrix.zeros.append(len(ids) - int(np.count_nonzero(bits)))
        return matrix

    def _ones_before(self, level: int, at: int) -> int:
        block = at // STEP
        rest = np.unpackbits(self.planes[level][block * STEP // 8 : at // 8 + 1])[: at - block * STEP]
        return int(self.ones[level][block]) + int(np.count_nonzero(rest))

    def _bit(self, level: int, at: int) -> int:
        return int(self.planes[level][at // 8]) >> (7 - at % 8) & 1

    def access(self, at: int) -> int:
        """The token at a place."""
        token = 0
        for level, zeros in enumerate(self.zeros):
            bit, ones = self._bit(level, at), self._ones_before(level, at)
            at = zeros + ones if bit else at - ones
            token = token << 1 | bit
        return token

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """Where the occurrences of a token before ``end`` stand after the last plane."""
        if token >> len(self.zeros):
            return 0, 0
        start = 0
        for level, zeros in enumerate(self.zeros):
            before = self._ones_before(level, start), self._ones_before(level, end)
            if token >> (len(self.zeros) - 1 - level) & 1:
                start, end = zeros + before[0], zeros + before[1]
            else:
                start, end = start - before[0], end - before[1]
        return start, end

    def count(self, token: int, end: int | None = None) -> int:
        """How often a token occurs before ``end``."""
        start, stop = self._range(token, self.size if end is None else end)
        return stop - start

    def _select(self, level: int, bit: int, nth: int) -> int:
        """The place of a plane's ``nth`` bit of one value, from 0."""
        blocks = self.ones[level].astype(np.int64)
        if not bit:
            blocks = np.arange(len(blocks)) * STEP - blocks
        block = int(np.searchsorted(blocks, nth, side="right")) - 1
        bits = np.unpackbits(self.planes[level][block * STEP // 8 : (block + 1) * STEP // 8])
        return block * STEP + int(np.flatnonzero(bits == bit)[nth - int(blocks[block])])

    def find(self, token: int, nth: int) -> int:
        """The place of the ``nth`` occurrence of a token, from 0."""
        start, end = self._range(token, self.size)
        if not 0 <= nth < end - start:
            raise IndexError(nth)
        at = start + nth
        for level in reversed(range(len(self.zeros))):
            bit = int(at >= self.zeros[level])
            at = self._select(level, bit, at - self.zeros[level] if bit else at)
        return at

    def all(self) -> np.ndarray:
        """All tokens in order: planes are undone from the last to the first."""
        ids = np.zeros(self.size, "<u4")
        for level in reversed(range(len(self.zeros))):
            bits = np.unpackbits(self.planes[level], count=self.size).astype(bool)
            before = np.empty_like(ids)
            before[~bits] = ids[: self.zeros[level]]
            before[bits] = ids[self.zeros[level] :] | np.uint32(1 << (len(self.zeros) - 1 - level))
            ids = before
        return ids


def _file_row(shard: int, doc_ids: list, lengths: list[int], ids: list[np.ndarray]) -> dict:
    matrix = WaveletMatrix.build(np.concatenate(ids))
    return {
        "shard": shard,
        "n_tokens": matrix.size,
        "doc_ids": doc_ids,
        "doc_tokens": lengths,
        "zeros": matrix.zeros,
        "planes": [plane.tobytes() for plane in matrix.planes],
        "ones": [ones.tobytes() for ones in matrix.ones],
    }


def _matrix(row: dict) -> WaveletMatrix:
    planes = [np.frombuffer(plane, np.uint8) for plane in row["planes"]]
    return WaveletMatrix(row["n_tokens"], planes, [np.frombuffer(ones, "<u4") for ones in row["ones"]], row["zeros"])


def _arrow_schema() -> pa.Schema:
    longs, blobs = pa.list_(pa.int64()), pa.list_(pa.binary())
    kinds = [pa.int64(), pa.int64(), longs, longs, longs, blobs, blobs]
    return pa.schema(list(zip([field.split()[0] for field in FILE.split(", ")], kinds, strict=True)))


def write_token_files(docs: DataFrame, path: str, tokenizer: str, shard_tokens: int = SHARD_TOKENS) -> None:
    """Write the ids of all ``docs`` to a new folder, in ascending ``doc_id`` order."""

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Tasks hold ranges of doc_id in order, so these numbers order all shards.
        shard = TaskContext.get().partitionId() << 32
        schema, docs_in, ids_in, size = _arrow_schema(), [], [], 0
        for doc_ids, ids in with_ids(batches, tokenizer):
            for doc_id, each in zip(doc_ids, ids, strict=True):
                docs_in.append(doc_id)
                ids_in.append(each)
                size += len(each)
                if size >= shard_tokens:
                    yield pa.RecordBatch.from_pylist([_file_row(shard, docs_in, list(map(len, ids_in)), ids_in)], schema)
                    shard, docs_in, ids_in, size = shard + 1, [], [], 0
        if docs_in:
            yield pa.RecordBatch.from_pylist([_file_row(shard, docs_in, list(map(len, ids_in)), ids_in)], schema)

    texts = texts_to_encode(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    texts.mapInArrow(shards, FILE).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id, start, n_tokens, ids`` of every document; ``start`` counts the ids of all documents before it."""
    send_package(spark)
    files = spark.read.schema(FILE).parquet(path)
    before = F.coalesce(F.sum("n_tokens").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = files.select("shard", "n_tokens").select("shard", before.cast("long").alias("first"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                shard = batch.slice(row, 1).to_pylist()[0]
                ids, ends = _matrix(shard).all(), np.cumsum(shard["doc_tokens"])
                starts = ends - shard["doc_tokens"]
                texts = [ids[a:b].tobytes() for a, b in zip(starts, ends, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(shard["doc_ids"], pa.int64()),
                        pa.array(starts + shard["first"], pa.int64()),
                        pa.array(shard["doc_tokens"], pa.int64()),
                        pa.array(texts, pa.binary()),
                    ],
                    ["doc_id", "start", "n_tokens", "ids"],
                )

    columns = "doc_id long, start long, n_tokens long, ids binary"
    return files.join(F.broadcast(starts), "shard").mapInArrow(documents, columns)


def count_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """``shard, occurrences`` of one token, from the bit planes alone."""
    send_package(spark)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.to_pylist()
            counts = [_matrix(row).count(token) for row in rows]
            yield pa.RecordBatch.from_arrays([pa.array([r["shard"] for r in rows], pa.int64()), pa.array(counts, pa.int64())], ["shard", "occurrences"])

    files = spark.read.schema(FILE).parquet(path).select("shard", "n_tokens", "zeros", "planes", "ones")
    return files.mapInArrow(count, "shard long, occurrences long")


def document_token_ids(spark: SparkSession, base: str) -> DataFrame:
    """Every document's place, size and checksum as read back from token files."""
    path = run_folder(spark, "token-files")
    write_token_files(read_documents(spark, base), path, tokenizer_path("word_bpe_49k.json"))
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
