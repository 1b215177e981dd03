"""Removal of passages that an earlier document already has, by matching blocks of text.

All texts together are the reference.  It is indexed in blocks: the smallest
phrase of every 13-word window, by hash, is the window's anchor, consecutive
windows with one anchor form a block, and equal passages are cut into equal
blocks wherever they stand.  Each document is compared with the blocks of all
documents before it:

* a block that an earlier document has in full is repeated as a whole;
* where only the anchor is shared, a repeat may begin or end inside the block,
  and its windows are looked up one by one.

Every word covered by a 13-word window that also starts in a document with a
smaller ``doc_id`` is removed, judged on the input.  Blocks are looked up by a
shuffle on their anchor.  Copies met in one batch are settled before it, so a
passage that a third of all documents share sends one row per batch.

A null text has no words.  A document with a null ``doc_id`` stays as it is and
is no reference.  Rows with the same ``doc_id`` do not remove words from each
other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.common import read_documents, stored, text_or_empty
from tickloom.llm.workers import send_package

WINDOW = 13
ANCHOR = 5
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
#: A place in the index: where ``count`` windows from word ``start`` on are looked up, in order of ``key`` and ``block``.
PLACES = "settled boolean, key long, block long, doc_id long, version int, start int, count int"
SPANS = "doc_id long, version int, start int, count int, partly boolean"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * BASE
    return x ^ (x >> np.uint64(29))


class WordHashes:
    """Hashes of any run of words in a batch of texts, from prefix sums of word hashes."""

    def __init__(self, texts: list[bytes]):
        words = [t.split() for t in texts]
        self.lengths = np.array([len(w) for w in words], np.int64)
        self.starts = np.concatenate(([0], np.cumsum(self.lengths)))
        n = int(self.starts[-1])
        each = np.fromiter((xxhash.xxh64_intdigest(w) for ws in words for w in ws), np.uint64, n)
        power = np.full(n + 1, BASE)
        power[0] = 1
        self.inverse = np.full(n + 1, BASE_INVERSE)
        self.inverse[0] = 1
        power, self.inverse = np.multiply.accumulate(power), np.multiply.accumulate(self.inverse)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(each * power[:-1], dtype=np.uint64)))

    def runs(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the words from ``start`` to before ``end``, counted over the whole batch."""
        return _mixed((self.sums[end] - self.sums[start]) * self.inverse[start] + (end - start).astype(np.uint64))


def blocks(hashes: WordHashes) -> tuple[np.ndarray, ...]:
    """``anchor, block, text number, start, count`` of the blocks of windows in a batch of texts."""
    n = int(hashes.starts[-1])
    none = np.zeros(0, np.int64)
    if n < WINDOW:
        return none.astype(np.uint64), none.astype(np.uint64), none, none, none
    at = np.arange(n - ANCHOR + 1)
    phrases = hashes.runs(at, at + ANCHOR)
    reach = WINDOW - ANCHOR + 1
    anchors = np.lib.stride_tricks.sliding_window_view(phrases, reach).argmin(axis=1) + np.arange(n - WINDOW + 1)
    text = np.repeat(np.arange(len(hashes.lengths)), hashes.lengths)[: n - WINDOW + 1]
    inside = np.flatnonzero(np.arange(n - WINDOW + 1) + WINDOW <= hashes.starts[text + 1])
    if not len(inside):
        return none.astype(np.uint64), none.astype(np.uint64), none, none, none
    anchors, text = anchors[inside], text[inside]
    new = np.flatnonzero(np.concatenate(([True], (anchors[1:] != anchors[:-1]) | (text[1:] != text[:-1]))))
    count = np.diff(np.append(new, len(inside)))
    start = inside[new]
    whole = hashes.runs(start, start + count + WINDOW - 1)
    return phrases[anchors[new]], whole, text[new], start - hashes.starts[text[new]], count


def _placed(key, block, doc_id, version, start, count) -> pa.RecordBatch:
    """Places to look up; those that an earlier document of the same batch settles are spread evenly."""
    order = np.lexsort((doc_id, block))
    first = np.flatnonzero(np.concatenate(([True], block[order][1:] != block[order][:-1]))) if len(order) else order
    earliest = np.repeat(doc_id[order][first], np.diff(np.append(first, len(order)))) if len(order) else doc_id
    settled = np.zeros(len(order), bool)
    settled[order] = doc_id[order] > earliest
    key = np.where(settled, _mixed(doc_id.astype(np.uint64) + start.astype(np.uint64)), key)
    columns = (settled, key.view(np.int64), block.view(np.int64), doc_id, version, start.astype(np.int32), count.astype(np.int32))
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [f.split()[0] for f in PLACES.split(", ")])


def place_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The places of all blocks in ``doc_id, version, text`` rows."""
    for batch in batches:
        anchor, block, text, start, count = blocks(WordHashes(batch.column("text").to_pylist()))
        ids, versions = batch.column("doc_id").to_numpy(), batch.column("version").to_numpy()
        yield _placed(anchor, block, ids[text], versions[text], start, count)


def place_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The places of single windows in texts whose ``places`` list blocks shared in part."""
    for batch in batches:
        hashes = WordHashes(batch.column("text").to_pylist())
        lists = batch.column("places")
        text = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        start, count = (lists.flatten().field(name).to_numpy() for name in ("start", "count"))
        text, first = np.repeat(text, count), np.repeat(start, count)
        at = first + np.arange(len(first)) - np.repeat(np.cumsum(count) - count, count)
        window = hashes.runs(hashes.starts[text] + at, hashes.starts[text] + at + WINDOW)
        ids, versions = batch.column("doc_id").to_numpy(), batch.column("version").to_numpy()
        yield _placed(window, window, ids[text], versions[text], at, np.ones(len(at), np.int32))


def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Spans that an earlier document has, and those shared in part, from places in index order.

    Of a block's places only the first document counts, so one row carries a group of any size
    from batch to batch.
    """
    carried = None
    names = [f.split()[0] for f in PLACES.split(", ")]
    for batch in batches:
        rows = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in names}
        if carried is not None:
            rows = {name: np.concatenate((carried[name], rows[name])) for name in names}
        if not len(rows["key"]):
            continue
        settled, key, block, doc_id = (rows[name] for name in names[:4])
        new_key = np.concatenate(([True], (key[1:] != key[:-1]) | (settled[1:] != settled[:-1])))
        new_block = new_key | np.concatenate(([True], block[1:] != block[:-1]))
        first = np.flatnonzero(new_block)[np.cumsum(new_block) - 1]
        group = np.cumsum(new_key) - 1
        shared = np.bincount(group, weights=new_block)[group] > 1
        known = settled | (doc_id > doc_id[first])
        partly = ~known & shared
        last = group == group[-1]
        # A block alone so far under the last anchor may still get company in the next batch.
        wait = last & ~known & ~shared
        real = rows["count"] > 0
        yield _spans(rows, real & (known | partly), partly)
        keep = np.flatnonzero(wait)
        if not len(keep):
            keep = np.array([first[-1]])
        carried = {name: rows[name][keep] for name in names}
        if not wait.any():
            carried["count"] = np.zeros(1, np.int32)
        if shared[-1]:
            # Stands for the other blocks seen under this anchor.
            other = {name: carried[name][:1] for name in names} | {"count": np.zeros(1, np.int32), "block": ~carried["block"][:1]}
            carried = {name: np.concatenate((other[name], carried[name])) for name in names}


def _spans(rows: dict[str, np.ndarray], chosen: np.ndarray, partly: np.ndarray) -> pa.RecordBatch:
    columns = [rows[name][chosen] for name in ("doc_id", "version", "start", "count")] + [partly[chosen]]
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [f.split()[0] for f in SPANS.split(", ")])


def remove_covered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``n_words, n_removed, kept`` from texts and the ``places`` of windows to remove."""
    for batch in batches:
        lists = batch.column("places").to_pylist()
        n_words, n_removed, kept = [], [], []
        for text, places in zip(batch.column("text").to_pylist(), lists, strict=True):
            words = text.split()
            n_words.append(len(words))
            if places:
                edges = np.zeros(len(words) + 1, np.int64)
                start = np.array([p["start"] for p in places])
                np.add.at(edges, start, 1)
                np.add.at(edges, start + np.array([p["count"] for p in places]) + WINDOW - 1, -1)
                words = [w for w, covers in zip(words, np.cumsum(edges).tolist(), strict=False) if not covers]
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words))
        columns = [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "n_removed", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` for every row: ``kept`` has the words left, joined by one space."""
    send_package(docs.sparkSession)
    text = text_or_empty()
    texts = docs.select(F.col("doc_id").cast("long"), F.hash(text).alias("version"), text.cast("binary").alias("text"))
    named = texts.where("doc_id is not null")
    in_order = ("settled", "key", "block", "doc_id")

    def looked_up(places: DataFrame) -> DataFrame:
        return places.repartition("key").sortWithinPartitions(*in_order).mapInArrow(look_up, SPANS)

    def by_text(spans: DataFrame) -> DataFrame:
        return spans.groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "count")).alias("places"))

    factors = stored(looked_up(named.mapInArrow(place_blocks, PLACES)), "text-factors")
    edges = named.join(by_text(factors.where("partly")), ["doc_id", "version"]).mapInArrow(place_windows, PLACES)
    repeats = factors.where("not partly").unionByName(looked_up(edges).where("not partly"))
    found = named.join(by_text(repeats), ["doc_id", "version"], "left")
    unnamed = texts.where("doc_id is null").withColumn("places", F.lit(None).cast(found.schema["places"].dataType))
    columns = "doc_id long, n_words long, n_removed long, kept binary"
    return found.unionByName(unnamed).mapInArrow(remove_covered, columns).withColumn("kept", F.col("kept").cast("string"))


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its words, those removed as repeats, and the digest of what is kept."""
    kept = remove_repeats(read_documents(spark, base))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
