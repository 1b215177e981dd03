"""Removal of byte strings that occurred before, by sorting suffixes one bucket at a time.

A byte goes if a string of 100 bytes that covers it also starts earlier, in a
document with a smaller ``doc_id`` or further up in the same one.  So suffixes
need sorting only by their first 100 bytes, and only to find equal ones.

A sample of positions covers the texts: the 50-byte phrase of smallest
fingerprint in each string of 100 bytes.  Equal strings have their sample at the
same offset, so the phrase names the bucket that both suffixes fall into.
Neighbouring suffixes with one sample form a run with a common rank, the
fingerprint of all its bytes:

* runs of equal rank tie as a whole, however long, and only the first stays;
* runs that share only their phrase are sorted suffix by suffix.

Spark deals buckets to tasks and sorts them on disk where needed; a task keeps
a few rows of a bucket, of whatever size it is.  Runs that repeat an earlier one
of the same batch are settled before the shuffle.

A null text is empty.  Documents with equal ids are in order of their texts'
hash, and rows equal in id and text count as one document.  A null id comes
first.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm.common import read_documents, stored, text_or_empty
from tickloom.llm.workers import send_package

#: Bytes of a string that counts as repeated, and of the phrases that are sampled.
LENGTH, PHRASE = 100, 50
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(int(BASE), -1, 2**64))
#: Texts are fingerprinted in slices of about so many bytes.
SLICE = 4_000_000
#: ``count`` suffixes from ``start`` on, in the bucket of ``phrase``; ``settled`` if an earlier run is known.
RUNS = "settled boolean, phrase long, rank long, doc_id long, version int, start int, count int"
SPANS = "doc_id long, version int, start int, count int, partly boolean"
PLACE = ("doc_id", "version", "start")


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * BASE
    return x ^ (x >> np.uint64(29))


class Fingerprints:
    """Fingerprints of any string in some texts, from sums over all bytes before its ends."""

    def __init__(self, texts: list[bytes]):
        self.lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.starts = np.append(0, np.cumsum(self.lengths))
        data = np.frombuffer(b"".join(texts), np.uint8)
        self.inverse = np.full(len(data) + 1, INVERSE)
        self.inverse[0] = 1
        np.multiply.accumulate(self.inverse, out=self.inverse)
        power = np.full(len(data), BASE)
        power[:1] = 1
        np.multiply.accumulate(power, out=power)
        # Bytes are spread over 64 bits first, or short strings would differ in few places.
        letters = _mixed(np.arange(1, 257, dtype=np.uint64))
        self.sums = np.append(np.uint64(0), np.cumsum(letters[data] * power, dtype=np.uint64))

    def of(self, start: np.ndarray, size: int | np.ndarray) -> np.ndarray:
        """Fingerprints of the strings of ``size`` bytes from ``start`` on, counted over all texts."""
        return _mixed((self.sums[start + size] - self.sums[start]) * self.inverse[start] + np.asarray(size, np.uint64))


def smallest(values: np.ndarray, reach: int) -> np.ndarray:
    """Where the first smallest of every ``reach`` neighbouring values is."""
    best = np.arange(len(values))
    size = 1
    while size < reach:
        # Windows of twice the size, or just enough to reach.
        step = min(size, reach - size)
        left, right = best[:-step], best[step:]
        best = np.where(values[right] < values[left], right, left)
        size += step
    return best


def runs(prints: Fingerprints) -> tuple[np.ndarray, ...]:
    """``phrase, rank, text number, start, count`` of all runs of suffixes in some texts."""
    size = int(prints.starts[-1])
    none = np.zeros(0, np.int64)
    if size < LENGTH:
        return none.astype(np.uint64), none.astype(np.uint64), none, none, none
    phrases = prints.of(np.arange(size - PHRASE + 1), PHRASE)
    sample = smallest(phrases, LENGTH - PHRASE + 1)
    text = np.repeat(np.arange(len(prints.lengths)), prints.lengths)[: len(sample)]
    inside = np.flatnonzero(np.arange(len(sample)) + LENGTH <= prints.starts[text + 1])
    sample, text = sample[inside], text[inside]
    new = np.flatnonzero((np.diff(sample, prepend=-1) != 0) | (np.diff(text, prepend=-1) != 0))
    count, start = np.diff(np.append(new, len(inside))), inside[new]
    rank = prints.of(start, count + LENGTH - 1)
    return phrases[sample[new]], rank, text[new], start - prints.starts[text[new]], count


def _placed(phrase, rank, doc_id, version, start, count) -> pa.RecordBatch:
    """``RUNS`` of a batch; those with an equal, earlier one in it are settled and spread evenly."""
    order = np.lexsort((start, version, doc_id, rank))
    new = np.diff(rank[order].view(np.int64), prepend=0) != 0
    new[:1] = True
    first = order[np.flatnonzero(new)[np.cumsum(new) - 1]] if len(order) else order
    settled = np.zeros(len(order), bool)
    for column in (doc_id, version, start):
        settled[order] |= column[order] != column[first]
    phrase = np.where(settled, _mixed(doc_id.astype(np.uint64) + start.astype(np.uint64)), phrase)
    columns = (settled, phrase.view(np.int64), rank.view(np.int64), doc_id, version, start.astype(np.int32), count.astype(np.int32))
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], [f.split()[0] for f in RUNS.split(", ")])


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch of texts with about ``SLICE`` bytes each, or a single longer text."""
    ends = np.cumsum(batch.column("text").cast(pa.binary()).to_pandas().str.len().to_numpy(np.int64)) if batch.num_rows else np.zeros(0)
    at = 0
    while at < batch.num_rows:
        past = max(at + 1, int(np.searchsorted(ends, (ends[at - 1] if at else 0) + SLICE)))
        yield batch.slice(at, past - at)
        at = past


def place_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The runs of ``doc_id, version, text`` rows."""
    for batch in (part for whole in batches for part in _slices(whole)):
        phrase, rank, text, start, count = runs(Fingerprints(batch.column("text").to_pylist()))
        ids, versions = (batch.column(name).to_numpy() for name in PLACE[:2])
        yield _placed(phrase, rank, ids[text], versions[text], start, count)


def place_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every suffix of the runs that ``places`` lists, as a run of its own."""
    for batch in (part for whole in batches for part in _slices(whole)):
        prints = Fingerprints(batch.column("text").to_pylist())
        lists = batch.column("places")
        text = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        start, count = (lists.flatten().field(name).to_numpy() for name in ("start", "count"))
        text, start = np.repeat(text, count), np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
        rank = prints.of(prints.starts[text] + start, LENGTH)
        ids, versions = (batch.column(name).to_numpy() for name in PLACE[:2])
        yield _placed(rank, rank, ids[text], versions[text], start, np.ones(len(start), np.int32))


def sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``SPANS`` that occurred before, and those to sort suffix by suffix, from runs in order of bucket, rank and place."""
    names = [f.split()[0] for f in RUNS.split(", ")]
    nothing = {name: np.zeros(0, np.int64) for name in names}
    # Runs that are first of their rank and alone in the bucket that the last batch ended in.
    waiting, before, shared_before = nothing, None, False
    for batch in batches:
        rows = {name: batch.column(name).to_numpy(zero_copy_only=False) for name in names}
        if not batch.num_rows:
            continue
        new_bucket = np.append(True, (np.diff(rows["phrase"]) != 0) | np.diff(rows["settled"]))
        new_rank = new_bucket | np.append(True, np.diff(rows["rank"]) != 0)
        goes_on = before is not None and all(before[name] == rows[name][0] for name in ("settled", "phrase"))
        same_rank = goes_on and before["rank"] == rows["rank"][0]
        first = np.flatnonzero(new_rank)[np.cumsum(new_rank) - 1]
        firsts = {name: rows[name][first] for name in PLACE}
        if same_rank:
            for name in PLACE:
                firsts[name][first == 0] = before[name]
        known = rows["settled"] | np.logical_or.reduce([rows[name] != firsts[name] for name in PLACE])
        bucket = np.cumsum(new_bucket) - 1
        ranks = np.bincount(bucket, new_rank)
        if goes_on:
            ranks[0] += shared_before + (not same_rank)
        shared = ranks[bucket] > 1
        # What waited is shared now, or goes on waiting, or was alone.
        if len(waiting["start"]) and goes_on and ranks[0] > 1:
            yield _spans(waiting, np.ones(len(waiting["start"]), bool))
        if not goes_on or ranks[0] > 1:
            waiting = nothing
        yield _spans({name: rows[name][known | shared] for name in names}, ~known[known | shared])
        wait = ~known & ~shared & (bucket == bucket[-1])
        kept = {name: rows[name][wait] for name in names}
        waiting = kept if bucket[-1] else {name: np.concatenate((waiting[name], kept[name])) for name in names}
        shared_before = bool(ranks[-1] > 1)
        before = {name: rows[name][-1] for name in names} | {name: firsts[name][-1] for name in PLACE}


def _spans(rows: dict[str, np.ndarray], partly: np.ndarray) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.int32(), pa.int32(), pa.int32())
    columns = [pa.array(rows[name], kind) for name, kind in zip((*PLACE, "count"), kinds, strict=True)]
    return pa.RecordBatch.from_arrays([*columns, pa.array(partly)], [f.split()[0] for f in SPANS.split(", ")])


def remove_covered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``n_bytes, n_removed, n_spans, kept`` from texts and the ``places`` of suffixes that occurred before."""
    for batch in (part for whole in batches for part in _slices(whole)):
        n_removed, n_spans, kept = [], [], []
        texts = batch.column("text").to_pylist()
        for text, places in zip(texts, batch.column("places"), strict=True):
            removed = spans = 0
            if places.is_valid:
                edges = np.zeros(len(text) + 1, np.int64)
                start, count = (places.values.field(name).to_numpy() for name in ("start", "count"))
                np.add.at(edges, start, 1)
                np.add.at(edges, start + count + LENGTH - 1, -1)
                covered = np.cumsum(edges[:-1]) > 0
                removed, spans = int(covered.sum()), int((np.diff(covered, prepend=False) & covered).sum())
                text = np.frombuffer(text, np.uint8)[~covered].tobytes()
            n_removed.append(removed)
            n_spans.append(spans)
            kept.append(text)
        counts = [pa.array(c, pa.int64()) for c in (list(map(len, texts)), n_removed, n_spans)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *counts, pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row; ``kept`` may cut characters and so is binary."""
    send_package(docs.sparkSession)
    text = text_or_empty()
    # A null id is below all others.
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    texts = docs.select(doc_id.alias("doc_id"), F.hash(text).alias("version"), text.cast("binary").alias("text"))

    def in_buckets(placed: DataFrame) -> DataFrame:
        order = ("settled", "phrase", "rank", *PLACE)
        return placed.repartition("phrase").sortWithinPartitions(*order).mapInArrow(sort_buckets, SPANS)

    def by_text(spans: DataFrame) -> DataFrame:
        return spans.groupBy("doc_id", "version").agg(F.collect_list(F.struct("start", "count")).alias("places"))

    found = stored(in_buckets(texts.mapInArrow(place_runs, RUNS)), "suffix-runs")
    single = texts.join(by_text(found.where("partly")), ["doc_id", "version"]).mapInArrow(place_suffixes, RUNS)
    repeats = found.where("not partly").unionByName(in_buckets(single).where("not partly"))
    columns = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    kept = texts.join(by_text(repeats), ["doc_id", "version"], "left").mapInArrow(remove_covered, columns)
    return kept.withColumn("doc_id", F.nullif("doc_id", F.lit(-(2**63))))


def document_repeated_bytes(spark: SparkSession, base: str) -> DataFrame:
    """Every document with its bytes, those removed as repeats, and the digest of what is kept."""
    kept = remove_repeated_bytes(read_documents(spark, base))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
