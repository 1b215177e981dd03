"""Removal of repeated bytes against a search for every string of 100 bytes."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from tickloom.llm import suffix_dedup as suffixes

COLUMNS = "doc_id long, text string, phrase string, start int"


def expected(rows):
    """Rows must have distinct ids."""
    seen, results = set(), []
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is not None, row[0])):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for start in range(len(data) - 99):
            string = data[start : start + 100]
            gone[start : start + 100] |= string in seen
            seen.add(string)
        spans = int((np.diff(gone, prepend=False) & gone).sum()) if len(data) else 0
        kept = bytes(b for b, g in zip(data, gone.tolist(), strict=True) if not g)
        results.append((doc_id, len(data), int(gone.sum()), spans, sha256(kept).hexdigest()))
    return results


def texts(seed, count):
    rng = random.Random(seed)
    passages = ["".join(rng.choices("abcdé ", k=rng.choice([40, 99, 100, 101, 180, 400]))) for _ in range(8)]
    made = ["".join(rng.choice([rng.choice(passages), "".join(rng.choices("xyz", k=30))]) for _ in range(rng.randrange(6))) for _ in range(count)]
    return made + [None, "", "a" * 350, "ab" * 120, passages[-1], passages[-1], "long " * 2000]


def test_equals_a_search_for_every_string(spark, tmp_path):
    rows = list(enumerate(texts(1, 120))) + [(None, "b" * 130)]
    random.Random(0).shuffle(rows)
    spark.createDataFrame([(*row, "own", 1) for row in rows], COLUMNS).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = suffixes.document_repeated_bytes(spark, str(tmp_path)).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected(rows)))


def test_equal_rows_count_as_one_document(spark):
    text = "".join(random.Random(1).choices("abcdef", k=300))
    rows = [(1, text), (1, text), (2, text), (1, "other")]
    found = suffixes.remove_repeated_bytes(spark.createDataFrame([(*row, "", 1) for row in rows], COLUMNS)).collect()
    assert sorted((r.doc_id, r.n_bytes, r.n_removed) for r in found) == [(1, 5, 0), (1, 300, 0), (1, 300, 0), (2, 300, 300)]
    assert suffixes.remove_repeated_bytes(spark.createDataFrame([], COLUMNS)).count() == 0


@pytest.mark.parametrize("size", [1, 2, 3, 7])
def test_buckets_may_span_batches(size):
    rng = np.random.default_rng(size)
    rows = sorted({tuple(map(int, r)) for r in rng.integers(0, [2, 6, 3, 3, 1, 4], (150, 6))})
    names = [f.split()[0] for f in suffixes.RUNS.split(", ")]
    table = pa.table([pa.array([bool(r[0]) for r in rows]), *(pa.array([r[i] for r in rows]) for i in range(1, 6)), pa.array([1] * len(rows))], names)
    found = pa.Table.from_batches(suffixes.sort_buckets(iter(table.to_batches(max_chunksize=size)))).to_pylist()
    first, ranks = {}, {}
    for settled, phrase, rank, *place in rows:
        first.setdefault((settled, phrase, rank), place)
        ranks.setdefault((settled, phrase), set()).add(rank)
    wanted = []
    for settled, phrase, rank, *place in rows:
        known = bool(settled) or place != first[settled, phrase, rank]
        if known or len(ranks[settled, phrase]) > 1:
            wanted.append((*place, not known))
    assert sorted((r["doc_id"], r["version"], r["start"], r["partly"]) for r in found) == sorted(wanted)
