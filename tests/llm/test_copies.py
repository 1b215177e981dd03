"""Exact copies, near copies and repeated passages against brute force."""

from __future__ import annotations

import random

import xxhash

from tickloom.llm import exact_dedup, simhash_dedup, substring_dedup

ODD = [(None, "same text"), (3, "same text"), (9, "same text"), (9, "same text"), (4, None), (5, ""), (6, "Same text")]


def test_largest_id_stays_and_null_equals_empty(documents):
    rows = exact_dedup.copy_groups(documents(ODD)).collect()
    assert len(rows) == len(ODD)
    assert {(r.doc_id, r.keep_id, r.group_size) for r in rows} == {
        (None, 9, 4), (3, 9, 4), (9, 9, 4), (4, 5, 2), (5, 5, 2), (6, 6, 1)
    }
    assert sorted(r.doc_id for r in rows if r.kept) == [5, 6, 9]


def test_dropping_copies_keeps_columns_and_one_row_a_text(documents):
    docs = documents(ODD)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [5, 6, 9]
    assert exact_dedup.drop_copies(docs.limit(0)).count() == 0


def test_frequent_texts_are_found(documents):
    docs = documents([(i, "often" if i % 3 == 0 else f"text {i}") for i in range(300)])
    rows = exact_dedup.copy_groups(docs, one_in=10).collect()
    assert {r.keep_id for r in rows if r.doc_id % 3 == 0} == {297}
    assert all(r.kept and r.group_size == 1 for r in rows if r.doc_id % 3)


def test_links_equal_all_pairs(spark):
    rng = random.Random(1)
    prints = {rng.getrandbits(64) for _ in range(150)}
    for p in list(prints):
        prints.add(p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(1, 5))))
    signed = {p: p - (p >> 63 << 64) for p in prints}
    table = spark.createDataFrame([(s,) for s in signed.values()], "fingerprint long")
    links = [(r.src, r.dst) for r in simhash_dedup.link_fingerprints(table).collect()]

    def components(pairs):
        root = {s: s for s in signed.values()}
        def find(x):
            while root[x] != x:
                x = root[x]
            return x
        for a, b in pairs:
            root[find(a)] = find(b)
        groups = {}
        for s in root:
            groups.setdefault(find(s), set()).add(s)
        return sorted(map(sorted, groups.values()))

    every = [(signed[a], signed[b]) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 3]
    assert every and components(links) == components(every)


def test_fingerprint_of_odd_texts(documents):
    assert simhash_dedup.fingerprint(b" \n") == 0
    one = xxhash.xxh64_intdigest(b"two words", 42)
    assert simhash_dedup.fingerprint(b"Two  WORDS") % 2**64 == one
    rows = simhash_dedup.near_copies(documents([(2, None), (1, ""), (None, " "), (7, "a b c d"), (8, "A b\tc d")])).collect()
    assert {(r.doc_id, r.component_id) for r in rows} == {(2, 1), (1, 1), (None, 1), (7, 7), (8, 7)}


def test_rows_that_share_an_id_are_judged_apart(documents):
    docs = documents([(3, "a b c d"), (5, "A b c d"), (5, "quite another text here"), (None, "a b  c d"), (6, None), (7, "")])
    kept = simhash_dedup.drop_near_copies(docs)
    assert kept.columns == docs.columns
    rows = {(r.doc_id, r.text) for r in kept.collect()}
    assert rows == {(3, "a b c d"), (5, "quite another text here"), (None, "a b  c d"), (6, None)}


def test_passages_of_earlier_documents_go(documents):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(400)]
    shared = rng.choices(words, k=60)
    texts = []
    for i in range(40):
        own = rng.choices(words, k=rng.randint(0, 50))
        a, b = sorted(rng.choices(range(61), k=2))
        texts.append((i, " ".join(own + shared[a:b] + own[::-1])))
    texts += [(40, None), (41, ""), (None, texts[0][1]), (3, texts[5][1]), (50, "x " * 3000), (51, "x " * 3000)]
    first = {}
    for i, text in texts:
        tokens = (text or "").split()
        for at in range(len(tokens) - 12 if i is not None else 0):
            window = tuple(tokens[at : at + 13])
            first[window] = min(first.get(window, i), i)
    expected = []
    for i, text in texts:
        tokens = (text or "").split()
        gone = set()
        for at in range(len(tokens) - 12 if i is not None else 0):
            if first[tuple(tokens[at : at + 13])] < i:
                gone |= set(range(at, at + 13))
        expected.append((i, len(tokens), len(gone), " ".join(t for n, t in enumerate(tokens) if n not in gone)))
    found = [tuple(r) for r in substring_dedup.remove_repeats(documents(texts)).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)
