"""The Merkle manifest against a tree built level by level in memory."""

from __future__ import annotations

import itertools
from hashlib import sha256
from zlib import crc32

import pytest

from tickloom.llm import merkle_manifest

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, tree string, place int"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars, *_):
    values = ("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text))
    return digest(*values)


def tree(nodes):
    """The root of some digests, and the siblings of each on the way up."""
    siblings, places = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for n, place in enumerate(places):
            run = nodes[place // 2 * 2 : place // 2 * 2 + 2]
            siblings[n] += run[:place % 2] + run[place % 2 + 1 :]
        nodes, places = [digest(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)], [place // 2 for place in places]
    return nodes[0], siblings


def expected(rows):
    by_language = {}
    for lang, group in itertools.groupby(sorted(rows, key=lambda r: (r[2] is not None, (r[2] or "").encode())), key=lambda r: r[2]):
        group = sorted(group, key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r)))
        by_language[lang] = group, *tree([leaf(*r) for r in group])
    root, above = tree([subroot for _, subroot, _ in by_language.values()])
    for (group, subroot, siblings), over in zip(by_language.values(), above, strict=True):
        for row, beside in zip(group, siblings, strict=True):
            untouched = row[0] is None or crc32(str(row[0]).encode()) % 7 or row[4] is None
            yield row[0], leaf(*row), subroot, root, digest(*beside, *over), bool(untouched)


def documents(count):
    rows = [(i * 3, f"text {i}", ("en" if i % 3 else ("de", None, "Ü", "")[i % 4]), "web" if i % 4 else None, i if i % 5 else None, "x", 1) for i in range(count)]
    return rows + rows[:1] + [(None, None, "de", "", 0, None, None), (1, "é\x00" * 5000, "en", None, None, None, None)]


@pytest.mark.parametrize("levels", [1, 2, 3])
def test_blocks_of_any_height_make_one_tree(monkeypatch, levels):
    monkeypatch.setattr(merkle_manifest, "LEVELS", levels)
    digests = [digest(str(i)).encode() for i in range(11)]
    nodes, tables = digests, []
    while len(nodes) > 1:
        cut = [nodes[i : i + 2**levels] for i in range(0, len(nodes), 2**levels)]
        tables.append((cut, merkle_manifest.levels_in_block({"nodes": len(nodes)})))
        nodes = [merkle_manifest.sweep_up(block, tables[-1][1])[0] for block in cut]
    proofs = [("", b"")]
    for cut, height in reversed(tables):
        proofs = [
            proof
            for block, top in zip(cut, proofs, strict=True)
            for proof in merkle_manifest.sweep_down(merkle_manifest.sweep_up(block, height)[1], len(block), *top)
        ]
    root, siblings = tree([d.decode() for d in digests])
    assert nodes == [root.encode()] and [p[1].decode() for p in proofs] == ["".join(s) for s in siblings]
    assert {merkle_manifest.fold(d, *p) for d, p in zip(digests, proofs, strict=True)} == {root.encode()}


def test_equals_a_tree_in_memory(spark, tmp_path):
    # One language has more documents than a block.
    rows = documents(9000)
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    found = merkle_manifest.document_proofs(spark, str(tmp_path)).collect()
    assert sorted((r[0] or -1, *r[1:5], r.verified) for r in found) == sorted((r[0] or -1, *r[1:]) for r in expected(rows))
    assert all((r.folded_root == r.root) == r.verified for r in found)


@pytest.mark.parametrize("rows", [[], [(5, "alone", None, None, 1, None, None)]])
def test_no_document_and_one(spark, tmp_path, rows):
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    found = merkle_manifest.document_proofs(spark, str(tmp_path)).collect()
    assert [tuple(r)[:5] for r in found] == [r[:5] for r in (expected(rows) if rows else [])]
