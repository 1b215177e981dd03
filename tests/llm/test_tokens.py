"""Token ids, token files, packing and SentencePiece: equal to the libraries, and exact round trips."""

from __future__ import annotations

import random

import numpy as np
import pytest

from tickloom.llm import packing, sentence_pieces, token_files, token_ids

TEXTS = ["a  b", " a", "a ", "a\n\nb", "don't 'tis x's, (foo) 12 ab1c", "", "\n", "ΑΣ ß İ x", "a \nb", "\x1c a", "é É. ß!", "x▁y ▁ z", "日本 梦x"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_equal_the_library(name):
    ids = token_ids.TextIds(token_ids.tokenizer_path(name))
    assert [ids.encode(t) for t in TEXTS] == [token_ids.encode_whole(ids.tokenizer, t) for t in TEXTS]


def test_ids_of_words_that_end_in_marks_equal_the_library():
    rng = random.Random(8)
    parts = ["İ", "I", "ı", "é", "e\u0301", "\u0307", "Ş", "ß", "a", "TARİHİ", ",", ".", "!", "'", " ", "-"]
    ids = token_ids.TextIds(token_ids.tokenizer_path("word_bpe_49k.json"))
    for text in ["TARİHİ, yeni", *("".join(rng.choices(parts, k=rng.randrange(1, 9))) for _ in range(5000))]:
        assert ids.encode(text) == token_ids.encode_whole(ids.tokenizer, text), text


def test_pieces_equal_the_library_and_decode():
    pieces = sentence_pieces.PieceModel(token_ids.tokenizer_path("piece_bpe_32k.model"))
    ids = pieces.encode(TEXTS)
    assert [np.frombuffer(i, "<u4").tolist() for i in ids] == [pieces.model.encode(t) for t in TEXTS]
    assert [pieces.decode(i) for i in ids] == [t.replace("▁", " ") for t in TEXTS]


def test_pieces_of_texts_with_markers_equal_the_library():
    rng = random.Random(5)
    parts = ["▁", " ", "▁▁", "  ", "a", "the", "é", "\n", "ing", "."]
    texts = ["".join(rng.choices(parts, k=rng.randrange(9))) for _ in range(5000)]
    pieces = sentence_pieces.PieceModel(token_ids.tokenizer_path("piece_bpe_32k.model"))
    assert [np.frombuffer(i, "<u4").tolist() for i in pieces.encode(texts)] == [pieces.model.encode(t) for t in texts]


def test_documents_are_restored_from_pieces(documents):
    rows = sentence_pieces.encode_pieces(documents([*enumerate(TEXTS[:9]), (20, None)]), token_ids.tokenizer_path("piece_bpe_32k.model"))
    assert {r.doc_id: r.restored for r in rows.collect()} == dict(enumerate(TEXTS[:9])) | {20: ""}


def test_wavelet_matrix_answers_like_a_list():
    rng = random.Random(3)
    ids = [rng.choice([1, 5, 700, 49_000]) for _ in range(3000)]
    matrix = token_files.WaveletMatrix.build(np.array(ids, "<u4"))
    assert matrix.all().tolist() == ids
    for at in (0, 511, 512, 2999):
        assert matrix.access(at) == ids[at]
        assert matrix.count(700, at) == ids[:at].count(700)
    places = [i for i, x in enumerate(ids) if x == 5]
    assert [matrix.find(5, n) for n in (0, 100, len(places) - 1)] == [places[n] for n in (0, 100, -1)]
    assert matrix.count(6) == 0 and matrix.count(2**20) == 0


def test_token_files_give_documents_back_in_order(spark, documents, tmp_path):
    texts = [(i * 7 % 50, f"text {i} " * i) for i in range(50)] + [(None, None)]
    path = token_ids.tokenizer_path("word_bpe_49k.json")
    token_files.write_token_files(documents(texts), f"{tmp_path}/files", path, shard_tokens=300)
    rows = sorted(token_files.read_token_files(spark, f"{tmp_path}/files").collect(), key=lambda r: r.start)
    assert [r.doc_id for r in rows] == [None, *range(50)]
    encode, at, by_id = token_ids.TextIds(path).encode, 0, dict(texts)
    for r in rows:
        assert (r.start, r.n_tokens) == (at, len(r.ids) // 4)
        assert bytes(r.ids) == encode(by_id[r.doc_id] or "") + b"\x01\0\0\0"
        at += r.n_tokens
    assert sum(r.occurrences for r in token_files.count_token(spark, f"{tmp_path}/files", 1).collect()) == 51


def test_packing_places_every_id_once(documents):
    texts = [(i, "word " * (i * 13 % 170)) for i in range(80)] + [(None, None)]
    path = token_ids.tokenizer_path("byte_bpe_50k.json")
    rows = packing.pack(documents(texts), path, length=64, open_sequences=4).collect()
    sequences, parts = {}, {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, len(r.ids) // 4))
        parts.setdefault(r.doc_id, []).append((r.start, bytes(r.ids)))
    for pieces in sequences.values():
        ends = [0] + [a + n for a, n in sorted(pieces)]
        assert [a for a, _ in sorted(pieces)] == ends[:-1] and ends[-1] <= 64
    encode = token_ids.TextIds(path).encode
    assert all(b"".join(p for _, p in sorted(parts[i])) == encode(t or "") + b"\x01\0\0\0" for i, t in texts)
    padded = sum(sum(n for _, n in p) < 64 for p in sequences.values())
    assert padded <= 1
