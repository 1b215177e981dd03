"""Tokenizer alignment against the tokenizers' own libraries and plain counting."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tickloom.llm import tokenizer_alignment as alignment

TOKENIZERS = os.environ["TOKENIZER_DIR"]
COLUMNS = "doc_id long, text string, block long, n_a int"


@pytest.fixture(scope="module")
def libraries():
    a = Tokenizer.from_file(f"{TOKENIZERS}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    return a, SentencePieceProcessor(model_file=f"{TOKENIZERS}/piece_bpe_32k.model")


def tokens(text, libraries):
    """Ids with the places their bytes begin and end, or nothing."""
    a, b = libraries
    if not text:
        return [], []
    letters = {letter: byte for byte, letter in alignment.LETTERS.items()}
    parts_a = [(i, bytes(letters[c] for c in a.id_to_token(i))) for i in a.encode(" " + text, add_special_tokens=False).ids]
    parts_b = [(i, bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
    placed = []
    for parts in (parts_a, parts_b):
        if b"".join(p for _, p in parts) != (" " + text).encode():
            return [], []
        ends = np.cumsum([len(p) for _, p in parts]).tolist()
        placed.append([(i, end - len(p), end) for (i, p), end in zip(parts, ends, strict=True)])
    return placed


def expected(rows, libraries):
    placed = [tokens(text, libraries) for _, text in rows]
    links = [[(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]] for a, b in placed]
    counts = Counter(pair for document in links for pair in set(document))
    highest = {}
    for (a, _), n in counts.items():
        highest[a] = max(highest.get(a, 0), n)
    for (doc_id, _), (a, b), own in zip(rows, placed, links, strict=True):
        cuts = sorted({x[2] for x in a} & {y[2] for y in b})
        inside = lambda tokens, low, high: ",".join(str(t[0]) for t in tokens if low < t[2] <= high)
        groups = [f"{inside(a, low, high)}|{inside(b, low, high)}" for low, high in zip([0, *cuts], cuts, strict=False)]
        best = sum(counts[pair] == highest[pair[0]] for pair in own)
        digest = sha256(";".join(groups).encode()).hexdigest() if groups else ""
        yield doc_id, len(a), len(b), len(groups), len(own), best, sum(map(counts.__getitem__, own)), digest


def odd_texts(count):
    rng = random.Random(3)
    parts = [" ", "  ", "\n", "\n\n", "\t", "\r\n", "\x1c", "　", "\xa0", "word", "Don't", "naïve", "été", "1,234.5", "中文字", "🙂", "_x", "<|endoftext|>", "<s>", "</s>", "<0x41>", "İ", "..."]
    return ["".join(rng.choices(parts, k=rng.randrange(1, 12))) for _ in range(count)]


def test_words_give_what_whole_texts_give(libraries):
    words = alignment.AlignedWords(f"{TOKENIZERS}/byte_bpe_50k.json", f"{TOKENIZERS}/piece_bpe_32k.model")
    for text in odd_texts(4000):
        numbers = words.numbers(text)
        a, b = tokens(text, libraries)
        cuts = sorted({x[2] for x in a} & {y[2] for y in b})
        assert sum(words.sizes[4 * n] for n in numbers) == len(a), text
        assert sum(words.sizes[4 * n + 2] for n in numbers) == len(cuts), text


@pytest.mark.parametrize("documents", [1, 7, 40, 3000])
def test_bitmaps_return_every_link(documents):
    rng = np.random.default_rng(documents)
    pair, doc = rng.integers(0, 5, 9000) ** 3, rng.integers(0, documents, 9000)
    row = alignment.bitmaps(np.sort(pair << 15 | doc), documents) | {"documents": documents}
    bitmap, held = alignment.documents_in(row)
    planes = np.frombuffer(row["planes"], "u1").astype(int)[bitmap]
    found = Counter()
    for p, d, plane in zip(np.frombuffer(row["pairs"], "<u4")[bitmap].tolist(), held.tolist(), planes.tolist(), strict=True):
        found[p, d] += 2 ** max(plane - 1, 0)
    assert found == Counter(zip(pair.tolist(), doc.tolist(), strict=True))


def test_scores_equal_plain_counting(spark, tmp_path, libraries):
    texts = [None, "", "same text here", "same text here", "with ▁ mark", "a a a a a a a b", "x" * 300, "long text " * 200, *odd_texts(60)]
    rows = [*enumerate(texts), (3, "same id"), (None, "no id")]
    spark.createDataFrame([(*row, 1, 2) for row in rows], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    found = alignment.document_alignment(spark, str(tmp_path)).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected(rows, libraries)))


def test_no_documents(spark, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    assert alignment.document_alignment(spark, str(tmp_path)).collect() == []
