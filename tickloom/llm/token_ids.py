"""Token ids of texts by a stored tokenizer, with the pieces between spaces remembered.

Byte-level BPE never merges across white space followed by a word, so the ids
of a text are those of its pieces in order.  Each Python worker keeps the ids
of pieces it has met, up to a bound, and asks the tokenizer only for new ones;
plain words go straight to its merge model.  Texts whose spacing doesn't allow
this are encoded whole.
"""

from __future__ import annotations

import functools
import os
import re
import string
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tickloom.llm.common import text_or_empty
from tickloom.llm.workers import send_package

#: Id that ends every document.
END = 1
#: Pieces remembered by one worker; beyond, it starts anew.
REMEMBERED = 500_000
AFTER_WORD = string.punctuation.replace("'", "")
#: Separators on whose class Python and the tokenizers disagree, and marks of special tokens.
UNUSUAL = re.compile(r"[\x1c-\x1f]|<\|")


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in byte-level vocabularies: printable ones for themselves, then from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(0x100 + n) for n, b in enumerate(others)}


LETTERS = _byte_letters()


class Inseparable(Exception):
    """A piece whose ids depend on its neighbours."""


class PieceIds(dict):
    """Ids (little-endian unsigned 32-bit) of pieces that follow ``lead``, found when first asked for."""

    def __init__(self, tokenizer: Tokenizer, lead: str, lower: bool):
        super().__init__()
        self.tokenizer, self.lead, self.lower = tokenizer, lead, lower
        self.model, self.mark = tokenizer.model, lead.translate(LETTERS)
        self.marks = functools.cache(functools.partial(encode_whole, tokenizer))

    def __missing__(self, piece: str) -> bytes:
        if len(self) >= REMEMBERED:
            self.clear()
        ids = self[piece] = self.find(piece)
        return ids

    def find(self, piece: str) -> bytes:
        if not piece or piece[0].isspace() or piece[-1].isspace():
            raise Inseparable(piece)
        word = piece.rstrip(AFTER_WORD)
        if word and len(word) < len(piece) and word[-1].isalpha() and word[-1] != "İ":
            # Marks after a letter are split from it, but for the dotted capital I: in lower case it ends in a mark itself.
            return self[word] + self.marks(piece[len(word) :])
        if word.isalpha() and (word.isascii() or self._plain(word)):
            letters = word.lower() if self.lower else word
            if not word.isascii():
                letters = letters.encode().decode("latin-1").translate(LETTERS)
            letters = self.mark + letters
            return array("I", [token.id for token in self.model.tokenize(letters)]).tobytes()
        return encode_whole(self.tokenizer, self.lead + piece)

    def _plain(self, word: str) -> bool:
        """Letters below U+0250 but the dotted capital I are their own normal form and have one lower-case letter."""
        return max(word) < "ɐ" and "İ" not in word


def encode_whole(tokenizer: Tokenizer, text: str) -> bytes:
    """The tokenizer's own ids of a text."""
    return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


class TextIds:
    """Encodes texts as ``tokenizer.encode(text, add_special_tokens=False)`` does."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        # A vocabulary with word ends drops white space and case.
        self.drops_space = bool(self.tokenizer.model.end_of_word_suffix)
        self.first = PieceIds(self.tokenizer, "", self.drops_space)
        self.line_feed = encode_whole(self.tokenizer, "\n")
        self.later = self.first if self.drops_space else PieceIds(self.tokenizer, " ", False)

    def encode(self, text: str) -> bytes:
        if UNUSUAL.search(text):
            return encode_whole(self.tokenizer, text)
        if self.drops_space:
            return b"".join(map(self.first.__getitem__, text.split()))
        try:
            # A line feed between two words is a token of its own.
            lines = [line.split(" ") for line in text.split("\n")]
            return self.line_feed.join(
                self.first[line[0]] + b"".join(map(self.later.__getitem__, line[1:])) for line in lines
            )
        except Inseparable:
            return encode_whole(self.tokenizer, text)


@functools.cache
def text_ids(path: str) -> TextIds:
    """One encoder for each worker, with what it remembers."""
    return TextIds(path)


def tokenizer_path(name: str) -> str:
    """A file in the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def with_ids(batches: Iterator[pa.RecordBatch], path: str, end: int = END) -> Iterator[tuple[list, list[np.ndarray]]]:
    """For batches of ``doc_id, text`` the doc ids and each text's ids, the end id included."""
    encode, last = text_ids(path).encode, np.array([end], "<u4").tobytes()
    for batch in batches:
        ids = [np.frombuffer(encode(text) + last, "<u4") for text in batch.column("text").to_pylist()]
        yield batch.column("doc_id").to_pylist(), ids


def texts_to_encode(docs: DataFrame) -> DataFrame:
    """``doc_id, text`` for workers that encode; a null text is empty."""
    send_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), text_or_empty().alias("text"))
