"""SentencePiece encoding and decoding, sharing the forward pass between words with a common beginning.

The model merges characters by pair, best score first, and no piece reaches
across a space, so a text is encoded word by word, each with its space marker.
The distinct words of a batch are sorted, which makes them the depth-first
order of a trie.  As in a Viterbi search a forward pass finds for every prefix
its last piece, from those of shorter prefixes: the one piece that the model
keeps apart from the piece before it.  Words reuse the states of the prefix
they share with the word before, and the pieces are read backwards.

Characters the model lacks become their UTF-8 bytes.  A null or empty text has
no pieces.  Decoding returns the text, with a space for every ``▁`` in it, as the
model cannot tell them apart.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tickloom.llm.common import read_documents
from tickloom.llm.token_ids import texts_to_encode, tokenizer_path

SPACE = "▁"
#: A character without a piece, so never merged: what follows it is encoded as if it began the text.
APART = "\n"
SEGMENTS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")
#: Words and pairs of pieces remembered by one worker; beyond, it starts anew.
REMEMBERED = 500_000
SLICE = 2000


class PieceModel:
    """Encodes and decodes texts as the model's own library does."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.vocab_size())]
        ordinary = [not (self.model.is_byte(i) or self.model.is_control(i) or self.model.is_unknown(i)) for i in range(len(pieces))]
        self.ids = {piece: i for i, piece in enumerate(pieces) if ordinary[i]}
        self.longest = max(map(len, self.ids))
        self.pieces = pieces
        self.bytes = [
            p.replace(SPACE, " ").encode() if ordinary[i] else bytes([int(p[1:-1], 16)]) if self.model.is_byte(i) else b""
            for i, p in enumerate(pieces)
        ]
        self.apart: dict[tuple[int, int], bool] = {}
        self.words: dict[str, bytes] = {}

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether the model encodes two pieces in a row as themselves. ``left`` is negative at a start."""
        known = self.apart.get((left, right))
        if known is None:
            if len(self.apart) >= REMEMBERED:
                self.apart.clear()
            pair = [i for i in (left, right) if i >= 0]
            known = self.model.encode(APART + "".join(self.pieces[i] for i in pair))[2:] == pair
            self.apart[left, right] = known
        return known

    def _last_piece(self, word: str, end: int, before: list[tuple[int, int]]) -> tuple[int, int]:
        """The last piece of ``word[:end]`` and its length; -1 for a character without a piece."""
        for size in range(min(end, self.longest), 0, -1):
            piece = self.ids.get(word[end - size : end])
            if piece is not None and self._stay_apart(before[end - size][0], piece):
                return piece, size
        return -1, 1

    def encode_words(self, words: Iterable[str]) -> None:
        """Remember the ids of marked words; they are sorted and share their prefixes' states."""
        previous, states = "", [(-1, 0)]
        for word in sorted(words):
            shared, most = 0, min(len(previous), len(word))
            while shared < most and previous[shared] == word[shared]:
                shared += 1
            del states[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                states.append(self._last_piece(word, end, states))
            ids, end = [], len(word)
            while end:
                piece, size = states[end]
                if piece < 0:
                    ids += [self.model.piece_to_id(f"<0x{byte:02X}>") for byte in reversed(word[end - 1].encode())]
                else:
                    ids.append(piece)
                end -= size
            self.words[word] = np.array(ids[::-1], "<u4").tobytes()
            previous = word

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, little-endian unsigned 32-bit."""
        split = []
        for text in texts:
            words = [SPACE + word for word in text.split(" ")] if text else []
            split.append(SEGMENTS.findall("".join(words)) if SPACE in words or SPACE in text else words)
        new = {word for words in split for word in words} - self.words.keys()
        if len(self.words) + len(new) > REMEMBERED:
            self.words.clear()
            new = {word for words in split for word in words}
        # Runs of spaces tie in score, which the library resolves.
        runs = {word for word in new if SPACE * 2 in word}
        self.words |= {word: np.array(self.model.encode(APART + word)[2:], "<u4").tobytes() for word in runs}
        self.encode_words(new - runs)
        return [b"".join(map(self.words.__getitem__, words)) for words in split]

    def decode(self, ids: bytes) -> str:
        """The text of some ids, without the space that encoding puts first."""
        text = b"".join(map(self.bytes.__getitem__, np.frombuffer(ids, "<u4").tolist()))
        return text.decode("utf-8", "replace").removeprefix(" ")


@functools.cache
def piece_model(path: str) -> PieceModel:
    """One model for each worker, with what it remembers."""
    return PieceModel(path)


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch, so that only so many texts are held as words at a time."""
    return (batch.slice(at, SLICE) for at in range(0, batch.num_rows, SLICE))


def encode_pieces(docs: DataFrame, model: str) -> DataFrame:
    """``doc_id, ids, restored`` for every row: the ids and the text decoded from them."""

    def batches(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_model(model)
        for batch in (part for whole in rows for part in slices(whole)):
            ids = pieces.encode(batch.column("text").to_pylist())
            texts = pa.array(map(pieces.decode, ids), pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(ids, pa.binary()), texts], ["doc_id", "ids", "restored"])

    return texts_to_encode(docs).mapInArrow(batches, "doc_id long, ids binary, restored string")


def document_pieces(spark: SparkSession, base: str) -> DataFrame:
    """Every document's number of pieces, their checksum, and the digest of the text decoded from them."""
    encoded = encode_pieces(read_documents(spark, base), tokenizer_path("piece_bpe_32k.model"))
    return encoded.select(
        "doc_id",
        F.floor(F.octet_length("ids") / 4).cast("long").alias("n_pieces"),
        F.crc32("ids").alias("ids_crc32"),
        F.sha2("restored", 256).alias("restored_sha256"),
    )
