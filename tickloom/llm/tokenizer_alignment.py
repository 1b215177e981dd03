"""How two tokenizers cut the same texts, and which of their tokens usually meet.

A byte-level BPE (A) and a SentencePiece BPE (B) encode each text with a space
before it.  Where both end a token, a group ends.  A token of A and one of B
whose bytes overlap are linked; the two ids are a pair.

Words repeat, so a worker aligns each word once.  Neither tokenizer joins
characters across a space after a word, so the tokens of a text are those of its
words.

Pairs are counted by an inverted index.  A block of documents has, for every
pair in it, a bitmap of the documents that hold the pair, and further bitmaps
for the binary digits of how often they hold it beyond once.  Bitmaps are
stored as lists of documents where those are shorter.  Only pairs and the sizes
of their bitmaps are shuffled to count documents.  The counts go back to the
blocks, whose bitmaps then give every document its scores.

Rows stand for themselves, also repeated ones.  A null or empty text has no
tokens, and neither has a text that one of the tokenizers does not give back
byte by byte.  An empty table gives no rows.
"""

from __future__ import annotations

import functools
import re
from array import array
from collections.abc import Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tickloom.llm.common import read_documents, stored
from tickloom.llm.token_ids import LETTERS, TextIds, encode_whole, texts_to_encode, tokenizer_path

SPACE = "▁"
#: Before a space between two characters that are not white space.
BETWEEN_WORDS = re.compile(r"(?<=\S)(?= \S)")
#: Words remembered by one worker; beyond, it starts anew.
REMEMBERED = 250_000
#: A block of documents ends at either size.
BLOCK_DOCUMENTS, BLOCK_WORDS = 2**15, 2_000_000
#: Shares of the pairs that are counted apart, by A's id.
BUCKETS = 256
#: Documents of a block, and the bitmaps of one share of its pairs.
DOCUMENT = "doc int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
BITMAPS = "documents int, pairs binary, planes binary, popcounts binary, lists binary, bits binary"
BLOCKS = f"block long, bucket int, {DOCUMENT}, {BITMAPS}"
COUNTS = "block long, bucket int, counts binary, best binary"
SIZES = ("n_a", "n_b", "n_groups", "n_links")
RESULT = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def align(a: list[int], b: list[int], size_a: list[int], size_b: list[int]) -> tuple[list[str], list[int]]:
    """The groups of two lists of ids for the same bytes, as text, and the linked ids as numbers of pairs."""
    groups, links = [], []
    i = j = from_i = from_j = 0
    end_a, end_b = size_a[a[0]], size_b[b[0]]
    while True:
        links.append(a[i] << 15 | b[j])
        if end_a < end_b:
            i += 1
            end_a += size_a[a[i]]
        elif end_b < end_a:
            j += 1
            end_b += size_b[b[j]]
        else:
            i, j = i + 1, j + 1
            groups.append(",".join(map(str, a[from_i:i])) + "|" + ",".join(map(str, b[from_j:j])))
            if i == len(a):
                return groups, links
            from_i, from_j = i, j
            end_a += size_a[a[i]]
            end_b += size_b[b[j]]


class AlignedWords:
    """Numbers of the words aligned so far.

    A word stands for itself with a space before it, unless it begins with the white space before it.
    """

    def __init__(self, path_a: str, path_b: str):
        self.a = TextIds(path_a)
        # Special tokens' strings are ordinary text.
        self.a.tokenizer.encode_special_tokens = True
        self.b = SentencePieceProcessor(model_file=path_b)
        letters = {letter: byte for byte, letter in LETTERS.items()}
        vocabulary = sorted((i, token) for token, i in self.a.tokenizer.get_vocab().items())
        self.bytes_a = [bytes(letters.get(c, 0) for c in token) for _, token in vocabulary]
        pieces = [self.b.id_to_piece(i) for i in range(self.b.vocab_size())]
        self.bytes_b = [bytes([int(p[1:-1], 16)]) if self.b.is_byte(i) else p.replace(SPACE, " ").encode() for i, p in enumerate(pieces)]
        self.size_a, self.size_b = list(map(len, self.bytes_a)), list(map(len, self.bytes_b))
        self.forget()

    def forget(self) -> None:
        """Start anew; numbers given before are no longer valid."""
        self.known: dict[str, int] = {}
        self.groups: list[str] = []
        #: Ids of A, ids of B, groups and links of each word; without links the word is not given back.
        self.sizes = array("I")
        self.links = array("I")

    def ids_of_a(self, word: str) -> tuple[bytes, bytes]:
        """A word with what stands before it, in UTF-8, and A's ids of both."""
        if word[0] == " ":
            return word.encode(), encode_whole(self.a.tokenizer, word)
        if word[0] == "\n":
            return word.encode(), self.a.line_feed + self.a.first.find(word[1:])
        return b" " + word.encode(), self.a.later.find(word)

    def numbers(self, text: str) -> list[int]:
        """The numbers of a text's words, in order; new words are aligned."""
        words = words_of(text)
        new = list(set(words).difference(self.known))
        # The model puts a space before each word itself, also before a line feed.
        for word, b in zip(new, self.b.encode([word.removeprefix(" ") for word in new], num_threads=1), strict=True):
            marked, ids = self.ids_of_a(word)
            a, b = memoryview(ids).cast("I").tolist(), b[1:] if word[0] == "\n" else b
            groups, links = [], []
            if b"".join([self.bytes_a[i] for i in a]) == marked == b"".join([self.bytes_b[i] for i in b]):
                groups, links = align(a, b, self.size_a, self.size_b)
            self.sizes.extend((len(a), len(b), len(groups), len(links)))
            self.links.extend(links)
            self.known[word] = len(self.groups)
            self.groups.append(";".join(groups))
        return list(map(self.known.__getitem__, words))


def words_of(text: str) -> list[str]:
    """A text as words that both tokenizers encode apart from each other."""
    if not text:
        return []
    if text.replace("\n", " ").split(" ") != text.split():
        # White space other than single spaces and line feeds between words.
        return BETWEEN_WORDS.split(" " + text)
    return text.replace("\n", " \n").split(" ")


@functools.cache
def aligned_words(path_a: str, path_b: str) -> AlignedWords:
    """One memory of words for each worker."""
    return AlignedWords(path_a, path_b)


def bitmaps(keys: np.ndarray, documents: int) -> dict[str, bytes]:
    """Compressed bitmaps from sorted ``pair << 15 | document``, one key for every link.

    Plane 0 of a pair has the documents that hold it.  Plane ``k`` has those whose further links include ``2**(k-1)``.
    """
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    further, keys = np.diff(np.append(first, len(keys))) - 1, keys[first]
    planes = [keys]
    while further.any():
        planes.append(keys[further & 1 == 1])
        keys, further = keys[further > 1], further[further > 1] >> 1
    number = np.repeat(np.arange(len(planes)), list(map(len, planes)))
    keys = np.concatenate(planes)
    new = np.flatnonzero((np.diff(keys >> 15, prepend=-1) != 0) | (np.diff(number, prepend=-1) != 0))
    sizes = np.diff(np.append(new, len(keys)))
    held = keys & (2**15 - 1)
    dense = sizes > documents // 16
    bits = np.zeros((int(dense.sum()), documents), bool)
    in_dense = np.repeat(dense, sizes)
    bits[np.repeat(np.arange(len(bits)), sizes[dense]), held[in_dense]] = True
    return {
        "pairs": (keys[new] >> 15).astype("<u4").tobytes(),
        "planes": number[new].astype("u1").tobytes(),
        "popcounts": sizes.astype("<u4").tobytes(),
        "lists": held[~in_dense].astype("<u2").tobytes(),
        "bits": np.packbits(bits, axis=1).tobytes(),
    }


def documents_in(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """The bitmaps of a row: each set bit's bitmap and document."""
    sizes = np.frombuffer(row["popcounts"], "<u4")
    dense = sizes > row["documents"] // 16
    width = -(-row["documents"] // 8)
    bits = np.frombuffer(row["bits"], "u1").reshape(-1, width)
    which, held = np.nonzero(np.unpackbits(bits, axis=1, count=row["documents"]))
    lists = np.repeat(np.flatnonzero(~dense), sizes[~dense])
    return np.append(lists, np.flatnonzero(dense)[which]), np.append(np.frombuffer(row["lists"], "<u2"), held)


def block_rows(block: int, words: AlignedWords, doc_ids: list[int], numbers: array, ends: list[int], digests: list[str]) -> pa.RecordBatch:
    """``BLOCKS`` rows of some documents, given the words of all and where each document's end."""
    numbers, ends = np.array(numbers, np.int64), np.array(ends, np.int64)
    sizes = np.array(words.sizes, np.int64).reshape(-1, 4)
    starts = np.append(0, np.cumsum(sizes[:, 3]))
    counts = np.diff(ends, prepend=0)
    doc = np.repeat(np.arange(len(ends)), counts)
    # A document with a word that is not given back has no tokens at all.
    lost = np.bincount(doc[sizes[numbers, 3] == 0], minlength=len(ends)) > 0
    totals = [np.where(lost, 0, np.bincount(doc, sizes[numbers, column], len(ends))).astype(np.int64) for column in range(4)]
    kept = ~lost[doc]
    numbers, doc = numbers[kept], doc[kept]
    links = sizes[numbers, 3]
    at = np.repeat(starts[numbers] - np.cumsum(links) + links, links) + np.arange(links.sum())
    pairs = np.array(words.links, np.int64)[at] if len(at) else at.astype(np.int64)
    bucket = (pairs >> 15) % BUCKETS
    keys = np.sort(bucket << 46 | pairs << 15 | np.repeat(doc, links))
    cuts = np.searchsorted(keys, np.arange(BUCKETS + 1) << 46)
    rows = [
        {"block": block, "bucket": -1, "doc": n, "doc_id": doc_id, "groups_sha256": "" if none else digest, **dict(zip(SIZES, each, strict=True))}
        for n, (doc_id, digest, none, *each) in enumerate(zip(doc_ids, digests, lost | (counts == 0), *(t.tolist() for t in totals), strict=True))
    ]
    for bucket in np.flatnonzero(np.diff(cuts)).tolist():
        share = keys[cuts[bucket] : cuts[bucket + 1]] & (2**46 - 1)
        rows.append({"block": block, "bucket": bucket, "documents": len(ends), **bitmaps(share, len(ends))})
    return pa.RecordBatch.from_pylist(rows, schema(BLOCKS))


def schema(ddl: str) -> pa.Schema:
    """An Arrow schema from column names and types."""
    kinds = {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (field.split() for field in ddl.split(", "))])


def count_documents(rows: pa.Table) -> pa.Table:
    """``COUNTS`` for a share of all pairs: how many documents hold each, and whether it is the best of its id of A."""
    parts = rows.to_pylist()
    present = [np.frombuffer(row["planes"], "u1") == 0 for row in parts]
    pairs, counts = (
        np.concatenate([np.frombuffer(row[name], "<u4")[keep] for row, keep in zip(parts, present, strict=True)])
        for name in ("pairs", "popcounts")
    )
    distinct, at = np.unique(pairs, return_inverse=True)
    totals = np.bincount(at, counts).astype("<u8")
    first = np.flatnonzero(np.diff(distinct >> 15, prepend=-1))
    highest = np.repeat(np.maximum.reduceat(totals, first), np.diff(np.append(first, len(distinct))))
    cuts = np.cumsum([keep.sum() for keep in present])[:-1]
    columns = [[part.tobytes() for part in np.split(values[at], cuts)] for values in (totals, totals == highest)]
    return pa.Table.from_arrays([rows["block"], rows["bucket"], *map(pa.array, columns)], schema=schema(COUNTS))


def score_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``RESULT`` rows from those of blocks: first a block's documents, then the counts and bitmaps of each share."""
    held: list[dict] = []
    counts: dict = {}
    sums = np.zeros((2, BLOCK_DOCUMENTS))

    def scored() -> pa.RecordBatch:
        best, total = sums[:, : len(held)].astype(np.int64).tolist()
        rows = [row | {"n_best": b, "count_sum": t} for row, b, t in zip(held, best, total, strict=True)]
        return pa.RecordBatch.from_pylist(rows, schema(RESULT))

    for row in chain.from_iterable(batch.to_pylist() for batch in batches):
        if row["bucket"] < 0:
            if held and held[0]["block"] != row["block"]:
                yield scored()
                held = []
                sums[:] = 0
            held.append(row)
        elif row["counts"] is not None:
            counts = row
        else:
            planes = np.frombuffer(row["planes"], "u1").astype(np.int64)
            pairs = np.frombuffer(row["pairs"], "<u4")
            at = np.searchsorted(pairs[planes == 0], pairs)
            links = 1 << np.maximum(planes - 1, 0)
            bitmap, doc = documents_in(row)
            for total, name, kind in ((sums[0], "best", "?"), (sums[1], "counts", "<u8")):
                scores = np.frombuffer(counts[name], kind)[at] * links
                total += np.bincount(doc, scores[bitmap], BLOCK_DOCUMENTS)
    if held:
        yield scored()


def tokenizer_agreement(docs: DataFrame, path_a: str, path_b: str) -> DataFrame:
    """``RESULT`` for every row: its tokens, groups and links, and how common its pairs are among all ``docs``.

    ``n_best`` counts links whose pair is in as many documents as any pair of their id of A; ``count_sum`` adds up
    the documents of all links' pairs.  ``groups_sha256`` is the digest of the groups as text.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, block = aligned_words(path_a, path_b), TaskContext.get().partitionId() << 32
        held: tuple = [], array("I"), [], []
        for doc_id, text in chain.from_iterable(zip(*(b.column(c).to_pylist() for c in ("doc_id", "text")), strict=True) for b in batches):
            doc_ids, numbers, ends, digests = held
            own = words.numbers(text)
            numbers.extend(own)
            digests.append(sha256(";".join(map(words.groups.__getitem__, own)).encode()).hexdigest())
            doc_ids.append(doc_id)
            ends.append(len(numbers))
            if len(ends) == BLOCK_DOCUMENTS or len(numbers) >= BLOCK_WORDS:
                yield block_rows(block, words, *held)
                block, held = block + 1, ([], array("I"), [], [])
                if len(words.known) > REMEMBERED:
                    words.forget()
        if held[0]:
            yield block_rows(block, words, *held)
        if len(words.known) > REMEMBERED:
            words.forget()

    blocks = stored(texts_to_encode(docs).mapInArrow(index, BLOCKS), "aligned-blocks")
    shares = blocks.where("bucket >= 0")
    counts = shares.select("block", "bucket", "pairs", "planes", "popcounts").groupBy("bucket").applyInArrow(count_documents, COUNTS)
    # Within a share the counts come before the bitmaps.
    rows = blocks.unionByName(counts, allowMissingColumns=True).repartition("block")
    return rows.sortWithinPartitions("block", "bucket", F.col("counts").isNull()).mapInArrow(score_documents, RESULT)


def document_alignment(spark: SparkSession, base: str) -> DataFrame:
    """How a byte-level and a SentencePiece tokenizer agree on every document."""
    return tokenizer_agreement(read_documents(spark, base), tokenizer_path("byte_bpe_50k.json"), tokenizer_path("piece_bpe_32k.model"))
