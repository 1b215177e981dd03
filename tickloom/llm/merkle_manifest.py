"""A Merkle tree over all documents, with the proof that ties each document to its root.

Every language has a tree over its documents in order of ``doc_id``, and one
tree over the languages' roots gives the root of all.  Trees are evaluated by
time-forward processing.  Nodes are labelled level by level.  A priority queue
ordered by label brings each node the digests of its children, and the node
sends its own digest on to its parent.  A second sweep takes the labels in
reverse and hands each child its proof: its sibling, then its parent's proof.

Spark's sorted shuffle is the external part of the queue.  It brings together
blocks of 4,096 neighbouring nodes; a task sweeps one block at a time, and the
digests of the blocks are the nodes of the next, far smaller table.  So no tree
passes through one task, and memory stays bounded however many documents
there are.

Repeated rows are leaves of their own, in order of their digest.  Null ids and
languages come first.  An empty table has no rows and no root.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickloom.llm.common import read_documents, stored
from tickloom.llm.workers import send_package

#: Levels of a tree that one task evaluates at a time.
LEVELS = 12
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: A node of a table: its tree, place, the nodes its tree has there, its digest, and what to fold into a root.
NODES = "tree string, place long, nodes long, digest binary, seen binary, doc_id long"
#: The proof of a node: for each level up where its sibling stands (``<``, ``>`` or ``-`` for none), and the siblings.
PROOFS = "tree string, place long, sides string, siblings binary"


def leaf_digest(**changed: Column) -> Column:
    """SHA-256 of a document's fields, each with its length in bytes; ``changed`` fields replace the stored ones."""

    def field(name: str) -> Column:
        value = changed.get(name, F.col(name)).cast("string")
        return F.coalesce(F.concat(F.octet_length(value).cast("string"), F.lit(":"), value), F.lit("-"))

    return F.sha2(F.concat(*map(field, FIELDS)), 256)


def join(children: list[bytes]) -> bytes:
    """The digest of a node, from those of its children; all are hexadecimal text."""
    return sha256(b"".join(children)).hexdigest().encode()


def sweep_up(digests: list[bytes], levels: int) -> tuple[bytes, list[tuple[int, int, list[bytes]]]]:
    """The digest ``levels`` above some neighbouring nodes, and every node on the way with its children's digests."""
    if not levels:
        return digests[0], []
    queue = [(1, place // 2, place % 2, digest) for place, digest in enumerate(digests)]
    nodes = []
    while True:
        level, place = queue[0][:2]
        children = []
        while queue and queue[0][:2] == (level, place):
            children.append(heapq.heappop(queue)[3])
        nodes.append((level, place, children))
        digest = join(children)
        if level == levels:
            return digest, nodes
        heapq.heappush(queue, (level + 1, place // 2, place % 2, digest))


def sweep_down(nodes: list[tuple[int, int, list[bytes]]], count: int, sides: str, siblings: bytes) -> list[tuple[str, bytes]]:
    """The proofs of ``count`` neighbouring nodes, from that of the node above them all."""
    proofs = {(nodes[-1][0] if nodes else 0, 0): (sides, siblings)}
    for level, place, children in reversed(nodes):
        sides, siblings = proofs.pop((level, place))
        if len(children) == 1:
            proofs[level - 1, 2 * place] = "-" + sides, siblings
        else:
            proofs[level - 1, 2 * place] = ">" + sides, children[1] + siblings
            proofs[level - 1, 2 * place + 1] = "<" + sides, children[0] + siblings
    return [proofs[0, place] for place in range(count)]


def fold(digest: bytes, sides: str, siblings: bytes) -> bytes:
    """The root that a leaf and its proof lead to."""
    at = 0
    for side in sides:
        sibling = b"" if side == "-" else siblings[at : at + 64]
        at += len(sibling)
        digest = join([sibling, digest] if side == "<" else [digest, sibling])
    return digest


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[list[dict]]:
    """The rows of one block after the other, from rows in order of ``tree`` and ``block``."""
    held: list[dict] = []
    for batch in batches:
        for row in batch.to_pylist():
            if held and (row["tree"], row["block"]) != (held[0]["tree"], held[0]["block"]):
                yield held
                held = []
            held.append(row)
    if held:
        yield held


def nodes_above(nodes: int) -> int:
    """How many blocks some nodes make."""
    return (nodes + 2**LEVELS - 1) >> LEVELS


def levels_in_block(row: dict) -> int:
    """Levels up to the node above a block; a tree may end before the last."""
    return min(LEVELS, (row["nodes"] - 1).bit_length())


def _batch(rows: list[tuple], ddl: str) -> pa.RecordBatch:
    kinds = {"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}
    fields = [field.split() for field in ddl.split(", ")]
    columns = [pa.array(column, kinds[kind]) for column, (_, kind) in zip(zip(*rows, strict=True), fields, strict=True)]
    return pa.RecordBatch.from_arrays(columns, [name for name, _ in fields])


def tops(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One node above each block."""
    for rows in blocks(batches):
        digest, _ = sweep_up([row["digest"] for row in rows], levels_in_block(rows[0]))
        yield _batch([(rows[0]["tree"], rows[0]["block"], nodes_above(rows[0]["nodes"]), digest, None, None)], NODES)


def block_proofs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict, str, bytes]]:
    """Every node of the blocks with its proof; the first row of a block holds the proof of the node above it."""
    for above, *rows in blocks(batches):
        _, nodes = sweep_up([row["digest"] for row in rows], levels_in_block(rows[0]))
        for row, proof in zip(rows, sweep_down(nodes, len(rows), above["sides"], above["siblings"]), strict=True):
            yield row, *proof


def hand_down(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``PROOFS`` of all nodes."""
    for row, sides, siblings in block_proofs(batches):
        yield _batch([(row["tree"], row["place"], sides, siblings)], PROOFS)


LEAVES = "doc_id long, lang string, leaf binary, sides string, siblings binary, folded_root binary"


def hand_to_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``LEAVES``: the proofs of documents, and the root that each proof and what is seen of the document lead to."""
    held = []
    for row, sides, siblings in block_proofs(batches):
        held.append((row["doc_id"], row["tree"], row["digest"], sides, siblings, fold(row["seen"], sides, siblings)))
        if len(held) == 2**LEVELS:
            yield _batch(held, LEAVES)
            held = []
    if held:
        yield _batch(held, LEAVES)


def _in_blocks(rows: DataFrame) -> DataFrame:
    return rows.repartition("tree", "block").sortWithinPartitions("tree", "block", "place")


def _with_block(nodes: DataFrame) -> DataFrame:
    return nodes.withColumn("block", F.shiftright("place", LEVELS))


def evaluate(nodes: DataFrame, most: int) -> list[DataFrame]:
    """The tables of nodes from ``nodes`` up to the roots of their trees; the largest tree has ``most`` nodes."""
    tables = [nodes]
    while most > 1:
        tables.append(stored(_in_blocks(_with_block(tables[-1])).mapInArrow(tops, NODES), "merkle-nodes"))
        most = nodes_above(most)
    return tables


def _below(nodes: DataFrame, proofs: DataFrame) -> DataFrame:
    """Nodes by block, each block led by the proof of the node above it."""
    above = proofs.select("tree", F.col("place").alias("block"), "sides", "siblings", F.lit(-1).cast("long").alias("place"))
    return _in_blocks(_with_block(nodes).unionByName(above, allowMissingColumns=True))


def prove(leaves: DataFrame) -> DataFrame:
    """``doc_id, leaf, subroot, root, sides, siblings, folded_root`` for every row of ``doc_id, lang, leaf, seen``.

    ``leaf`` is the digest that the tree holds; ``folded_root`` is what the proof makes of the digest ``seen``.
    """
    send_package(leaves.sparkSession)
    leaves = stored(leaves.select("doc_id", "lang", *(F.col(c).cast("binary").alias(c) for c in ("leaf", "seen"))), "merkle-leaves")
    # Stored in order, so that a row's number stays the same wherever it is read.
    ordered = leaves.repartitionByRange("lang", "doc_id", "leaf").sortWithinPartitions("lang", "doc_id", "leaf")
    ordered = stored(ordered.select("*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row")), "merkle-order")
    parts = ordered.groupBy("lang", "part").agg(F.count(F.lit(1)).alias("n"), F.min("row").alias("first"))
    language = Window.partitionBy("lang")
    before = F.coalesce(F.sum("n").over(language.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = parts.select(F.col("lang").alias("tree"), F.col("part").alias("in"), "first", before.alias("before"), F.sum("n").over(language).alias("nodes"))
    nodes = ordered.join(parts, F.col("lang").eqNullSafe(F.col("tree")) & (F.col("part") == F.col("in"))).select(
        "tree", (F.col("before") + F.col("row") - F.col("first")).alias("place"), "nodes", F.col("leaf").alias("digest"), "seen", "doc_id"
    )

    most = parts.agg(F.max("nodes")).first()[0] or 0
    by_language = evaluate(nodes, most)
    subroots = by_language[-1].select("tree", F.col("digest").alias("subroot"))
    # One row a language.
    everything = Window.partitionBy(F.lit(0))
    top = subroots.select(
        F.lit("").alias("tree"), (F.row_number().over(everything.orderBy("tree")) - 1).cast("long").alias("place"),
        F.count(F.lit(1)).over(everything).alias("nodes"), F.col("subroot").alias("digest"), F.col("tree").alias("lang"),
    )
    top = stored(top, "merkle-languages")
    over_languages = evaluate(top.drop("lang"), top.count())
    root = over_languages[-1].select("digest").first()

    proofs = leaves.sparkSession.createDataFrame([("", 0, "", b"")] if root else [], PROOFS)
    for table in reversed(over_languages[:-1]):
        proofs = _below(table, proofs).mapInArrow(hand_down, PROOFS)
    proofs = top.select("place", "lang").join(proofs, "place").select(F.col("lang").alias("tree"), F.lit(0).cast("long").alias("place"), "sides", "siblings")
    # The last table has only roots, unless all trees are single leaves.
    for table in reversed(by_language[1:-1]):
        proofs = _below(table, proofs).mapInArrow(hand_down, PROOFS)
    proven = _below(nodes, proofs).mapInArrow(hand_to_leaves, LEAVES)
    return proven.join(subroots, F.col("lang").eqNullSafe(F.col("tree"))).select(
        "doc_id",
        F.col("leaf").cast("string"),
        F.col("subroot").cast("string"),
        F.lit(root and root[0].decode()).cast("string").alias("root"),
        "sides",
        "siblings",
        F.col("folded_root").cast("string"),
    )


def document_proofs(spark: SparkSession, base: str) -> DataFrame:
    """Every document's place in the tree, and whether its proof still holds after some documents were tampered with.

    Tampering adds 1 to ``n_chars`` of one document in seven, so a true ``verified`` means that a change was absent,
    not that it was missed.
    """
    docs = read_documents(spark, base)
    tampered = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    changed = F.when(tampered & F.col("n_chars").isNotNull(), leaf_digest(n_chars=F.col("n_chars") + 1))
    leaves = docs.select("doc_id", "lang", leaf_digest().alias("leaf"), changed.alias("changed"))
    proven = prove(leaves.withColumn("seen", F.coalesce("changed", "leaf")))
    return proven.select(
        "doc_id", "leaf", "subroot", "root", F.sha2("siblings", 256).alias("proof_sha256"), "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
