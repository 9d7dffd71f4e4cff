"""A hash tree over a dataset, which proves that a row belongs to it unchanged.

Every row becomes a leaf hash. Leaves are kept per group in id order; runs of eight
become their hash, level by level, until one hash stands for the group. The groups'
hashes form a tree of the same kind, whose root stands for the dataset.

While a parent hashes its children, it keeps a copy of the hash state before each
child. To check one row, the state before its place is resumed with the presented
hash and the siblings to its right; those to its left are never hashed again. The
same happens on every level up to the root.

The tree is built in blocks of four levels, each in one task, so a block holds 4,096
children at most however large a group is. A first pass takes hashes up to the root,
a second one takes each block's path to the root down.

NULL fields have a mark of their own, unlike any value. Rows with a NULL id or
group come first. Rows with equal ids follow each other in the order of their hashes,
and repeated rows are leaves of their own. An empty table gives no rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vigilant.llm.common import ship_package, staged
from vigilant.operators.numbering import dense_ordinal

RUN = 8
BLOCK_LEVELS = 4
BLOCK = RUN ** BLOCK_LEVELS

PATH = "path array<struct<before:string,after:string>>"


def record_hash(*fields: Column) -> Column:
    """Hash of a record: each field as its UTF-8 length, a colon and its text, or a dash if NULL."""
    texts = [field.cast("string") for field in fields]
    parts = [F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts]
    return F.sha2(F.concat(*parts), 256)


@dataclass(frozen=True)
class Slot:
    """A child's place under its parent: the hash state before it, and the siblings on both sides."""

    state: object
    before: bytes
    after: bytes

    def with_child(self, child: bytes) -> bytes:
        """The parent's hash if ``child`` stood here."""
        state = self.state.copy()
        state.update(child + self.after)
        return state.hexdigest().encode()


def parent(children: list[bytes]) -> tuple[bytes, list[Slot]]:
    """The hash of a run of nodes, and a slot for each of them."""
    state, joined, slots = sha256(), b"".join(children), []
    for child in children:
        at = len(slots) * len(child)
        slots.append(Slot(state.copy(), joined[:at], joined[at + len(child):]))
        state.update(child)
    return state.hexdigest().encode(), slots


def block_tree(nodes: list[bytes], size: int) -> tuple[bytes, list[list[Slot]]]:
    """The top of a block of a tree of ``size`` nodes, and the slots of each level."""
    levels = []
    for _ in range(BLOCK_LEVELS):
        if size == 1:
            break
        runs = [parent(nodes[i:i + RUN]) for i in range(0, len(nodes), RUN)]
        levels.append([slot for _, slots in runs for slot in slots])
        nodes, size = [top for top, _ in runs], -(-size // RUN)
    return nodes[0], levels


def _upwards(levels: list[list[Slot]], place: int) -> list[Slot]:
    return [slots[place // RUN ** level] for level, slots in enumerate(levels)]


def _known(path: list[dict]) -> list[Slot]:
    return [Slot(sha256(step["before"].encode()), step["before"].encode(), step["after"].encode()) for step in path]


def _block_tops(nodes: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("place")
    tree, place, size = (nodes[c][0].as_py() for c in ("tree", "place", "size"))
    top, _ = block_tree([h.encode() for h in nodes["hash"].to_pylist()], size)
    return pa.table({"tree": [tree], "place": [place // BLOCK], "size": [-(-size // BLOCK)], "hash": [top.decode()]})


def _block_paths(nodes: pa.Table, above: pa.Table) -> pa.Table:
    nodes = nodes.sort_by("place")
    _, levels = block_tree([h.encode() for h in nodes["hash"].to_pylist()], nodes["size"][0].as_py())
    higher = above["path"][0].as_py()
    paths = [[{"before": s.before.decode(), "after": s.after.decode()} for s in _upwards(levels, place)] + higher
             for place in range(len(nodes))]
    return pa.table({"tree": nodes["tree"], "place": nodes["place"], "hash": nodes["hash"],
                     "path": pa.array(paths, pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())])))})


def _block_rows(rows: pa.Table, above: pa.Table) -> pa.Table:
    rows = rows.sort_by("place")
    leaves = [h.encode() for h in rows["hash"].to_pylist()]
    _, levels = block_tree(leaves, rows["size"][0].as_py())
    higher = _known(above["path"][0].as_py())
    proofs, folded = [], []
    for place, presented in enumerate(rows["presented"].to_pylist()):
        slots = _upwards(levels, place) + higher
        proofs.append(sha256(b"".join(slot.before + slot.after for slot in slots)).hexdigest())
        node = presented.encode()
        for slot in slots:
            node = slot.with_child(node)
        folded.append(node.decode())
    return pa.table({"tree": rows["tree"], "row": rows["row"], "leaf": rows["hash"],
                     "proof_sha256": proofs, "folded_root": folded})


def _blocks(nodes: DataFrame):
    return nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"))


def _climbed(nodes: DataFrame, largest: int) -> list[DataFrame]:
    """The given nodes and the tops of their blocks, up to one node a tree."""
    levels = [nodes]
    while largest > 1:
        levels.append(staged(_blocks(levels[-1]).applyInArrow(
            _block_tops, "tree long, place long, size long, hash string"), "hash-blocks"))
        largest = -(-largest // BLOCK)
    return levels


def _descended(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """Paths to the root for the lowest of ``levels``, from those of the trees' tops."""
    for nodes in reversed(levels):
        above = tops.groupBy("tree", F.col("place").alias("block"))
        tops = staged(_blocks(nodes).cogroup(above).applyInArrow(
            _block_paths, f"tree long, place long, hash string, {PATH}"), "hash-paths")
    return tops


def proven(rows: DataFrame, id_col: str = "doc_id", group_col: str = "lang", leaf_col: str = "leaf",
           presented_col: str | None = None) -> DataFrame:
    """The place of every row in the hash tree, and whether its presented hash leads to the root.

    ``leaf_col`` holds the record hashes that the tree is built from, ``presented_col``
    those to check (by default the same). Returns the id, ``leaf``, ``subroot`` (its
    group's hash), ``root``, ``proof_sha256`` (hash of all siblings on the way up),
    ``folded_root`` (the root that the presented hash leads to) and ``verified``.
    """
    ship_package(rows.sparkSession)
    leaves = rows.select(F.struct(F.col(id_col).alias("id")).alias("row"), F.col(id_col).alias("id"),
                         F.col(group_col).alias("group"), F.col(leaf_col).alias("hash"),
                         F.col(presented_col or leaf_col).alias("presented"))
    leaves = staged(leaves, "leaf-hashes")  # ordering reads them twice, and hashing reads whole texts
    ordered = staged(dense_ordinal(leaves, ["group", "id", "hash"], "ordinal", start=-1).drop("id"), "leaves")
    groups = ordered.groupBy("group").agg(F.min("ordinal").alias("first"), F.count(F.lit(1)).alias("size"))
    groups = staged(dense_ordinal(groups, ["first"], "tree", start=-1), "leaf-groups")
    count, largest = groups.agg(F.count(F.lit(1)), F.max("size")).first()
    if not count:
        return rows.where("false").select(
            id_col, *[F.lit(None).cast("string").alias(c) for c in ("leaf", "subroot", "root", "proof_sha256", "folded_root")],
            F.lit(None).cast("boolean").alias("verified"))
    found = groups.select(F.col("group").alias("_of"), "first", "size", "tree")
    placed = ordered.join(found, F.col("group").eqNullSafe(F.col("_of"))).select(
        "tree", (F.col("ordinal") - F.col("first")).alias("place"), "size", "hash", "presented", "row")

    levels = _climbed(placed.select("tree", "place", "size", "hash"), largest)
    subroots = levels[-1].select(F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"),
                                 F.lit(count).cast("long").alias("size"), "hash")
    dataset = _climbed(subroots, count)
    root = dataset[-1].first()["hash"]
    top = rows.sparkSession.createDataFrame([(0, 0, root, [])], f"tree long, place long, hash string, {PATH}")
    tops = _descended(dataset[:-1], top) if count > 1 else top
    tops = tops.select(F.col("place").alias("tree"), F.lit(0).cast("long").alias("place"), "hash", "path")
    paths = _descended(levels[1:-1], tops)

    # A tree of one leaf has no block above it; its path starts at the leaf itself.
    row_type = placed.schema["row"].dataType.simpleString()
    folded = _blocks(placed).cogroup(paths.groupBy("tree", F.col("place").alias("block"))).applyInArrow(
        _block_rows, f"tree long, row {row_type}, leaf string, proof_sha256 string, folded_root string")
    named = tops.select(F.col("tree").alias("_tree"), F.col("hash").alias("subroot"))
    return folded.join(named, F.col("tree") == F.col("_tree")).select(
        F.col("row.id").alias(id_col), "leaf", "subroot", F.lit(root).alias("root"), "proof_sha256", "folded_root",
        (F.col("folded_root") == F.lit(root)).alias("verified"))
