"""Conversations that begin alike, as a trie of their turns.

Every turn gets an id of fixed width, a digest of its role and text, and a
conversation's key is the ids of its turns in order. Keys are dealt to tasks
by range, each with about as many, so a beginning shared by a third of all
conversations is spread as well. A task keeps its keys in an adaptive radix
tree, whose nodes grow with their number of branches and hold bytes without
a branch as one piece; a node of the trie lies wherever a turn's id ends.

Only what lies on the path of a task's first or last key can go on in
another task. Those few nodes are brought together at the end.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparktally.llm.common import stage

#: Bytes of a turn's id.
TURN_BYTES = 16
#: Consecutive ids that are put in order together.
_SPAN = 4096
NO_ENDS = hashlib.sha256(b"").hexdigest()
_KEYS = "key binary, sizes array<int>, n long, least long, ends_sha256 string"
_NODES = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_bytes long, "
          "ends_sha256 string, node binary, parent_node binary, text_bytes long")
_COLUMNS = [c.split()[0] for c in _NODES.split(", ")]


class RadixNode:
    """A node of an adaptive radix tree over byte strings, any of which may begin another.

    Up to 16 branches are searched by their sorted bytes, up to 48 by a table
    from byte to branch, and more have a place for every byte.
    """

    __slots__ = ("branches", "bytes", "piece", "value")

    def __init__(self, piece: bytes, value=None):
        self.piece, self.value, self.bytes, self.branches = piece, value, bytearray(), []

    def _slot(self, byte: int) -> int | None:
        if len(self.branches) == 256:
            return byte if self.branches[byte] else None
        if len(self.bytes) == 256:
            return self.bytes[byte] - 1 if self.bytes[byte] else None
        at = bisect_left(self.bytes, byte)
        return at if at < len(self.bytes) and self.bytes[at] == byte else None

    def branch(self, byte: int) -> RadixNode | None:
        at = self._slot(byte)
        return None if at is None else self.branches[at]

    def put(self, byte: int, node: RadixNode) -> None:
        at = self._slot(byte)
        if at is not None:
            self.branches[at] = node
        elif len(self.branches) < 16:
            at = bisect_left(self.bytes, byte)
            self.bytes.insert(at, byte)
            self.branches.insert(at, node)
        elif len(self.branches) == 256:
            self.branches[byte] = node
        elif len(self.branches) < 48:
            if len(self.bytes) == 16:
                table = bytearray(256)
                for slot, b in enumerate(self.bytes):
                    table[b] = slot + 1
                self.bytes = table
            self.branches.append(node)
            self.bytes[byte] = len(self.branches)
        else:
            places = [self.branches[slot - 1] if slot else None for slot in self.bytes]
            places[byte] = node
            self.bytes, self.branches = bytearray(), places

    def insert(self, key: bytes, value) -> None:
        """File ``value`` under ``key``, below this node, whose own piece is empty."""
        above, node, at = None, self, 0
        while True:
            piece = node.piece
            if not key.startswith(piece, at):
                same = next(i for i in range(len(piece)) if key[at + i:at + i + 1] != piece[i:i + 1])
                upper = RadixNode(piece[:same])
                node.piece = piece[same:]
                upper.put(node.piece[0], node)
                above.put(piece[0], upper)
                node = upper
            at += len(node.piece)
            if at == len(key):
                node.value = value
                return
            below = node.branch(key[at])
            if below is None:
                node.put(key[at], RadixNode(key[at:], value))
                return
            above, node = node, below


def _path_ids(key: bytes) -> list[bytes]:
    """The id of every trie node on the path of ``key``, each from the one above and a turn's id."""
    ids = [b""]
    for at in range(0, len(key), TURN_BYTES):
        ids.append(hashlib.md5(ids[-1] + key[at:at + TURN_BYTES]).digest())
    return ids


class _Below:
    """What the finished trie nodes just below a place add up to."""

    __slots__ = ("edge", "ends", "least", "leaves", "n", "rows", "saved", "sizes")

    def __init__(self):
        self.n, self.least, self.leaves, self.saved, self.rows, self.edge, self.sizes, self.ends = 0, None, 0, 0, [], None, None, NO_ENDS

    def add(self, other: _Below) -> None:
        self.n, self.leaves, self.saved = self.n + other.n, self.leaves + other.leaves, self.saved + other.saved
        self.least = min((x for x in (self.least, other.least) if x is not None), default=None)
        self.rows += other.rows
        self.edge, self.sizes = self.edge or other.edge, self.sizes or other.sizes


def trie_nodes(root: RadixNode, edges: dict[int, list[bytes]]) -> Iterator[list]:
    """The rows of all trie nodes in ``root``, deepest first.

    Values are ``(number, sizes, n, least, ends_sha256)``. ``edges`` has the
    node ids on the paths of the values whose paths may go on elsewhere. Nodes
    on them carry their id and the sums of the finished nodes below; a
    finished node right below one carries its id as ``parent_node``.
    """
    order = [(root, -1, 0, None)]
    for k, (node, _, end, _) in enumerate(order):
        order += [(b, end, end + len(b.piece), k) for b in node.branches if b]
    sums: list[_Below | None] = [None] * len(order)
    for k in range(len(order) - 1, -1, -1):
        node, start, end, above = order[k]
        s, sums[k] = sums[k] or _Below(), None
        if node.value:
            number, s.sizes, n, least, s.ends = node.value
            s.n, s.least = s.n + n, least if s.least is None else min(s.least, least)
            s.edge = edges.get(number) or s.edge
        for depth in range(end // TURN_BYTES, start // TURN_BYTES, -1):
            size = s.sizes[depth - 1] if depth else 0
            if s.edge:
                row = [s.least, depth, None, s.n, len(s.rows), s.leaves, s.saved, s.ends, s.edge[depth], s.edge[depth - 1] if depth else None, size]
                for r in s.rows:
                    r[9] = row[8]
                yield from s.rows
                yield row
                edge, sizes, s = s.edge, s.sizes, _Below()
                s.edge, s.sizes = edge, sizes
            else:
                s.leaves, s.saved = s.leaves or 1, s.saved + (s.n - 1) * size
                row = [s.least, depth, None, s.n, len(s.rows), s.leaves, s.saved, s.ends, None, None, size]
                for r in s.rows:
                    r[2] = s.least
                yield from s.rows
                s.rows, s.ends = [row], NO_ENDS
        if above is not None:
            sums[above] = sums[above] or _Below()
            sums[above].add(s)


def _join_edges(parts: pd.DataFrame) -> list[list]:
    """The finished rows of the nodes that lie in several tasks, from the sums of each."""
    nodes: dict[bytes, list] = {}
    for row in parts.astype(object).where(parts.notna(), None).itertuples(index=False):
        old = nodes.setdefault(row.node, [None, row.depth, None, 0, 0, 0, 0, NO_ENDS, row.node, row.parent_node, row.text_bytes])
        for k in (3, 4, 5, 6):
            old[k] += row[k]
        old[0] = min((x for x in (old[0], row.conv_id) if x is not None), default=None)
        old[7] = row.ends_sha256 if old[7] == NO_ENDS else old[7]
    for row in sorted(nodes.values(), key=lambda r: -r[1]):
        row[5], row[6] = row[5] or 1, row[6] + (row[3] - 1) * row[10]
        if row[1]:
            above = nodes[row[9]]
            above[0] = row[0] if above[0] is None else min(above[0], row[0])
            above[4] += 1
            for k in (3, 5, 6):
                above[k] += row[k]
    for row in nodes.values():
        row[2] = nodes[row[9]][0] if row[1] else None
    return list(nodes.values())


def _conversation_keys(turns: DataFrame, ids: DataFrame | None) -> DataFrame:
    """``key, sizes`` and ``conv`` of every conversation."""
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn_id = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    said = turns.select("conv", F.struct("turn", turn_id.alias("id"), F.octet_length(text).alias("size")).alias("t")).filter("conv IS NOT NULL")
    keys = said.groupBy("conv").agg(F.sort_array(F.collect_list("t")).alias("ts")).select(
        "conv", F.unhex(F.array_join("ts.id", "")).alias("key"), F.col("ts.size").alias("sizes"))
    if ids is None:
        return keys
    return ids.filter("conv IS NOT NULL").distinct().join(keys, "conv", "left").select(
        "conv", F.coalesce("key", F.lit(b"")).alias("key"), F.coalesce("sizes", F.array().cast("array<int>")).alias("sizes"))


def _distinct_keys(keys: DataFrame) -> DataFrame:
    """Each distinct key once, with the number, the least and a digest of its conversations.

    A very common key's ids are put in order in spans of :data:`_SPAN` by many
    tasks; only the digest runs over them one after the other.
    """
    written = F.array_join(F.transform(F.sort_array(F.collect_list("conv")), lambda c: c.cast("string")), ",")
    spans = keys.groupBy("key", F.floor(F.col("conv") / _SPAN).alias("span")).agg(
        F.first("sizes").alias("sizes"), F.count(F.lit(1)).alias("n"), F.min("conv").alias("least"), written.alias("ids"))
    columns = [c.split()[0] for c in _KEYS.split(", ")]

    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        row = digest = None
        for b in batches:
            out = []
            for key, sizes, n, least, ids in zip(b["key"], b["sizes"], b["n"].tolist(), b["least"].tolist(), b["ids"], strict=True):
                if row is None or key != row[0]:
                    out += [(*row, digest.hexdigest())] if row else []
                    row, digest = [key, sizes, 0, least], hashlib.sha256()
                digest.update((ids if not row[2] else "," + ids).encode())
                row[2] += n
            yield pd.DataFrame(out, columns=columns)
        if row:
            yield pd.DataFrame([(*row, digest.hexdigest())], columns=columns)

    return spans.repartition("key").sortWithinPartitions("key", "span").mapInPandas(join, _KEYS)


def conversation_trie(turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
                      ids: DataFrame | None = None) -> DataFrame:
    """A row for every distinct beginning of the conversations in ``turns``, from the empty one.

    Turns are taken by number, those without one first; turns that share a
    number in an order that their content fixes. Null roles and texts count as
    empty. ``ids`` (one column) may name conversations that have no turns.
    Rows without a conversation id are left out. Without conversations there
    are no rows.

    ``conv_id`` is the smallest conversation that begins so, ``depth`` the
    number of turns, ``parent_conv_id`` the ``conv_id`` of the beginning one
    turn shorter (null at the root) and ``n_convs`` the number of conversations
    that begin so. ``n_children`` counts the beginnings one turn longer and
    ``n_leaves`` those below, itself included, that no other goes on from.
    ``saved_bytes`` is what the texts from here on would save if each were
    stored once per beginning. ``ends_sha256`` digests the ids of the
    conversations that end here, in order and joined by commas.
    """
    rows = turns.select(F.col(id_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text"))
    if ids is not None:
        ids = ids.select(F.col(ids.columns[0]).cast("long").alias("conv"))
    keys = _distinct_keys(_conversation_keys(rows, ids))

    def build(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        root, number, first, last = RadixNode(b""), 0, None, None
        for b in batches:
            for key, sizes, n, least, ends in zip(b["key"], b["sizes"], b["n"].tolist(), b["least"].tolist(), b["ends_sha256"], strict=True):
                root.insert(key, (number, sizes.tolist(), n, least, ends))
                first, last, number = key if first is None else first, key, number + 1
        if not number:
            return
        out = []
        for row in trie_nodes(root, {number - 1: _path_ids(last), 0: _path_ids(first)}):
            out.append(row)
            if len(out) == 20_000:
                yield pd.DataFrame(out, columns=_COLUMNS, dtype="object")
                out = []
        yield pd.DataFrame(out, columns=_COLUMNS, dtype="object")

    def join_edges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = list(batches)
        if parts:
            yield pd.DataFrame(_join_edges(pd.concat(parts)), columns=_COLUMNS, dtype="object")

    nodes = stage(keys.repartitionByRange("key").sortWithinPartitions("key").mapInPandas(build, _NODES), "trie-nodes")
    # Two paths a task, whatever the number of conversations.
    edges = stage(nodes.filter("node IS NOT NULL").repartition(1).mapInPandas(join_edges, _NODES), "trie-edges")
    within = nodes.filter("node IS NULL")
    below = within.filter("parent_node IS NOT NULL").drop("parent_conv_id").join(
        edges.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("parent_conv_id")), "parent_node")
    columns = [c for c in _COLUMNS if c not in ("node", "parent_node", "text_bytes")]
    return within.filter("parent_node IS NULL").select(columns).union(below.select(columns)).union(edges.select(columns))
