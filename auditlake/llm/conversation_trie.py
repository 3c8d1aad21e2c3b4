"""Prefix trie of conversations: which openings they share, and what it saves to keep each once."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlake.operators.lookup import bounded_broadcast
from auditlake.session import materialize

#: Bytes of a turn id: 16 of a hash of role and text, then 4 that hold the text's length.
TURN = 20
#: Bytes of turn ids that one search tree may hold.
SHARD_BYTES = 32 << 20
#: Conversation numbers written out together; each text of numbers covers this range.
ID_RANGE = 50_000

_PARTS = "array<struct<depth: int, members: long, least: long, children: long, leaves: long, saved: long, ends: string>>"
_NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
_SCHEMA = f"{_NODE}, key binary, parent_key binary, path binary, parts {_PARTS}"
_NO_ENDS = hashlib.sha256(b"").hexdigest()


def encode_turns(conversations: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and ``turns``, the ids of its turns in order.

    Reads ``conv_id, turn, role, text``.  Equal pairs of role and text have equal
    ids, a null being an empty text.  Turns follow their number, nulls first, and
    where numbers repeat, role and text.  Rows without a ``conv_id`` are left out.
    The turns of one conversation must fit into a task, as ids of 40 letters.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    rows = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", role, text).where("conv_id is not null")
    mark = F.substring(F.sha2(F.concat(F.length("role").cast("string"), F.lit(":"), "role", "text"), 256), 1, 2 * (TURN - 4))
    size = F.lpad(F.hex(F.length("text").cast("long")), 8, "0")
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    placed = rows.select("conv_id", F.row_number().over(order).alias("at"), F.concat(mark, size).alias("id"))
    return placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("at", "id")))["id"].alias("turns"))


def _count_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the pieces of each path, which come in order, into its number of conversations and their digest."""
    path, members, least, digest = None, 0, 0, hashlib.sha256()
    names = ["path", "members", "least", "ends"]
    for batch in batches:
        done = []
        for at, n, first, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if at != path:
                if path is not None:
                    done.append((path, members, least, digest.hexdigest()))
                path, members, least, digest = at, 0, first, hashlib.sha256()
            digest.update(("," * (members > 0) + ids).encode())
            members += n
        if done:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], names=names)
    if path is not None:
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in (path, members, least, digest.hexdigest())], names=names)


class SearchTree:
    """Ternary search tree over sequences of numbers; node 0 stands for the empty sequence.

    ``down`` leads to the sequences one longer, ``low`` and ``high`` to others of the
    same length.  ``up`` is the node of the sequence one shorter, always made earlier.
    """

    def __init__(self):
        self.value, self.up, self.down, self.low, self.high = [-1], [-1], [0], [0], [0]

    def _add(self, up: int, value: int) -> int:
        for column, entry in zip((self.value, self.up, self.down, self.low, self.high), (value, up, 0, 0, 0), strict=True):
            column.append(entry)
        return len(self.value) - 1

    def insert(self, sequence: list[int]) -> list[int]:
        """Nodes of all beginnings of the sequence, shortest first."""
        node, nodes = 0, [0]
        for value in sequence:
            at = self.down[node]
            if not at:
                at = self.down[node] = self._add(node, value)
            while self.value[at] != value:
                side = self.low if value < self.value[at] else self.high
                if not side[at]:
                    side[at] = self._add(node, value)
                at = side[at]
            node = at
            nodes.append(at)
        return nodes


def medians(n: int) -> Iterator[int]:
    """The numbers below ``n``, each range's middle before its halves, so that sorted input gives a balanced tree."""
    ranges = [(0, n)]
    while ranges:
        first, end = ranges.pop()
        if first < end:
            middle = (first + end) // 2
            yield middle
            ranges += [(middle + 1, end), (first, middle)]


def _keys(path: bytes) -> list[bytes]:
    """A hash of every beginning of the path, shortest first."""
    running, keys = hashlib.blake2b(digest_size=16), []
    for k in range(0, len(path) + 1, TURN):
        keys.append(running.digest())
        running.update(path[k : k + TURN])
    return keys


def _summarise(rows: list[tuple[bytes, list[dict]]], merging: bool, last: bool) -> pa.RecordBatch:
    """Finished nodes of one range of sorted paths, and what its first and last path leave open.

    A node may go on in a neighbouring range only if the first or last path runs
    through it.  These stay open, with what their finished children add up to,
    until ranges are merged.
    """
    ids = {t: k for k, t in enumerate(sorted({p[k : k + TURN] for p, _ in rows for k in range(0, len(p), TURN)}))}
    size = [int.from_bytes(t[-4:]) for t in ids]
    tree, sums, ends, key, spines = SearchTree(), [], {}, {}, {}
    for row in medians(len(rows)):
        path, parts = rows[row]
        nodes = tree.insert([ids[path[k : k + TURN]] for k in range(0, len(path), TURN)])
        sums += [[0, None, 0, 0, 0] for _ in range(len(tree.up) - len(sums))]
        for part in parts:
            node = nodes[part["depth"]]
            _fold(sums[node], part["members"], part["least"], part["children"], part["leaves"], part["saved"])
            if part["ends"]:
                ends[node] = part["ends"]
        edge = not last and row in (0, len(rows) - 1)
        if edge:
            spines[row] = nodes
        if edge or merging:
            key.update(zip(nodes, _keys(path), strict=True))

    still_open = {node for nodes in spines.values() for node in nodes}
    depth = [0] * len(sums)
    for node in range(1, len(sums)):
        depth[node] = depth[tree.up[node]] + 1
    for node in range(len(sums) - 1, -1, -1):
        if node not in still_open:
            own = sums[node]
            own[3] = own[3] or 1
            own[4] += (own[0] - 1) * size[tree.value[node]] if node else 0
            if node:
                _fold(sums[tree.up[node]], own[0], own[1], 1, own[3], own[4])

    out: list[tuple] = []
    for node, (members, least, children, leaves, saved) in enumerate(sums):
        if node not in still_open:
            up = tree.up[node]
            waits = up in still_open
            above = None if waits or not node else sums[up][1]
            out.append((least, depth[node], above, members, children, leaves, saved, ends.get(node, _NO_ENDS),
                        key.get(node), key[up] if waits else None, None, None))
    told: set[int] = set()
    for row, nodes in sorted(spines.items()):
        fields = ("depth", "members", "least", "children", "leaves", "saved", "ends")
        parts = [dict(zip(fields, (depth[n], *sums[n], ends.get(n)), strict=True)) for n in nodes if n not in told and sums[n][0]]
        told.update(nodes)
        out.append((*[None] * 10, rows[row][0], parts))
    return _batch(out)


def _fold(into: list, members: int, least: int, children: int, leaves: int, saved: int) -> None:
    into[0] += members
    into[1] = least if into[1] is None else min(into[1], least)
    into[2] += children
    into[3] += leaves
    into[4] += saved


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    part = [("depth", pa.int32()), *[(c, pa.int64()) for c in ("members", "least", "children", "leaves", "saved")], ("ends", pa.string())]
    types = [pa.int64()] * 7 + [pa.string(), pa.binary(), pa.binary(), pa.binary(), pa.list_(pa.struct(part))]
    names = [field.split()[0] for field in _SCHEMA.split(", ")[:11]] + ["parts"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names=names)


def _shards(merging: bool, last: bool, shard_rows: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for path, parts in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                held.append((path, parts))
                size += len(path)
                if not last and (len(held) >= shard_rows or len(held) > 3 and size > SHARD_BYTES):
                    yield _summarise(held, merging, last)
                    held, size = [], 0
        if held:
            yield _summarise(held, merging, last)

    return run


def conversation_trie(encoded: DataFrame, shard_rows: int = 2_000) -> DataFrame:
    """One row per node of the trie of ``encoded``, which has ``conv_id`` and ``turns`` as ``encode_turns`` gives them.

    A node is a distinct sequence of first turns; its members are the conversations that start with it.
    ``conv_id`` is the smallest member, ``depth`` the number of turns, ``parent_conv_id``
    the ``conv_id`` of the node one turn shorter, ``n_convs`` the number of members,
    ``n_children`` that of nodes one turn longer.  Over the node and all below it,
    ``n_leaves`` counts nodes without children, and ``saved_tokens`` adds up the code
    points of a node's last text for each member but one.  ``ends_sha256`` is the
    SHA-256 of the numbers of the members that end here, ascending and joined by commas.

    Equal conversations are counted before they are sorted.  The distinct ones
    are dealt to tasks by range, and each task builds search trees of bounded
    size, of ``shard_rows`` conversations (at least five).  Nodes at the edges of ranges are merged in the same way until one tree
    holds them all.  Conversations without turns belong to the root alone; no conversations give no rows.
    A ``conv_id`` must not repeat.
    """
    spark = encoded.sparkSession
    paths = encoded.select("conv_id", F.unhex(F.array_join("turns", "")).alias("path"))
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",")
    pieces = paths.groupBy("path", F.floor(F.col("conv_id") / ID_RANGE).alias("range")).agg(
        F.count("*").alias("members"), F.min("conv_id").alias("least"), ids.alias("ids")
    )
    ordered = pieces.select("path", "members", "least", "ids").repartition("path").sortWithinPartitions("path", "least")
    distinct = materialize(ordered.mapInArrow(_count_ends, "path binary, members long, least long, ends string"), "conversations")
    zero = F.lit(0).cast("long")
    own = F.struct(
        (F.length("path") / TURN).cast("int").alias("depth"), "members", "least",
        zero.alias("children"), zero.alias("leaves"), zero.alias("saved"), "ends",
    )
    rows, levels, last = distinct.select("path", F.array(own).alias("parts")), [], False
    while not last:
        count, size = rows.agg(F.count("*"), F.coalesce(F.sum(F.length("path")), F.lit(0))).first()
        last = count <= 3 or count <= shard_rows and size <= SHARD_BYTES
        # At most two rows stay open in each tree, so with enough rows a task every level is smaller than the last.
        tasks = 1 if last else max(1, min(int(spark.conf.get("spark.sql.shuffle.partitions")), count // max(8, shard_rows // 4)))
        placed = rows.repartitionByRange(tasks, "path").sortWithinPartitions("path")
        levels.append(materialize(placed.mapInArrow(_shards(bool(levels), last, shard_rows), _SCHEMA), "trie"))
        rows = levels[-1].where("path is not null").select("path", "parts")
    nodes = levels[0]
    for level in levels[1:]:
        nodes = nodes.unionByName(level)
    nodes = nodes.where("path is null")
    above = nodes.where("key is not null").select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    named = nodes.join(bounded_broadcast(above, 1_000_000), "parent_key", "left")
    return named.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")).select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )
