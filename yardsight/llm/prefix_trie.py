"""Prefix trie of conversations: which openings they share, and what sharing them saves.

A node stands for the turns that some conversations begin with.  The trie is built by
peeling from the deepest turn upward: of the surviving nodes and the conversations that
end at a depth those with the same turns are merged, the last turn is stripped and what
is left is grouped again one turn higher.  Each node is counted as it is found, in the
same pass.

A conversation is written as its path, ``ELEMENT`` bytes a turn, so that shared openings
lie side by side when paths are sorted.  Spark sorts the paths into ranges and every task
peels its own range, holding no more than the turns of one conversation.  Only the
openings at the edges of a range may go on in the next one.  Their unfinished counts,
two rows a task, are peeled together at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from yardsight.session import fresh_store

WORD = r"[^\x20\x09-\x0D]+"
ELEMENT = 16             # bytes of a turn in a path: 12 of its digest, 4 with its number of words
LIST_IDS = 5000          # ids of equal conversations that are joined to one text before hashing
WAITING = 5000           # children that wait in memory for the id of their parent
BATCH = 10_000

NODE = [("conv_id", pa.int64()), ("depth", pa.int64()), ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()),
        ("n_children", pa.int64()), ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string()),
        # The path's digest, of a node whose children didn't wait and of such a child's parent.
        ("node_key", pa.binary()), ("parent_key", pa.binary())]
LEVEL = [("depth", pa.int64()), ("n_convs", pa.int64()), ("conv_id", pa.int64()), ("n_children", pa.int64()),
         ("n_leaves", pa.int64()), ("saved_tokens", pa.int64()), ("ends_sha256", pa.string())]
# A row is a finished node, or a path with the unfinished counts of its openings.
PEELED = pa.schema([*NODE, ("path", pa.binary()), ("levels", pa.list_(pa.struct(LEVEL)))])
PEELED_DDL = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
              "saved_tokens long, ends_sha256 string, node_key binary, parent_key binary, path binary, "
              "levels array<struct<depth long, n_convs long, conv_id long, n_children long, n_leaves long, "
              "saved_tokens long, ends_sha256 string>>")
RESULT = [name for name, _ in NODE[:8]]


def paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Columns conv_id and path, a row per conversation."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    # The length tells where the role ends.
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256)
    element = F.concat(F.substring(digest, 1, 24), F.lpad(F.hex(F.regexp_count(text, F.lit(f"({WORD})"))), 8, "0"))
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"),
                        F.struct(F.col("turn").isNotNull().alias("known"), "turn", role.alias("role"),
                                 element.alias("element")).alias("said"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long").alias("conv_id")),
                                allowMissingColumns=True)
    return (rows.where("conv_id IS NOT NULL").groupBy("conv_id")
            .agg(F.sort_array(F.collect_list("said")).alias("said"))
            .select("conv_id", F.unhex(F.array_join("said.element", "")).alias("path")))


def listed_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins the sorted ids of equal paths, ``LIST_IDS`` at a time, so that few rows are left to hash."""
    def rows() -> Iterator[tuple]:
        path, ids = None, []
        for batch in batches:
            for at, conv in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if at != path or len(ids) == LIST_IDS:
                    if ids:
                        yield path, ids[0], len(ids), ",".join(map(str, ids))
                    path, ids = at, []
                ids.append(conv)
        if ids:
            yield path, ids[0], len(ids), ",".join(map(str, ids))

    schema = pa.schema([("path", pa.binary()), ("conv_id", pa.int64()), ("n", pa.int64()), ("ids", pa.string())])
    yield from _batches(rows(), schema)


def _batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held = []
    for row in rows:
        held.append(row)
        if len(held) == BATCH:
            yield _batch(held, schema)
            held = []
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


class Node:
    """Counts of an opening while its conversations and children come in."""

    __slots__ = ("n_convs", "conv_id", "n_children", "n_leaves", "saved_tokens", "ends", "waiting", "key")

    def __init__(self) -> None:
        self.n_convs = self.n_children = self.n_leaves = self.saved_tokens = 0
        self.conv_id: int | None = None
        self.ends = None                 # running hash of the ids that end here, or its final digits
        self.waiting: list[tuple] = []
        self.key: bytes | None = None

    def add(self, n_convs: int, conv_id: int | None, n_children: int, n_leaves: int, saved_tokens: int) -> None:
        self.n_convs += n_convs
        self.n_children += n_children
        self.n_leaves += n_leaves
        self.saved_tokens += saved_tokens
        if conv_id is not None and (self.conv_id is None or conv_id < self.conv_id):
            self.conv_id = conv_id

    def end(self, ids: str) -> None:
        if self.ends is None:
            self.ends = hashlib.sha256(ids.encode())
        else:
            self.ends.update(b"," + ids.encode())

    def ends_sha256(self) -> str | None:
        return self.ends if self.ends is None or isinstance(self.ends, str) else self.ends.hexdigest()

    def level(self, depth: int) -> tuple:
        return (depth, self.n_convs, self.conv_id, self.n_children, self.n_leaves, self.saved_tokens,
                self.ends_sha256())


def _shared(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common from the start."""
    low, high = 0, min(len(a), len(b)) // ELEMENT
    while low < high:
        middle = (low + high + 1) // 2
        if a[:middle * ELEMENT] == b[:middle * ELEMENT]:
            low = middle
        else:
            high = middle - 1
    return low


def peel(rows: Iterable[tuple[bytes, list[tuple]]], whole: bool) -> Iterator[tuple]:
    """Finished nodes, and unfinished ones unless the rows are the ``whole`` trie.

    ``rows`` are sorted by path.  Each has levels to add to: either (depth, counts of an
    unfinished node) or (depth, first id, number and joined ids of ended conversations).
    """
    nothing = hashlib.sha256().hexdigest()
    blank = (None,) * len(NODE)
    open_nodes: list[Node] = []
    path = b""
    edge = -1                            # nodes up to this depth also lie on the first path
    left: list[tuple] = []               # unfinished counts of the first path
    first = b""

    def strip() -> Iterator[tuple]:
        """Takes the deepest turn off the path and merges its node into the one above."""
        nonlocal edge
        node, depth = open_nodes.pop(), len(open_nodes)
        if depth <= edge:
            edge = depth - 1
            left.append(node.level(depth))
            yield from orphans(node, path[:depth * ELEMENT])
            return
        words = int.from_bytes(path[depth * ELEMENT - 4:depth * ELEMENT]) if depth else 0
        node.saved_tokens += (node.n_convs - 1) * words
        node.n_leaves = node.n_leaves or 1
        for child in node.waiting:
            yield (*child[:2], node.conv_id, *child[3:], None, None, None)
        row = (node.conv_id, depth, None, node.n_convs, node.n_children, node.n_leaves, node.saved_tokens,
               node.ends_sha256() or nothing, node.key or (_key(path[:depth * ELEMENT]) if whole else None))
        if not depth:
            yield (*row, None, None, None)
            return
        above = open_nodes[-1]
        above.add(node.n_convs, node.conv_id, 1, node.n_leaves, node.saved_tokens)
        above.waiting.append(row)
        if len(above.waiting) == WAITING:
            yield from orphans(above, path[:(depth - 1) * ELEMENT])

    def orphans(node: Node, at: bytes) -> Iterator[tuple]:
        """Lets the waiting children go; they find their parent by its key."""
        if node.waiting:
            node.key = _key(at)
            for child in node.waiting:
                yield (*child, node.key, None, None)
            node.waiting = []

    started = False
    for at, levels in rows:
        if not started:
            started, first, edge = True, at, -1 if whole else len(at) // ELEMENT
            open_nodes.append(Node())
        shared = _shared(path, at)
        while len(open_nodes) - 1 > shared:
            yield from strip()
        path = at
        while len(open_nodes) <= len(at) // ELEMENT:
            open_nodes.append(Node())
        for level in levels:
            node = open_nodes[level[0]]
            if len(level) == 4:
                node.add(level[2], level[1], 0, 0, 0)
                node.end(level[3])
            else:
                node.add(*level[1:6])
                node.ends = level[6] or node.ends
    if not started:
        return
    if whole:
        while open_nodes:
            yield from strip()
        return
    for depth, node in enumerate(open_nodes):
        yield from orphans(node, path[:depth * ELEMENT])
    if left:
        yield (*blank, first, [_named(level) for level in left])
    yield (*blank, path, [_named(node.level(depth)) for depth, node in enumerate(open_nodes)])


def _named(level: tuple) -> dict:
    return dict(zip([name for name, _ in LEVEL], level))


def _key(path: bytes) -> bytes:
    return hashlib.blake2b(path, digest_size=16).digest()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per opening that conversations (conv_id, turn, role, text) share or have alone.

    ``depth`` is the number of its turns, 0 for the root; ``n_convs`` counts the
    conversations that begin with it and ``conv_id`` is the smallest of them, as
    ``parent_conv_id`` is of the opening one turn shorter.  ``n_children`` counts the openings
    one turn longer and ``n_leaves`` the longest ones below it, itself if it is one.
    ``saved_tokens`` is the number of words that needn't be processed again below it: those
    of each opening's last turn, once for every conversation but the first.  ``ends_sha256``
    is the SHA-256 of the ids of the conversations that end here, ascending and joined by
    commas.

    ``conversations`` (conv_id) may name more of them, also some without turns: these end
    at the root.  Turns come in order, those without a number first and equal numbers by
    role and digest of the text; a repeated row is a turn of its own.  A null role or text
    counts as empty.  Rows without a conv_id are left out.  No rows give no rows.
    """
    def joined(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ended = ((path, [(len(path) // ELEMENT, conv, n, ids)]) for batch in batches
                 for path, conv, n, ids in zip(*(c.to_pylist() for c in batch.columns)))
        return _batches(peel(ended, whole=False), PEELED)

    def finished(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = ((path, [tuple(level.values()) for level in levels]) for batch in batches
                 for path, levels in zip(*(c.to_pylist() for c in batch.columns)))
        return _batches(peel(edges, whole=True), PEELED)

    spark = turns.sparkSession
    at = fresh_store(spark, "prefix-trie")
    # Sorting into ranges reads its input twice, so each step is written before the next.
    paths(turns, conversations).write.parquet(f"{at}/paths")
    (spark.read.parquet(f"{at}/paths").select("path", "conv_id")
     .repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
     .mapInArrow(listed_ids, "path binary, conv_id long, n long, ids string").write.parquet(f"{at}/ended"))
    (spark.read.parquet(f"{at}/ended").repartitionByRange("path").sortWithinPartitions("path", "conv_id")
     .mapInArrow(joined, PEELED_DDL).write.parquet(f"{at}/peeled"))
    peeled = spark.read.parquet(f"{at}/peeled")
    (peeled.where("path IS NOT NULL").select("path", "levels").repartition(1).sortWithinPartitions("path")
     .mapInArrow(finished, PEELED_DDL).write.parquet(f"{at}/edges"))
    nodes = peeled.where("path IS NULL").unionByName(spark.read.parquet(f"{at}/edges"))
    # Few nodes have children that didn't wait for them; as a table their size is known.
    (nodes.where("node_key IS NOT NULL").select(F.col("node_key").alias("parent_key"), F.col("conv_id").alias("known"))
     .write.parquet(f"{at}/parents"))
    orphans = (nodes.where("parent_key IS NOT NULL").join(spark.read.parquet(f"{at}/parents"), "parent_key")
               .withColumn("parent_conv_id", F.col("known")))
    return nodes.where("parent_key IS NULL").select(*RESULT).unionByName(orphans.select(*RESULT))
