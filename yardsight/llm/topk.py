"""Exact top-k search by inner product over a bit-sliced index.

Vectors are quantised to integers.  The index holds them in blocks, each as bitmaps:
slice b of attribute j has one bit per row, bit b of the row's value in j.  A query adds
up the slices, weighted by its own values, with bitmap arithmetic: full adders turn
three bitmaps of one weight into one of that weight and one of twice the weight, until
one bitmap per weight is left, the sliced scores of all rows of the block.

The best rows are then picked from the most significant score slice downward: while
rows that have the bit are too many, the search goes on among them; else they are all
taken and it goes on among the others.  Rows left at the end tie at the boundary score,
and of these the smallest ids are taken.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from yardsight.session import fresh_store

SCALE = 64
BLOCK_ROWS = 8192
QUERY_ROWS = 512


def quantised(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Columns vec_id and values: floor(SCALE * x) of every component.

    Null vectors and those with a null, infinite or NaN component are left out, as are
    rows without an id.  Of rows that repeat an id the smallest vector counts.
    """
    x = F.transform(F.col(vector_col), lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: F.coalesce(~F.isnan(v) & (F.abs(v) < float("inf")), F.lit(False)))
    return (vectors.select(F.col(id_col).cast("long").alias("vec_id"), x.alias("x"))
            .where(F.col("vec_id").isNotNull() & F.col("x").isNotNull() & finite)
            .groupBy("vec_id").agg(F.min("x").alias("x"))
            .select("vec_id", F.transform("x", lambda v: F.floor(v * SCALE)).alias("values")))


def add_slices(levels: list[list[np.ndarray]], words: int) -> np.ndarray:
    """Sum of bitmaps, those of ``levels[p]`` counting 2 ** p, as one bitmap per power of two."""
    total, level = [], 0
    while level < len(levels):
        bitmaps = np.concatenate([np.zeros((0, words), np.uint64), *levels[level]])
        carries = []
        while len(bitmaps) > 1:
            if len(bitmaps) == 2:
                a, b = bitmaps
                carries.append((a & b)[None])
                bitmaps = (a ^ b)[None]
                break
            thirds = len(bitmaps) // 3
            a, b, c = bitmaps[:thirds], bitmaps[thirds:2 * thirds], bitmaps[2 * thirds:3 * thirds]
            odd = a ^ b
            carries.append((a & b) | (odd & c))
            bitmaps = np.concatenate([odd ^ c, bitmaps[3 * thirds:]])
        if carries:
            if level + 1 == len(levels):
                levels.append([])
            levels[level + 1] += carries
        total.append(bitmaps[0] if len(bitmaps) else np.zeros(words, np.uint64))
        level += 1
    return np.array(total)


class SlicedBlock:
    """Bitmaps of one block of rows; the rows are in the order of their ids."""

    def __init__(self, ids: np.ndarray, values: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, values = ids[order], values[order]
        self.low = int(values.min())
        self.width = max(1, int(values.max() - self.low).bit_length())
        words = -(-len(ids) // 64)
        bits = np.zeros((values.shape[1], self.width, words * 64), np.uint8)
        for b in range(self.width):
            bits[:, b, :len(ids)] = ((values - self.low) >> b & 1).T
        self.slices = np.packbits(bits, axis=2, bitorder="little").view(np.uint64)

    def pack(self) -> tuple[bytes, bytes, int, int]:
        return self.ids.tobytes(), self.slices.tobytes(), self.low, self.width

    @classmethod
    def unpack(cls, ids: bytes, slices: bytes, low: int, width: int) -> SlicedBlock:
        self = cls.__new__(cls)
        self.ids, self.low, self.width = np.frombuffer(ids, np.int64), low, width
        self.slices = np.frombuffer(slices, np.uint64).reshape(-1, width, -(-len(self.ids) // 64))
        return self

    def best(self, query: np.ndarray, k: int, skip: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows, without the row whose id is ``skip``."""
        size = np.abs(query)
        # A negative weight counts the complement of a value instead, less a constant.
        ones = np.uint64(0xFFFFFFFFFFFFFFFF)
        used = self.slices ^ np.where(query < 0, ones, np.uint64(0))[:, None, None]
        base = self.low * int(query.sum()) + int(query[query < 0].sum()) * ((1 << self.width) - 1)
        top = int(size.max(initial=0)).bit_length()
        levels: list[list[np.ndarray]] = [[] for _ in range(max(1, top + self.width - 1))]
        for a in range(top):
            chosen = used[(size >> a & 1).astype(bool)]
            for b in range(self.width):
                levels[a + b].append(chosen[:, b])
        words = self.slices.shape[2]
        score = add_slices(levels, words)
        row = np.zeros(words * 64, np.uint8)
        row[:len(self.ids)] = 1
        if skip is not None:
            row[:len(self.ids)][self.ids == skip] = 0
        open_rows = np.packbits(row, bitorder="little").view(np.uint64)
        taken = np.zeros(words, np.uint64)
        for bitmap in score[::-1]:
            more = taken | (open_rows & bitmap)
            if int(np.bitwise_count(more).sum()) > k:
                open_rows = open_rows & bitmap
            else:
                taken, open_rows = more, open_rows & ~bitmap
        at = self._rows(taken)
        at = np.concatenate([at, self._rows(open_rows)[:k - len(at)]])
        bits = score[:, at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)
        return self.ids[at], base + (bits.astype(np.int64) << np.arange(len(score))[:, None]).sum(axis=0)

    @staticmethod
    def _rows(bitmap: np.ndarray) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


INDEX = "block int, ids binary, slices binary, low long, width int"


def build_index(vectors: DataFrame, at: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Writes the index of ``quantised`` vectors under ``at``: a row per block of about ``block_rows``."""
    def build(group: pa.Table) -> pa.Table:
        values = np.array(group.column("values").to_pylist(), np.int64)
        ids, slices, low, width = SlicedBlock(group.column("vec_id").to_numpy(), values).pack()
        return pa.table({"block": group.column("block")[:1], "ids": pa.array([ids], pa.binary()),
                         "slices": pa.array([slices], pa.binary()), "low": [low],
                         "width": pa.array([width], pa.int32())})

    blocks = max(1, math.ceil(vectors.count() / block_rows))
    (vectors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
     .groupBy("block").applyInArrow(build, INDEX).write.parquet(at))
    return vectors.sparkSession.read.parquet(at)


def top_k(vectors: DataFrame, is_query, k: int = 20, *, id_col: str = "vec_id",
          vector_col: str = "embedding", block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The k highest inner products of every query row with all other rows.

    ``is_query`` is a condition on vec_id.  Returns query_id, rank (from 1), vec_id and
    score; ties go to the smaller vec_id, and fewer than k other rows are all returned.
    Queries and index both come in blocks, and each pair of blocks is one piece of work.
    What ``quantised`` leaves out takes no part, and neither do vectors of another length
    than most have (if tied, the longer length holds).  No rows give no rows.
    """
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in range(batch.num_rows):
                ids, slices, low, width, queries = (c[pair].as_py() for c in batch.columns)
                block, found = SlicedBlock.unpack(ids, slices, low, width), []
                for query in queries:
                    near, scores = block.best(np.array(query["values"], np.int64), k, query["vec_id"])
                    found.append((np.full(len(near), query["vec_id"]), near, scores))
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found)],
                                                 names=["query_id", "vec_id", "score"])

    at = fresh_store(vectors.sparkSession, "topk")
    quantised(vectors, id_col, vector_col).write.parquet(f"{at}/vectors")
    rows = vectors.sparkSession.read.parquet(f"{at}/vectors")
    length = F.size("values")
    common = rows.groupBy(length.alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    rows = rows.where(length == (common["length"] if common else 0)).where(length > 0)
    index = build_index(rows, f"{at}/index", block_rows)
    asked = rows.where(is_query)
    groups = max(1, math.ceil(asked.count() / QUERY_ROWS))
    queries = (asked.groupBy(F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(groups)).alias("part"))
               .agg(F.collect_list(F.struct("vec_id", "values")).alias("queries")))
    # Every block meets every group of queries.
    every = F.sequence(F.lit(0), F.lit(max(1, math.ceil(rows.count() / block_rows)) - 1))
    pairs = queries.select("queries", F.explode(every).alias("block")).join(index.hint("merge"), "block")
    best = (pairs.select("ids", "slices", "low", "width", "queries")
            .mapInArrow(search, "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
