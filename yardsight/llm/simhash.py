"""Near-duplicate documents by SimHash fingerprints and pigeonring filtering.

A fingerprint has 64 bits; a bit is set if it is set in over half of the hashes of a
text's word shingles.  Documents link when their fingerprints differ in at most
``max_distance`` bits, and linked documents form a component.

Comparing all pairs is avoided by the pigeonring principle.  The 64 bits are cut into
``max_distance + 1`` segments on a ring.  If two fingerprints differ in no more bits
than allowed, some segment starts a chain in which the first one, two, three ...
segments together differ in at most zero, one, two ... bits.  Candidates therefore
share one segment exactly and the next but for one bit, which an equi-join finds;
the longer chains and the full distance are checked on the joined pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardsight.llm.components import connected_components
from yardsight.session import fresh_store

BITS = 64
SEED = 42
SHINGLE_WORDS = 4
MAX_DISTANCE = 4


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit fingerprint of a whole text; 0 for a text without words.

    Words are separated by ASCII white space and A-Z are lower-cased.  Repeated
    shingles count each time; a text shorter than a shingle is one shingle.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    spans = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(line[a:b], SEED) for a, b in
                       zip(starts[:spans].tolist(), ends[-spans:].tolist())], "<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    set_in = bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_in > spans, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                 shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Columns doc_id, row (a hash of id and text) and fingerprint (the 64 bits as a signed long)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(2)], np.uint64)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found.view(np.int64))],
                                             names=["doc_id", "row", "fingerprint"])

    doc, text = F.col(id_col).cast("long"), F.col(text_col).cast("string")
    slim = docs.select(doc.alias("doc_id"), F.xxhash64(doc, text).alias("row"), text.alias("text"))
    return slim.mapInArrow(run, "doc_id long, row long, fingerprint long")


def _segments(count: int) -> list[tuple[int, int]]:
    """Offset and width of each segment, lowest bits first."""
    edges = [BITS * k // count for k in range(count + 1)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _bits(fp: Column, segment: tuple[int, int]) -> Column:
    return F.shiftrightunsigned(fp, segment[0]).bitwiseAND(F.lit((1 << segment[1]) - 1))


def linked_fingerprints(distinct: DataFrame, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Pairs (a, b), a < b, of the given distinct fingerprints within ``max_distance`` bits.

    A pair comes once for each segment that starts a chain.
    """
    ring = _segments(max_distance + 1)
    fp = F.col("fingerprint")
    if max_distance == 0:
        return distinct.select(fp.alias("a"), fp.alias("b")).where(F.lit(False))
    follows = [ring[(k + 1) % len(ring)] for k in range(len(ring))]
    # Start of the chain, its first segment, and the next segment in the lowest bits.
    keys = F.array(*[F.lit(k << 58).bitwiseOR(F.shiftleft(_bits(fp, ring[k]), after[1])).bitwiseOR(_bits(fp, after))
                     for k, after in enumerate(follows)])
    # The second segment may differ in one bit, so one side looks up each such neighbour.
    near = F.array(*[F.array(F.lit(0).cast("long"), *[F.lit(1 << bit).cast("long") for bit in range(after[1])])
                     for after in follows])
    held = distinct.select(fp.alias("a"), F.explode(keys).alias("key"))
    sought = (distinct.select(fp.alias("b"), F.posexplode(keys).alias("start", "exact"))
              .select("b", "exact", F.explode(F.element_at(near, F.col("start") + 1)).alias("flip"))
              .select("b", F.col("exact").bitwiseXOR(F.col("flip")).alias("key")))
    differ = F.col("a").bitwiseXOR(F.col("b"))
    chain = F.lit(True)
    for length in range(3, len(ring)):
        masks = []
        for k in range(len(ring)):
            mask = sum(((1 << width) - 1) << at for at, width in (ring[(k + n) % len(ring)] for n in range(length)))
            masks.append(F.lit(mask - (1 << BITS) if mask >> (BITS - 1) else mask).cast("long"))
        covered = F.element_at(F.array(*masks), F.shiftrightunsigned("key", 58).cast("int") + 1)
        chain = chain & (F.bit_count(differ.bitwiseAND(covered)) < length)
    # The planner doesn't see how many rows explode makes and would broadcast them.
    return (held.join(sought.hint("merge"), "key").where((F.col("a") < F.col("b")) & chain & (F.bit_count(differ) <= max_distance))
            .select("a", "b"))


def _components(marks: DataFrame, at: str, max_distance: int) -> DataFrame:
    """Every fingerprint with the ``first`` row (doc_id, row) of its component, null ids last."""
    spark = marks.sparkSession
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row"))
    marks.groupBy("fingerprint").agg(first.alias("first")).write.parquet(f"{at}/nodes")
    nodes = spark.read.parquet(f"{at}/nodes")
    roots = connected_components(linked_fingerprints(nodes.select("fingerprint"), max_distance), f"{at}/links")
    least = (nodes.join(roots, F.col("fingerprint") == F.col("node"))
             .groupBy("root").agg(F.min("first").alias("least")))
    named = roots.join(least, "root").select(F.col("node").alias("fingerprint"), "least")
    (nodes.join(named, "fingerprint", "left").select("fingerprint", F.coalesce("least", "first").alias("first"))
     .write.parquet(f"{at}/components"))
    return spark.read.parquet(f"{at}/components")


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """One row per document: doc_id, fingerprint (long) and component_id.

    ``component_id`` is the smallest doc_id reachable over links, the document's own
    included.  Equal fingerprints are one node, so exact copies make no pairs.  Null
    and empty texts have fingerprint zero and link like any other.  A row without an
    id takes part; its component has a null id if no document in it has one.  Rows
    that repeat are all returned.  No rows give no rows.
    """
    at = fresh_store(docs.sparkSession, "simhash")
    fingerprints(docs, id_col=id_col, text_col=text_col, shingle_words=shingle_words).write.parquet(f"{at}/marks")
    marks = docs.sparkSession.read.parquet(f"{at}/marks")
    return marks.join(_components(marks, at, max_distance), "fingerprint").select(
        "doc_id", "fingerprint", F.col("first.doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, *, shingle_words: int = SHINGLE_WORDS,
                     max_distance: int = MAX_DISTANCE) -> DataFrame:
    """The documents with one row of each component left: one with the smallest doc_id.

    Texts of other components that share this id stay.  A row without an id stays only
    if no document of its component has one.
    """
    at = fresh_store(docs.sparkSession, "simhash")
    fingerprints(docs, shingle_words=shingle_words).write.parquet(f"{at}/marks")
    kept = _components(docs.sparkSession.read.parquet(f"{at}/marks"), at, max_distance).select("first.row")
    rows = docs.select(F.struct("*").alias("document"), F.col("doc_id").cast("long").alias("doc_id"),
                       F.xxhash64(F.col("doc_id").cast("long"), F.col("text").cast("string")).alias("row"))
    # Of exact copies with one id the join lets all through.
    return rows.join(kept, "row", "left_semi").dropDuplicates(["row", "doc_id"]).select("document.*")
