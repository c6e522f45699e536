"""The corpus operators over the tables of a folder: documents, labels, embeddings and pages.

Each function takes (spark, root) and reads ``<root>/<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from yardsight.llm import (bpe, classifier, licenses, mixing, packing, quality_rules, simhash, topk, url_filter,
                           warc, whitening)
from yardsight.llm.url_filter import UrlRule
from yardsight.session import fresh_store
from yardsight.sources.tables import table_path

TOKENIZER = "byte_bpe_50k.json"

#: Sections of sites by language: which to take and which to leave out.
SITE_RULES = [
    UrlRule(True, "org/"),
    UrlRule(False, "example.org/es/"),
    UrlRule(False, "example.org/en/1"),
    UrlRule(True, "com/fr/"),
    UrlRule(False, "com/de/"),
]


def read(spark: SparkSession, root: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(root, table))


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's url is to be crawled, by the site rules or its path template.

    Unwanted words in a page's url or text, and a text full of symbols, speak against the
    template of its url.
    """
    bad = url_filter.unwanted_page(F.col("url"), F.col("html"))
    return url_filter.judge_urls(read(spark, root, "pages"), SITE_RULES, bad=bad)


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 highest inner products of every twentieth vector with all others."""
    return topk.top_k(read(spark, root, "embeddings"), "vec_id % 20 = 0")


def license_labels(spark: SparkSession, root: str) -> DataFrame:
    """License phrases and notices of every document."""
    return licenses.scan_licenses(read(spark, root, "documents"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document training takes, and when."""
    return mixing.mix(read(spark, root, "documents"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents as pieces of token sequences."""
    return packing.pack_documents(read(spark, root, "documents"), tokenizer_path())


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Writes all pages to web archives and reads them back through the capture index."""
    at = fresh_store(spark, "warc")
    warc.write_archives(read(spark, root, "pages"), at)
    return warc.read_archives(spark, at)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    judged = quality_rules.judge_quality(read(spark, root, "documents"), read(spark, root, "labels"), ["doc_id"])
    counts = [F.col("quality")[c].alias(c) for c in
              ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
    return judged.select("document.doc_id", *counts, "base_failed", "kept")


def document_grades(spark: SparkSession, root: str) -> DataFrame:
    """Expected grade of every document and whether it is good enough to keep."""
    graded = classifier.grade_documents(read(spark, root, "documents"), read(spark, root, "labels"))
    return graded.select("document.doc_id", "grading.*")


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of every document and the group of near-duplicates it belongs to."""
    found = simhash.near_duplicates(read(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text they decode to."""
    coded = bpe.encode_texts(read(spark, root, "documents"), tokenizer_path())
    return bpe.decode_ids(coded, tokenizer_path()).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))


def whitened_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The eight leading components of every vector, a row each.

    ``deviation`` is null where it exceeds 64 bits.
    """
    found = whitening.whiten(read(spark, root, "embeddings"))
    part = F.posexplode(F.arrays_zip("whitened", "explained")).alias("at", "part")
    return (found.select("vec_id", "n", F.col("deviation").try_cast("long").alias("deviation"), "identity_error", part)
            .select("vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "part.whitened",
                    "part.explained", "identity_error"))
