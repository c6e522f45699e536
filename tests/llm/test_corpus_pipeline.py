"""All stages of the corpus pipeline on made-up documents with repeated ids and clashing columns."""

from __future__ import annotations

import random
import tempfile

import pytest

corpus_pipeline = pytest.importorskip("corpus_pipeline")

CLASHING = ["quality", "grading", "kept", "document", "row", "fingerprint", "size", "key"]


def test_stages_keep_texts_and_columns(spark):
    rng = random.Random(11)
    words = [f"w{n}" for n in range(900)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    # Ids repeat: documents n and n + 300 share one.
    texts = [prose(rng.randint(30, 120)) for _ in range(600)]
    rows = [(n % 300, t, "en", "web" if n % 3 else "books") for n, t in enumerate(texts)]
    copied = [(9000 + n, t, "en", "web") for n, t in enumerate(texts[:50])]
    junk = [(5000 + n, " ".join(w + "####" for w in prose(60).split()), "en", "web") for n in range(40)]
    odd = [(None, prose(60), None, None), (9999, None, "en", "web"), (9998, "", "en", None)]
    root = tempfile.mkdtemp(prefix="corpus-")
    table = spark.createDataFrame(rows + copied + junk + odd, "doc_id long, text string, lang string, source string")
    table.selectExpr("*", "length(text) AS n_chars", *[f"'x' AS {c}" for c in CLASHING]).write.parquet(f"{root}/documents.parquet")
    labels = [(n, 1, 0) for n in range(300)] + [(5000 + n, 0, 0) for n in range(30)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    docs, left = spark.read.parquet(f"{root}/documents.parquet"), []
    columns = docs.columns
    for n, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, root).write.parquet(f"{root}/stage-{n}")
        docs = spark.read.parquet(f"{root}/stage-{n}")
        if n < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns
            left.append([r.text for r in docs.select("text").collect()])
    rules, graded, single, mixed = left
    assert set(texts) <= set(rules) and not any("####" in (t or "") for t in rules)
    assert len(set(graded) & set(texts)) >= 0.98 * len(texts)
    assert len(single) == len(set(single)) and set(graded) - {None, ""} == set(single) - {None, ""}
    assert set(mixed) <= set(single)
    assert docs.count() >= len(mixed)
    assert corpus_pipeline.run(spark, root).count() == docs.count()


def test_no_documents(spark):
    root = tempfile.mkdtemp(prefix="corpus-")
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{root}/documents.parquet")
    spark.createDataFrame([(1, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    assert corpus_pipeline.run(spark, root).count() == 0
