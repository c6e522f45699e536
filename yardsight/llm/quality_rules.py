"""Quality rules whose cutoffs are certified on labelled documents.

Each rule compares a measure of a document with a cutoff and rejects what lies above.
The cutoffs are chosen per stratum (language) on labelled documents, so that with
``CONFIDENCE`` for all of them together no more than ``MAX_FALSE_REJECTION`` of the
good documents of a stratum are lost.  The rules are tested together: a step of
``LADDER`` has a cutoff for each of them, and if it rejects k of n good documents, this
is tested with the exact binomial distribution.  Steps are tried from the mildest to the
strictest and the first that fails ends the search, which needs no further correction;
only the error probability is divided among the strata (Bonferroni).  Strata with too few
labels to certify anything are pooled into one.  Each rule then
takes its most useful cutoff that is no stricter than the last certified step, which can
only lose fewer good documents.

Measures and verdicts are Spark expressions.  Only the counts per stratum and cutoff
come to the driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardsight.session import fresh_store

WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50

CONFIDENCE = 0.95
MAX_FALSE_REJECTION = 0.02
LOST_GOOD_WEIGHS = 10      # a good document lost weighs as much as so many bad ones caught

#: Rules by name: the measure, and its cutoffs from the mildest to the strictest.
MEASURES = {
    "symbols": "n_symbols / word_chars",
    "repeats": "n_repeat_words / n_words",
    "duplicate_lines": "n_dup_lines / n_lines",
    "capitals": "n_capitals / word_chars",
}
CUTOFFS = (0.9, 0.75, 0.6, 0.5, 0.4, 0.3, 0.25, 0.2, 0.15, 0.1, 0.075, 0.05)

#: Steps of joint cutoffs, each at least as strict as the one before.  Down to a half all rules go
#: together; then symbols go first, as good prose has hardly any but may well repeat itself.
HALF = CUTOFFS.index(0.5) + 1
LADDER = [
    *[{r: c for r in MEASURES} for c in CUTOFFS[:HALF]],
    *[{r: c if r == "symbols" else 0.5 for r in MEASURES} for c in CUTOFFS[HALF:]],
    *[{r: CUTOFFS[-1] if r == "symbols" else c for r in MEASURES} for c in CUTOFFS[HALF:]],
]


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """The documents' columns as a struct ``document``, and the counts of each whole text as ``quality``.

    n_words, word_chars (code points in words), n_symbols, n_capitals (A-Z), n_lines
    (lines with a word), n_dup_lines (those equal to an earlier line) and n_repeat_words
    (words in three-word windows that occur at least twice).  A null text has no words.
    """
    # Within a struct the documents' columns can't clash with those made here.
    docs = docs.select(F.struct("*").alias("document"))
    text = F.coalesce(F.col("document")[text_col].cast("string"), F.lit(""))
    length_without = lambda drop: F.length(F.regexp_replace(text, drop, "")).cast("long")
    step = docs.select("document", F.regexp_extract_all(text, F.lit(f"({WORD})"), F.lit(1)).alias("_q_words"),
                       F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD)).alias("_q_lines"))
    # Hash and place of each window, equal windows side by side.
    step = step.withColumn("_q_windows", F.expr("""
        sort_array(transform(slice(_q_words, 1, greatest(size(_q_words) - 2, 0)),
            (w, i) -> struct(xxhash64(w, _q_words[i + 1], _q_words[i + 2]) AS h, i AS i)))"""))
    step = step.withColumn("_q_repeated", F.expr("""
        sort_array(transform(filter(_q_windows,
            (x, k) -> x.h <=> get(_q_windows, k - 1).h OR x.h <=> get(_q_windows, k + 1).h), x -> x.i))"""))
    # Each repeated window covers three words, less those that the one before covers.
    covered = F.expr("""aggregate(_q_repeated, struct(0L AS n, -3 AS last),
        (a, i) -> struct(a.n + least(3, i - a.last) AS n, i AS last), a -> a.n)""")
    return step.select("document", F.struct(
        F.size("_q_words").cast("long").alias("n_words"),
        length_without(r"[\x20\x09-\x0D]+").alias("word_chars"),
        length_without(f"[^{SYMBOLS}]+").alias("n_symbols"),
        length_without("[^A-Z]+").alias("n_capitals"),
        F.size("_q_lines").cast("long").alias("n_lines"),
        (F.size("_q_lines") - F.size(F.array_distinct("_q_lines"))).cast("long").alias("n_dup_lines"),
        covered.alias("n_repeat_words")).alias("quality"))


def base_failed(quality: str = "quality") -> Column:
    """Too few words, or too many of them repeated."""
    q = F.col(quality)
    return (q["n_words"] < MIN_WORDS) | (100 * q["n_repeat_words"] > MAX_REPEATED_PERCENT * q["n_words"])


def _value(rule: str) -> Column:
    top, bottom = MEASURES[rule].split(" / ")
    return F.try_divide(F.col("quality")[top], F.col("quality")[bottom])


def _stratum(column: str) -> Column:
    return F.coalesce(F.col("document")[column].cast("string"), F.lit(""))


def binomial_tail(k: int, n: int, p: float) -> float:
    """Probability of at most k successes in n trials, exactly."""
    if k >= n:
        return 1.0
    logs = [math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p)
            + (n - i) * math.log1p(-p) for i in range(k + 1)]
    top = max(logs)
    return math.exp(top) * math.fsum(math.exp(x - top) for x in logs)


def choose_cutoff(good: int, lost: list[int], caught: list[int], share: float, error: float) -> float | None:
    """The most useful of the certified cutoffs; None if none is certified and useful."""
    best, gain = None, 0
    for cutoff, k, bad in zip(CUTOFFS, lost, caught):
        if binomial_tail(k, good, share) > error:
            break
        if bad - LOST_GOOD_WEIGHS * k > gain:
            best, gain = cutoff, bad - LOST_GOOD_WEIGHS * k
    return best


def certified_step(good: int, lost: list[int], error: float) -> dict[str, float] | None:
    """The strictest certified step of the ladder, given the good documents each step loses."""
    best = None
    for step, k in zip(LADDER, lost):
        if binomial_tail(k, good, MAX_FALSE_REJECTION) > error:
            break
        best = step
    return best


def certified_cutoffs(measured: DataFrame, labels: DataFrame, *, stratum: str = "lang",
                      label: str = "quality") -> dict[str | None, dict[str, float]]:
    """Cutoffs by stratum and rule from labels (doc_id; 1 good, 0 bad).

    Of repeated labels the lowest holds; null labels are left out.  Strata with too few
    good documents to certify anything share the cutoffs of None, which are certified on
    all of them together; if those are still too few there is no cutoff for them.  A rule
    that catches too little has none either.
    """
    known = (labels.select(F.col("doc_id").alias("labelled"), F.col(label).alias("good"))
             .where("good IS NOT NULL").groupBy("labelled").agg(F.min("good").alias("good")))
    rows = (measured.join(known, F.col("document.doc_id") == F.col("labelled"))
            .select("good", _stratum(stratum).alias("stratum"), *[_value(r).alias(r) for r in MEASURES]))
    counts = {"n": F.count_if(F.col("good") == 1)}
    counts |= {f"{r}_{g}_{n}": F.count_if((F.col("good") == g) & (F.col(r) > c))
               for r in MEASURES for g in (0, 1) for n, c in enumerate(CUTOFFS)}
    counts |= {f"step_{n}": F.count_if((F.col("good") == 1) & F.greatest(*[F.coalesce(F.col(r) > c, F.lit(False))
                                                                           for r, c in step.items()]))
               for n, step in enumerate(LADDER)}
    # With fewer good documents even a step that loses none can't be certified.
    enough = F.col("n") >= math.log(1 - CONFIDENCE) / math.log1p(-MAX_FALSE_REJECTION)
    found = (rows.groupBy("stratum").agg(*[c.alias(name) for name, c in counts.items()])
             .groupBy(F.when(enough, F.col("stratum")).alias("stratum"))
             .agg(*[F.sum(name).alias(name) for name in counts]).where(enough).collect())
    chosen: dict[str | None, dict[str, float]] = {}
    for row in found:
        error = (1 - CONFIDENCE) / len(found)
        step = certified_step(row["n"], [row[f"step_{n}"] for n in range(len(LADDER))], error)
        chosen[row["stratum"]] = {}
        for r in MEASURES if step else ():
            certified = range(CUTOFFS.index(step[r]) + 1)
            lost, caught = ([row[f"{r}_{g}_{n}"] for n in certified] for g in (1, 0))
            cutoff = choose_cutoff(row["n"], lost, caught, MAX_FALSE_REJECTION, error)
            if cutoff is not None:
                chosen[row["stratum"]][r] = cutoff
    return chosen


def rejected(cutoffs: dict[str | None, dict[str, float]], stratum: str = "lang") -> Column:
    """Whether a measure of the document exceeds its stratum's cutoff."""
    own = sorted(s for s in cutoffs if s is not None)
    verdict = F.lit(False)
    for rule in MEASURES:
        limit = F.lit(cutoffs.get(None, {}).get(rule)).cast("double")
        if own:
            pairs = [x for s in own for x in (F.lit(s), F.lit(cutoffs[s].get(rule)).cast("double"))]
            limit = F.when(_stratum(stratum).isin(own), F.try_element_at(F.create_map(*pairs), _stratum(stratum))
                           ).otherwise(limit)
        verdict = verdict | F.coalesce(_value(rule) > limit, F.lit(False))
    return verdict


def judge_quality(docs: DataFrame, labels: DataFrame, keep_columns: list[str] | None = None, *,
                  base_rules: bool = True) -> DataFrame:
    """Columns ``document``, ``quality`` (counts), ``base_failed`` and ``kept``.

    ``document`` is a struct of the documents' columns, or of those in ``keep_columns``
    besides doc_id and lang.  With ``base_rules`` a document is kept only if it has enough
    words and repeats few of them, and the cutoffs are certified on those that do.  Without
    them nothing but the certified cutoffs rejects, so the limit on good documents lost
    covers every loss.  The measured documents are written once to the shared folder and
    read for both the cutoffs and the verdicts.  No rows give no rows.
    """
    columns = dict.fromkeys([*keep_columns, "doc_id", "lang"] if keep_columns else docs.columns)
    at = fresh_store(docs.sparkSession, "quality")
    (measure(docs).select(F.struct(*[F.col("document")[c].alias(c) for c in columns]).alias("document"), "quality")
     .write.parquet(at))
    measured = docs.sparkSession.read.parquet(at)
    failed = base_failed() if base_rules else F.lit(False)
    verdict = ~failed & ~rejected(certified_cutoffs(measured.where(~failed), labels))
    return measured.select("document", "quality", base_failed().alias("base_failed"), verdict.alias("kept"))
