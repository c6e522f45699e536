"""Filtering urls by a rule list and by path templates learnt per host.

Urls that no rule decides are judged by the template they fall under.  The paths of a
host form a tree; at each node the segments with enough labelled urls stay as they are
and all others, being variable, become the wildcard ``*``.  Branches of a host with
similar shares of bad urls are merged, and a template is rejected if the share of bad
urls in its merged branch, smoothed towards the overall share, reaches ``REJECT``.

Everything is a Spark expression, join or aggregate.  Urls are counted per host and path
before they are shuffled, and joins on a host that holds many of them can be split.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from yardsight.session import fresh_store

LITERAL_URLS = 5     # labelled urls of a segment that stays as it is
PRIOR_URLS = 10      # weight of the share above in the smoothing
SHARE_BINS = 4       # branches whose shares of bad urls lie in the same bin are similar
REJECT = 0.5

SYMBOLS = "#*$%&|<>"
MAX_SYMBOLS_PER_WORD = 0.3

#: Words of spam, betting, adult and advertising sites.  One speaks against a url that holds it.
UNWANTED_WORDS = (
    "spam spammer spamming phishing warez keygen crackz clickbait "
    "casino casinos poker roulette blackjack jackpot slots bet bets betting gambling gamble bookmaker bookie "
    "sportsbook lottery wetten sportwetten apuestas "
    "adult porn porno xxx sex sexy nude nudes naked hentai erotic erotica escort escorts milf camgirl camgirls "
    "viagra cialis levitra pills steroids payday "
    "ad ads advert adverts adserver adservice adtrack adtracker doubleclick popunder popup popups banners").split()
MIN_UNWANTED_IN_TEXT = 3   # different ones; a single one occurs in any prose


class UrlRule(NamedTuple):
    """``site`` is a host and the start of a path, such as ``example.org/news/``."""
    allow: bool
    site: str


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), "^[^?#]*", 0)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(lower, F.lit("")), F.coalesce(path, F.lit(""))


def matching_rule(rules: list[UrlRule], host: Column, path: Column) -> Column:
    """Struct (site, allow) of the longest rule for the host or a parent domain; of equals, a block."""
    found = F.lit(None).cast("struct<site:string,allow:boolean>")
    for rule in sorted(rules, key=lambda r: (len(r.site), not r.allow, r.site)):
        domain, slash, start = rule.site.partition("/")
        fits = ((host == domain) | F.endswith(host, F.lit("." + domain))) & F.startswith(path, F.lit(slash + start))
        found = F.when(fits, F.struct(F.lit(rule.site).alias("site"), F.lit(rule.allow).alias("allow"))).otherwise(found)
    return found


def visible_text(html: Column) -> Column:
    return F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1>|<[^>]*>|&\w+;", " ")


def junk_page(html: Column) -> Column:
    """Weak label of a page: 1 if its visible text is full of symbols, 0 if not, null without words."""
    text = visible_text(html)
    words = F.length(F.regexp_replace(F.regexp_replace(text, r"\S+", "x"), r"\s+", ""))
    symbols = F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", ""))
    return (F.try_divide(symbols, words) > MAX_SYMBOLS_PER_WORD).cast("int")


def unwanted_words(text: Column) -> Column:
    """How many different ``UNWANTED_WORDS`` a text holds as whole words."""
    words = F.split(F.lower(text), r"[^\p{L}\p{N}]+")
    return F.size(F.array_intersect(words, F.array(*[F.lit(w) for w in UNWANTED_WORDS])))


def unwanted_page(url: Column, html: Column) -> Column:
    """Weak label of a page by its url and whole text: 1 bad, 0 good, null if neither says anything.

    Bad are unwanted words in host or path, several of them in the visible text, or a text
    full of symbols.
    """
    bad = ((unwanted_words(F.concat_ws("/", *url_parts(url))) > 0)
           | (unwanted_words(visible_text(html)) >= MIN_UNWANTED_IN_TEXT))
    return F.when(bad, 1).otherwise(junk_page(html))


def path_templates(urls: DataFrame, at: str) -> DataFrame:
    """The template of each host and path of ``urls`` (host, path, bad: 1, 0 or null).

    Returns host, path, template, node (the template without its last segment) and, for
    the path, labelled and bad (counts of urls).  A node with too few labelled urls to
    keep any segment is not split further: all below it is ``**``.

    Levels at which all paths of a node go the same way are passed in one step, so the
    number of steps follows the branchings of the tree and not the length of its paths.
    """
    spark = urls.sparkSession
    segments = F.split("path", "/")   # the first one is empty
    (urls.groupBy("host", "path").agg(F.count("bad").alias("labelled"), F.coalesce(F.sum("bad"), F.lit(0)).alias("bad"))
     .select("*", F.lit("").alias("template"), F.lit("").alias("node"), F.lit(1).alias("depth"),
             (F.size(segments) > 1).alias("open"))
     .write.parquet(f"{at}/0"))
    step = 0
    while not (paths := spark.read.parquet(f"{at}/{step}").where("open")).isEmpty():
        step += 1
        _follow(paths.withColumn("rest", F.slice(segments, F.col("depth") + 1, F.size(segments)))).write.parquet(f"{at}/{step}")
    return spark.read.parquet(*[f"{at}/{n}" for n in range(step + 1)]).where("NOT open").drop("open", "depth")


def _follow(paths: DataFrame) -> DataFrame:
    """Takes the paths of each node through its next branching, or to their ends if there is none."""
    counts = (paths.select("host", "template", "labelled", F.posexplode("rest").alias("level", "segment"))
              .groupBy("host", "template", "level", "segment").agg(F.sum("labelled").alias("here")))
    stays = F.col("here") >= LITERAL_URLS
    levels = counts.groupBy("host", "template", "level").agg(
        (F.sum("here") >= LITERAL_URLS).alias("splits"), F.max(F.when(stays, F.col("segment"))).alias("literal"),
        (F.count_if(stays) + F.max((~stays).cast("int"))).alias("ways"))
    parts = F.when(~F.col("splits") | (F.col("ways") > 1), F.col("level"))
    way = F.sort_array(F.collect_list(F.struct("level", F.coalesce("literal", F.lit("*")).alias("segment"))))
    nodes = levels.groupBy("host", "template").agg(
        F.min(parts).alias("branch"), F.min_by("splits", parts).alias("splits"), way.alias("way"))
    literal = counts.where(stays).select("host", "template", F.col("level").alias("branch"),
                                         F.col("segment").alias("own"), F.lit(True).alias("stays"))

    def below(node: Column, steps: Column) -> Column:
        return F.concat(node, F.when(F.size(steps) > 0, F.concat(F.lit("/"), F.array_join(steps, "/"))).otherwise(""))

    left = F.size("rest")
    ends = F.coalesce(left <= F.col("branch"), F.lit(True))
    own = F.when(F.col("stays"), F.col("own")).when(F.col("splits"), "*").otherwise("**")
    return (paths.join(nodes, ["host", "template"])
            .withColumn("own", F.get("rest", F.col("branch")))
            .join(literal, ["host", "template", "branch", "own"], "left")
            .withColumn("node", below(F.col("template"), F.slice("way.segment", 1, F.when(ends, left - 1).otherwise(F.col("branch")))))
            .select("host", "path", "labelled", "bad",
                    F.concat("node", F.lit("/"), F.when(ends, F.get("way.segment", left - 1)).otherwise(own)).alias("template"),
                    "node", (F.col("depth") + F.when(ends, left).otherwise(F.col("branch") + 1)).alias("depth"),
                    (~ends & F.col("splits") & (left > F.col("branch") + 1)).alias("open")))


def template_purity(paths: DataFrame) -> DataFrame:
    """host, template and bad_share: the smoothed share of bad urls in the template's merged branch.

    Similar branches are merged from the leaves up to the host.  As the bins are the same
    at every node, branches merged in one bin stay in it, so the outcome is one branch per
    host and bin.  A template's share is smoothed towards that of its node before it is
    put in a bin, so that a few urls don't make a branch of their own.

    Templates without labelled urls are left out: nothing speaks against them.
    """
    sums = [F.sum("labelled").alias("labelled"), F.sum("bad").alias("bad")]
    counts = paths.groupBy("host", "node", "template").agg(*sums).where("labelled > 0")
    overall = counts.agg(F.coalesce(F.try_divide(F.sum("bad"), F.sum("labelled")), F.lit(0.0))).first()[0]
    nodes = counts.groupBy("host", "node").agg((F.sum("bad") / F.sum("labelled")).alias("node_share"))
    share = (F.col("bad") + PRIOR_URLS * F.col("node_share")) / (F.col("labelled") + PRIOR_URLS)
    binned = (counts.join(nodes, ["host", "node"])
              .withColumn("bin", F.least(F.floor(share * SHARE_BINS), F.lit(SHARE_BINS - 1))))
    branches = (binned.groupBy("host", "bin").agg(*sums)
                .select("host", "bin", ((F.col("bad") + PRIOR_URLS * F.lit(float(overall)))
                                        / (F.col("labelled") + PRIOR_URLS)).alias("bad_share")))
    return binned.join(branches, ["host", "bin"]).select("host", "template", "bad_share")


def judge_urls(pages: DataFrame, rules: list[UrlRule], *, id_col: str = "page_id", url_col: str = "url",
               bad: Column | None = None) -> DataFrame:
    """page_id, host, path, rule, verdict (allow or block), template and bad_share of every row.

    ``rule`` is the longest one that fits, and its verdict holds; it also labels the url
    for the templates.  ``bad`` may label the others (1 bad, 0 good, null unknown).  A url
    without a rule is blocked if its template is rejected.

    A null or malformed url has an empty host and path and is allowed unless its template
    is rejected.  Rows that repeat are judged each.  No rows give no rows.
    """
    spark = pages.sparkSession
    at = fresh_store(spark, "urls")
    host, path = url_parts(F.col(url_col).cast("string"))
    label = F.lit(None).cast("int") if bad is None else bad
    (pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"), label.alias("bad"))
     .withColumn("found", matching_rule(rules, F.col("host"), F.col("path")))
     .withColumn("bad", F.when(F.col("found").isNull(), F.col("bad")).otherwise((~F.col("found.allow")).cast("int")))
     .write.parquet(f"{at}/urls"))
    urls = spark.read.parquet(f"{at}/urls")
    paths = path_templates(urls, f"{at}/paths")
    judged = paths.join(template_purity(paths), ["host", "template"], "left").select(
        "host", "path", "template", "bad_share")
    by_method = F.coalesce(F.col("bad_share") < REJECT, F.lit(True))
    return (urls.join(judged, ["host", "path"], "left")
            .select("page_id", "host", "path", F.col("found.site").alias("rule"),
                    F.when(F.coalesce("found.allow", by_method), "allow").otherwise("block").alias("verdict"),
                    "template", "bad_share"))
