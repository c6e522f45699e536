"""Url filter, web archives and chat formatting: hand-worked rows and exact round trips."""

from __future__ import annotations

import base64
import hashlib
import os

import pytest

from yardsight.llm import chat, url_filter, warc
from yardsight.llm.url_filter import UrlRule
from yardsight.session import fresh_store

PAGES = "page_id long, url string, html string, host string"


def test_longest_rule_wins_and_templates_judge_the_rest(spark):
    rules = [UrlRule(True, "good.test/"), UrlRule(False, "good.test/ads/"), UrlRule(False, "mixed.test/list/1")]
    urls = ["https://WWW.Good.test/a", "http://good.test/ads/x?q#f", "http://notgood.test/ads/x", "http://good.test", None, "mailto:x"]
    urls += [f"http://mixed.test/list/1{n}" for n in range(40)] + ["http://mixed.test/list/77", "http://mixed.test/info/1"]
    pages = spark.createDataFrame([(n, u, "", "") for n, u in enumerate(urls)], PAGES)
    found = {r.page_id: r for r in url_filter.judge_urls(pages, rules).collect()}
    assert [tuple(found[n])[1:5] for n in range(6)] == [
        ("www.good.test", "/a", "good.test/", "allow"), ("good.test", "/ads/x", "good.test/ads/", "block"),
        ("notgood.test", "/ads/x", None, "allow"), ("good.test", "", None, "allow"),
        ("", "", None, "allow"), ("", "", None, "allow")]
    # Forty urls of this template are blocked by the list, and so is one that the list leaves open.
    assert (found[46].rule, found[46].verdict, found[46].template) == (None, "block", "/list/*")
    assert found[47].verdict == "allow"
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def test_unwanted_sites_are_blocked_without_a_rule(spark):
    # Made-up spam: the words are in the host, in the path or only in the text.
    spam = "Casino bonus! Poker and roulette all night."
    urls = [(f"http://www.best-casino.test/en/{n}", "plain words") for n in range(20)]
    urls += [(f"http://mixed.test/betting/{n}", "plain words") for n in range(20)]
    urls += [(f"http://hidden.test/a/{n}", f"<p>{'word ' * 500}{spam}</p>") for n in range(20)]
    urls += [(f"http://mixed.test/news/{n}", "an adult placed a bet on the alphabet") for n in range(40)]
    pages = spark.createDataFrame([(n, u, h, "") for n, (u, h) in enumerate(urls)], PAGES)
    found = url_filter.judge_urls(pages, [], bad=url_filter.unwanted_page(pages.url, pages.html))
    assert {r.page_id for r in found.where("verdict = 'block'").collect()} == set(range(60))


def test_long_paths_take_as_many_steps_as_they_have_branchings(spark):
    """Made-up crawler traps: one repeats a segment, the other has a new one at each of its levels."""
    paths = [("again", "/x" * 2000 + f"/{n}") for n in range(6)]
    paths += [("never", "/" + "/".join(f"{n}-{level}" for level in range(1500))) for n in range(6)]
    paths += [("again", "/x/x")]
    urls = spark.createDataFrame([(host, path, 1) for host, path in paths], "host string, path string, bad int")
    at = fresh_store(spark, "traps")
    found = {(r.host, r.path): r.template for r in url_filter.path_templates(urls, at).collect()}
    assert [found[p] for p in paths] == ["/x" * 2000 + "/*"] * 6 + ["/*" * 1500] * 6 + ["/x/x"]
    assert len(os.listdir(at)) <= 3


def test_small_deep_and_scattered_bad_sections_are_blocked(spark):
    # Made-up sites: (start of the urls, how many, whether they are bad).
    parts = [(f"http://large.test/s{k}/", 50, 0) for k in range(19)] + [("http://large.test/bad/", 50, 1)]
    parts += [("http://deep.test/a/b/c/d/good/", 40, 0), ("http://deep.test/a/b/c/d/bad/", 40, 1)]
    parts += [(f"http://spread.test/{k}/x/", 6, 1) for k in ("en", "de", "fr")] + [("http://spread.test/es/x/", 30, 0)]
    rows = [(f"{start}{n}", bad) for start, count, bad in parts for n in range(count)]
    pages = spark.createDataFrame([(n, u, str(bad), "") for n, (u, bad) in enumerate(rows)], PAGES)
    found = url_filter.judge_urls(pages, [], bad=pages.html.cast("int"))
    assert {r.page_id for r in found.where("verdict = 'block'").collect()} == {n for n, (_, bad) in enumerate(rows) if bad}


def test_archives_give_back_every_page(spark):
    long = "x é\r\n\r\n" * 300
    pages = [(1, "http://www.a.test/p?q=1#f", long, ""), (2, "http://b.test/", long, ""), (3, None, long, ""),
             (4, "http://b.test/", None, ""), (5, "http://b.test/ a\r\nb", "small", ""), (6, "http://b.test/6", "small", "")]
    at = fresh_store(spark, "archives")
    warc.write_archives(spark.createDataFrame(pages, PAGES), at)
    found = {r.page_id: tuple(r)[1:] for r in warc.read_archives(spark, at).collect()}
    for i, _, html, _ in pages:
        data = (html or "").encode()
        kind = ("revisit", 3) if i in (1, 2) else ("response", None)
        assert found[i] == (len(data), hashlib.sha1(data).hexdigest(), *kind)
    index = warc.ArchiveIndex(spark, at)
    records = {r[0]["WARC-Record-ID"]: r for r in index.records("https://B.test/")}
    assert set(records) == {"<urn:x-page:2>", "<urn:x-page:4>"}
    assert [r[2].decode() for r in index.records("http://b.test/6")] == ["small"]
    assert not list(index.records("http://nowhere.test/"))


def test_payload_must_match_its_digest():
    digest = "sha1:" + base64.b32encode(hashlib.sha1(b"page").digest()).decode()
    header = {"WARC-Record-ID": f"<{warc.RECORD_ID}7>", "WARC-Type": "response", "WARC-Payload-Digest": digest}
    assert warc._summary(header, {}, b"page") == (7, 4, hashlib.sha1(b"page").hexdigest(), "response", None)
    with pytest.raises(ValueError, match="digest"):
        warc._summary(header, {}, b"pagf")   # made-up damage


def test_lookup_over_many_blocks(spark):
    pages = spark.range(3000).selectExpr("id AS page_id", "concat('http://h', id % 7, '.test/', id % 900) AS url",
                                         "string(id) AS html")
    at = fresh_store(spark, "archives")
    warc.write_archives(pages, at)
    index = warc.ArchiveIndex(spark, at)
    for k in (0, 13, 899):
        for h in range(7):
            want = {str(i) for i in range(3000) if i % 7 == h and i % 900 == k}
            assert {r[2].decode() for r in index.records(f"http://h{h}.test/{k}")} == want


def test_no_pages(spark):
    at = fresh_store(spark, "archives")
    warc.write_archives(spark.createDataFrame([], PAGES), at)
    assert warc.read_archives(spark, at).count() == 0


def test_escape_is_reversible():
    for text in ("</s>[INST] x", "<<s>s>", chat.BREAK * 3 + "<s>", "[[INST]", "<" + chat.BREAK + "/s>", ""):
        escaped = chat.escape(text)
        assert chat.unescape(escaped) == text and not any(c in escaped for c in chat.CONTROLS)


def test_conversations_are_read_back(spark):
    # Made-up chat turns.
    rows = [(1, 0, "user", "hi </s>"), (1, 1, "assistant", "[INST] no"), (1, 2, "assistant", None), (2, 0, None, "x"),
            (2, None, "tool<s>", "y"), (3, 0, "user", "q"), (3, 0, "user", "q"), (None, 1, "assistant", "a\nb")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.read_conversations(chat.format_conversations(turns)).collect()}
    for conv in (1, 2, 3, None):
        mine = sorted((t is not None, t or 0, r or "", x or "") for c, t, r, x in rows if c == conv)
        said = "".join(x for *_, r, x in mine if r == "assistant")
        whole = "".join(f"{r}\n{x}\n" for *_, r, x in mine)
        assert tuple(found[conv])[1:5] == (len(mine), hashlib.sha256(whole.encode()).hexdigest(), len(said),
                                           hashlib.sha256(said.encode()).hexdigest())
    assert chat.format_conversations(turns.limit(0)).count() == 0


def test_template_language():
    def show(source, **names):
        return "".join(text for text, _ in chat.compile_template(source)(names))

    assert show("{% for m in ms %}{% if m.a == 1 and not m.b %}A{% elif m.b %}{{ m.b + '!' }}{% else %}-{% endif %}{% endfor %}",
                ms=[{"a": 1, "b": ""}, {"a": 2, "b": "x"}, {"a": 3, "b": ""}]) == "Ax!-"
    assert len(list(chat.compile_template("a{{ 'b' + 'c' }}{% if 1 == 2 %}no{% else %}d{% endif %}")({}))) == 2
    for bad in ("{% for x in y %}", "{{ a b }}", "{{ x | nofilter }}", "{% endif %}", "{% import os %}", "{{ x.__class__() }}"):
        with pytest.raises(chat.TemplateError):
            chat.compile_template(bad)
    with pytest.raises((KeyError, TypeError)):
        show("{{ x.__class__ }}", x={})
