"""Operators made of SQL expressions only: spot signatures, URL lists, WARC records."""

import datetime as dt
import hashlib
import html

from pyspark.sql import functions as F

from hirelens.llm.spots import copies, fingerprint, likeness, signatures
from hirelens.llm.url_lists import listed
from hirelens.llm.warc import derived_records, resolved


def test_spot_signatures(spark):
    rows = [(1, "The cat sat on the red mat, and slept."), (2, "THE cat!! sat on the\nred mat and slept"), (3, "Menu Home Login"),
            (4, None), (5, ""), (6, "a b " * 30_000), (7, "The dog sat on the red mat, and slept.")]
    df = spark.createDataFrame(rows, "doc_id long, text string").select("*", signatures(F.col("text")).alias("s"))
    got = {r.doc_id: (len(r.s), r.f) for r in df.select("*", fingerprint(F.col("s")).alias("f")).collect()}
    # Chains: "cat sat red", "red mat slept" (twice, from "on the"), "slept".
    assert got[1][0] == 3 and got[1] == got[2] and got[4] == got[5] and got[3][0] == 1
    one, other = df.where("doc_id = 1").select(F.col("s").alias("a")), df.where("doc_id = 7").select(F.col("s").alias("b"))
    assert one.join(other, F.lit(True)).select(likeness(F.col("a"), F.col("b"))).first()[0] == 0.5
    assert [(r.doc_id, r.copy_of, r.likeness) for r in copies(df.drop("s").where("doc_id < 4")).collect()] == [(2, 1, 1.0)]


def test_url_lists_follow_time(spark):
    def day(n):
        return dt.datetime(2025, 1, n)

    entries = [("bad", "Example.org", True, day(2)), ("bad", "example.org", False, day(5)), ("bad", "example.org", True, day(8)),
               ("ads", "www.example.org", True, day(3)), ("bad", "org", None, day(1)), (None, "org", True, day(1))]
    entries = spark.createDataFrame(entries, "list string, domain string, listed boolean, since timestamp")
    url = "https://user@WWW.example.org:80/x?y"
    rows = [(1, url, day(1)), (2, url, day(2)), (3, url, day(4)), (4, url, day(5)), (5, url, day(9)), (6, None, day(4)), (7, url, None),
            (8, "http://notexample.org/", day(4)), (3, url, day(4)), (None, "http://example.org", day(2)), (9, "no url", day(4))]
    out = listed(spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp"), entries)
    assert {r.page_id: r.lists for r in out.collect()} == {
        1: [], 2: ["bad"], 3: ["ads", "bad"], 4: ["ads"], 5: ["ads", "bad"], 6: [], 7: [], 8: [], None: ["bad"], 9: []}
    assert out.count() == 10


def test_derived_warc_records(spark):
    html = ('<html lang="fr"><head><title> A\n b</title></head><body><script>x("</p>")</script><p>Un &amp; deux</p>'
            '<a href="/x">trois</a><!-- no --></body></html>')
    rows = [("<urn:1>", "http://e.org/", "2025-01-01T00:00:00Z", "HTTP/1.1 200 OK\r\nServer: s\r\n", html), ("<urn:2>", None, None, None, None)]
    out = derived_records(spark.createDataFrame(rows, "record_id string, target_uri string, date string, http_headers string, payload string"))
    made = {(r.refers_to, r.record_type): r for r in out.collect()}
    assert len(made) == 4
    text, facts = made["<urn:1>", "conversion"], made["<urn:1>", "metadata"]
    assert text.content == "Un & deux\ntrois"
    assert facts.content == "title: A b\r\nlanguage: fr\r\noutlink: /x\r\n"
    assert text.source_digest == facts.source_digest == "sha256:" + hashlib.sha256(html.encode()).hexdigest()
    assert text.content_digest == "sha256:" + hashlib.sha256(text.content.encode()).hexdigest()
    head, body = text.record.split("\r\n\r\n", 1)
    assert "WARC-Refers-To: <urn:1>" in head and "WARC-Source-Header: Server: s" in head and f"Content-Length: {len(text.content)}" in head
    assert body == text.content + "\r\n\r\n"
    assert made["<urn:2>", "conversion"].content == "" and made["<urn:2>", "conversion"].record


def test_character_references(spark):
    texts = ["&copy; 2020 &middot; caf&eacute; &mdash; &#8364;&#x20AC;&#X1f600;", "&amp;lt; &amp;amp; &#38;copy;", "&copy 2020 &notit; &notin; AT&T a & b &unknown; &",
             "&#128; &#0; &#xD800; &#99999999999999999999999; &#x110000; &#00065;&#65B &#; &#x;", "&NotEqualTilde;&fjlig;", "", "none"]
    texts += [f"&{name}" for name in html.entities.html5 if html.entities.html5[name] not in "\t\n\xa0"]
    out = spark.createDataFrame([(t,) for t in texts], "t string").select("t", resolved(F.col("t")).alias("r")).collect()
    assert {r.t: r.r for r in out} == {t: html.unescape(t) for t in texts}
    spaces = spark.createDataFrame([("a&nbsp;b&#160;c&#xA;d&Tab;e&#65279;",)], "t string").select(resolved(F.col("t"))).first()[0]
    assert spaces == "a b c d e\ufeff"


def test_metadata_resolves_references_and_keeps_the_named_digest(spark):
    html = '<html lang="en"><head><title>Q &amp; A&eacute;</title></head><a href="/s?a=1&amp;b=2">x</a><a href="/s?a=1&copy=2&lt">y</a></html>'
    rows = [("<r1>", "http://example.org/", "2025-01-01", None, html, "sha1:ABC"), ("<r2>", None, None, None, None, None)]
    df = spark.createDataFrame(rows, "record_id string, target_uri string, date string, http_headers string, payload string, payload_digest string")
    out = {r.refers_to: r for r in derived_records(df).where("record_type = 'metadata'").collect()}
    assert out["<r1>"].content == "title: Q & Aé\r\nlanguage: en\r\noutlink: /s?a=1&b=2\r\noutlink: /s?a=1&copy=2<\r\n"
    assert out["<r1>"].source_digest == "sha1:ABC" and "WARC-Source-Digest: sha1:ABC" in out["<r1>"].record
    assert out["<r2>"].source_digest.startswith("sha256:")
    assert derived_records(df.limit(0)).collect() == []
