"""Headed sections of HTML descriptions, on texts made up for the test."""

import os

import pytest

from hirelens.operators.sections import description_sections, split_sections
from hirelens.plans import inputs, publish, reports


@pytest.mark.parametrize("text, want", [
    ("", []),
    ("  <p> </p>&nbsp;", []),
    ("Plain &amp;lt; text", [(0, None, "Plain &lt; text")]),
    ("Intro<h2>What <b>you</b> do</h2><p>Build</p>\n<H3 class='x'>Needs</h3 >", [(0, None, "Intro"), (1, "What you do", "Build"), (2, "Needs", "")]),
    ("<h1>a</h2>b</h1>c", [(1, "a b", "c")]),
    ("<h1>a<h2>b</h2></h1>c", [(1, "a b", "c")]),
    ("<h1>never closed <h2>x</h2>y", [(0, None, "never closed"), (1, "x", "y")]),
    ("<header>x</header><h7>y</h7></h1>", [(0, None, "x y")]),
    ("a<script>if (a<b) '<h1>x</h1>'</SCRIPT>b<style>p{}", [(0, None, "ab")]),
    ("<scripts>a</scripts>", [(0, None, "a")]),
    ("<a title='<script>'>b<h1>c</h1>", [(0, None, "'>b"), (1, "c", "")]),
    ("1 < 2 > 1 <3 <! x> <b", [(0, None, "1 < 2 > 1 <3 <b")]),
    ("&eacute;&#233;&#xE9;&#x80;&#0;&#99999999999; &nosuch; &amp &notit;", [(0, None, "ééé€�� &nosuch; &amp &notit;")]),
    ("a　 b ", [(0, None, "a b")]),
])
def test_sections(text, want):
    assert split_sections(text) == want


def test_very_long_text():
    assert len(split_sections("<h1>" * 50_000 + "<h2>x</h2> y" * 50_000)) == 50_000


def test_sections_of_tables(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    rows = [("a", None), ("b", "x<h1>y</h1>"), ("b2", "")]
    got = description_sections(spark.createDataFrame(rows, "id string, description_html string")).collect()
    assert [tuple(r) for r in got] == [("b", 0, None, "x"), ("b", 1, "y", "")]
    records = {(r.batch_name, r.page, r.pos): r.job_information.description if r.job_information else None
               for r in inputs.kept(spark, tables).select("batch_name", "page", "pos", "job_information").collect()}
    want = [(r.id, *part) for r in publish.dedup_postings(spark, tables).collect()
            for part in split_sections(records[r.batch_name, r.page, r.pos] or "")]
    got = [tuple(r) for r in reports.description_sections(spark, tables).collect()]
    assert want and sorted(got, key=str) == sorted(want, key=str)
