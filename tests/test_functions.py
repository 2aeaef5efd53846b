"""Column helpers on small hand-built rows, odd values included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hirelens.functions import matching, parsing, text
from hirelens.operators import skills


def one_col(spark, values, typ="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {typ}")


def test_salary_parsing(spark):
    values = ["52000", "52000.0", " 52000 ", "52.0e3", "52000.50", "0", "0.0", "52,000", "52k",
              "", "\t61000\n", "+5", "-1E-2", ".5", "1.", "NaN", "Infinity", "45d", None]
    got = [r[0] for r in one_col(spark, values).select(parsing.parse_salary("v")).collect()]
    assert got == [52000.0, 52000.0, 52000.0, 52000.0, 52000.5, 0.0, 0.0, None, None,
                   None, 61000.0, 5.0, -0.01, 0.5, 1.0, None, None, None, None]


def test_salary_strict_fails_on_malformed(spark):
    df = one_col(spark, ["100", "52k"]).select(parsing.parse_salary("v", strict=True))
    with pytest.raises(Exception, match="malformed salary"):
        df.collect()
    ok = one_col(spark, ["100", None]).select(parsing.parse_salary("v", strict=True)).collect()
    assert [r[0] for r in ok] == [100.0, None]


def test_posted_date(spark):
    values = ["2026-03-31T23:30:00.000Z", "2026-03-31T08:52:00+01:00", "2026-03-31T18:03:00-05:00",
              "2026-03-31", "", "junk", "31/03/2026", "2026-02-30", "2026-13-01", "2026-03-31 10:00",
              None]
    got = [r[0] for r in one_col(spark, values).select(parsing.parse_posted_date("v")).collect()]
    d = dt.date(2026, 3, 31)
    assert got == [d, d, d, d, None, None, None, None, None, None, None]


def test_posted_date_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        got = one_col(spark, ["2026-03-31T23:30:00.000Z"]).select(parsing.parse_posted_date("v")).collect()
        assert got[0][0] == dt.date(2026, 3, 31)
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_list_text(spark):
    values = ['["Full Time","Contract"]', "Full Time", "[]", None, '["a", null]']
    got = [r[0] for r in one_col(spark, values).select(parsing.list_text_to_array("v")).collect()]
    assert got == [["Full Time", "Contract"], ["Full Time"], [], None, ["a", None]]


def test_run_stamp(spark):
    row = one_col(spark, ["20260105_060006"]).select(
        parsing.run_date("v").alias("d"), F.unix_seconds(parsing.run_timestamp("v")).alias("s")).first()
    assert row.d == dt.date(2026, 1, 5)
    assert row.s == int(dt.datetime(2026, 1, 5, 6, 0, 6, tzinfo=dt.timezone.utc).timestamp())


def test_description_cleaning(spark):
    values = ["<p>Hello&nbsp;<b>world</b></p>", "a<script>x()</script>b", "  lead\tand\ttabs  ",
              "keep\nnewline", "x  \n  y", "a < b > c", " nbsp ", None]
    got = [r[0] for r in one_col(spark, values).select(text.clean_description("v")).collect()]
    assert got == ["Hello&nbsp; world", "a x() b", "lead\tand\ttabs", "keep\nnewline", "x y",
                   "a c", " nbsp ", None]


def test_normalize_name(spark):
    values = ["  Quillmoor   Staffing Group ", "QUILLMOOR STAFFING GROUP", "Power\tBI", "", None]
    got = [r[0] for r in one_col(spark, values).select(text.normalize_name("v")).collect()]
    assert got == ["quillmoor staffing group", "quillmoor staffing group", "power bi", "", None]


@pytest.mark.parametrize("tools,expected", [
    (["my_sql"], ["sql"]),
    (["R&D"], ["r"]),
    (["PySpark"], ["pyspark"]),
    (["MySQL"], ["mysql"]),
    (["Python3"], []),
    (["Power  BI"], []),
    (["Power", "BI"], []),
    (["Power BI", "Go-to-market"], ["go", "power bi"]),
    (["Réseau"], ["r"]),
    (["scikit-learn", "CI/CD", "A/B Testing"], ["scikit-learn", "a/b testing", "ci/cd"]),
    (["Google Cloud Platform", "GCP"], ["gcp", "google cloud"]),
    (["postgres", "PostgreSQL"], ["postgres", "postgresql"]),
    ([None, " SQL"], ["sql"]),
    ([], []),
    (None, []),
])
def test_tool_matching(spark, tools, expected):
    tax = skills.taxonomy_from_mapping()
    df = spark.createDataFrame([(tools,)], "t array<string>")
    got = df.select(skills.matched_skills(matching.tools_text("t"), tax)).first()[0]
    order = {s: i for i, s in enumerate(tax.skills)}
    assert got == sorted(expected, key=order.__getitem__)


def test_overlapping_terms_match_independently(spark):
    tax = skills.Taxonomy(("spark sql", "sql", "c#", ".net"), ("a", "b", "c", "d"))
    df = spark.createDataFrame([("Spark SQL | C# | .NET",)], "t string")
    got = df.select(skills.matched_skills(F.lower("t"), tax)).first()[0]
    assert got == ["spark sql", "sql", "c#", ".net"]


def test_term_pattern_escapes_regex_characters():
    assert matching.term_pattern("c++") == r"(?<![a-z0-9])c\+\+(?![a-z0-9])"
    assert matching.term_pattern("a/b testing") == r"(?<![a-z0-9])a\/b\ testing(?![a-z0-9])"
