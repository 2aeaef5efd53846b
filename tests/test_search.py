import datetime as dt

from hirelens.operators.countries import NAMES
from hirelens.operators.search import saved_search_results


def test_searches_for_any_country(spark):
    asked = {"Brazil": "BR", "Japan": "JP", "Turkey": "TR", "Türkiye": "TR", "South Korea": "KR", "Vietnam": "VN", "Netherlands": "NL"}
    runs = [("20260105_060006", f"in {n}", [n, "Atlantis"], 10, ["Remote"], ["Full Time"]) for n in asked]
    runs = spark.createDataFrame(runs, "fetched_at string, query string, locations array<string>, past_days int, "
                                       "workplace_types array<string>, commitment_types array<string>")
    jobs = [(code, " ".join(f"in {n}" for n in asked), dt.date(2026, 1, 4), "Remote", ["Full Time"], [code]) for code in NAMES]
    jobs = spark.createDataFrame(jobs, "id string, title string, posted_date date, workplace_type string, commitment array<string>, "
                                       "workplace_countries array<string>")
    assert len(NAMES) == 249
    assert sorted((r.query, r.id) for r in saved_search_results(runs, jobs).collect()) == sorted((f"in {n}", c) for n, c in asked.items())
