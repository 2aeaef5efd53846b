"""Page rules on hand-built page logs."""

from hirelens.operators import paging

PAGES = "fetched_at string, query string, page int, requested_at timestamp, n_results int, error string, elapsed_ms int"
RUNS = "fetched_at string, query string, max_pages int"


def outcome(spark, pages, runs=None):
    import datetime as dt
    t = dt.datetime(2026, 1, 1)
    rp = spark.createDataFrame([(f, q, p, t + dt.timedelta(seconds=s), n, e, 1)
                                for f, q, p, n, e, s in pages], PAGES)
    sr = spark.createDataFrame(runs or [], RUNS) if runs is not None else None
    rows = paging.page_outcomes(rp, sr).collect()
    return {(r.fetched_at, r.query): (r.failed, r.stop_page, r.last_page, r.first_error) for r in rows}


def test_short_page_stops(spark):
    got = outcome(spark, [("r", "a", 0, 40, None, 0), ("r", "a", 1, 12, None, 1),
                          ("r", "a", 2, 40, None, 2)], [("r", "a", None)])
    assert got[("r", "a")] == (False, 1, 1, None)


def test_empty_page_and_middle_page_of_39(spark):
    got = outcome(spark, [("r", "e", 0, 0, None, 0),
                          ("r", "m", 0, 40, None, 0), ("r", "m", 1, 39, None, 1), ("r", "m", 2, 40, None, 2)],
                  [("r", "e", None), ("r", "m", None)])
    assert got[("r", "e")] == (False, 0, 0, None)
    assert got[("r", "m")] == (False, 1, 1, None)


def test_cap_zero_acts_as_one_and_later_error_ignored(spark):
    got = outcome(spark, [("r", "c", 0, 40, None, 0), ("r", "c", 1, None, "HTTP 429", 1)],
                  [("r", "c", 0)])
    assert got[("r", "c")] == (False, 0, 0, "HTTP 429")


def test_error_before_stop_fails(spark):
    got = outcome(spark, [("r", "x", 0, 40, None, 0), ("r", "x", 1, None, "timeout", 1),
                          ("r", "x", 1, None, "HTTP 503", 0)], [("r", "x", None)])
    failed, stop, _, first = got[("r", "x")]
    assert failed and stop is None and first == "HTTP 503"


def test_missing_page_fails(spark):
    got = outcome(spark, [("r", "g", 0, 40, None, 0), ("r", "g", 2, 10, None, 2)], [("r", "g", None)])
    assert got[("r", "g")][0] is True


def test_no_stop_page_keeps_all_logged(spark):
    got = outcome(spark, [("r", "n", 0, 40, None, 0), ("r", "n", 1, 40, None, 1)], [("r", "n", None)])
    assert got[("r", "n")] == (False, None, 1, None)


def test_repeated_log_rows(spark):
    got = outcome(spark, [("r", "d", 0, 40, None, 0), ("r", "d", 0, 40, None, 3), ("r", "d", 1, 5, None, 4)],
                  [("r", "d", None)])
    assert got[("r", "d")] == (False, 1, 1, None)
