import random
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hirelens.llm.lines import remove_repeated_lines, within


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


@settings(max_examples=500, deadline=None)
@given(a=st.binary(max_size=8).map(lambda x: bytes(c % 3 for c in x)), b=st.binary(max_size=8).map(lambda x: bytes(c % 3 for c in x)),
       most=st.integers(0, 4))
def test_edit_distance(a, b, most):
    assert within(a, b, most) == (edits(a, b) <= most)


def brute_force(rows, most, copies, per_edit):
    places = defaultdict(list)
    for d, t in sorted((d, t) for d, t in rows if t is not None):
        for i, line in enumerate(t.split("\n")):
            if line.strip():
                places[line.encode()].append((d, i))
    label = {x: x for x in places}

    def root(x):
        while label[x] != x:
            x = label[x]
        return x

    for a in places:
        for b in places:
            allowed = min(most, min(len(a), len(b)) // per_edit)
            if a < b and abs(len(a) - len(b)) <= allowed and edits(a, b) <= allowed:
                label[root(a)] = root(b)
    groups = defaultdict(list)
    for x, at in places.items():
        groups[root(x)] += at
    gone = {p for at in groups.values() if len(at) > copies for p in sorted(at)[1:]}
    return {d: None if t is None else "\n".join(x for i, x in enumerate(t.split("\n")) if (d, i) not in gone) for d, t in rows}


@pytest.mark.parametrize(("most", "copies", "per_edit"), [(2, 3, 6), (1, 1, 6), (3, 6, 5)])
def test_equals_brute_force(spark, most, copies, per_edit):
    # Invented lines: templates with random single-character edits.
    rng = random.Random(most)
    templates = ["".join(rng.choices("abcdé ", k=rng.randint(1, 40))) for _ in range(25)]

    def line():
        x = list(rng.choice(templates))
        for _ in range(rng.randint(0, 2)):
            at = rng.randrange(len(x) + 1)
            x[at: at + rng.randint(0, 1)] = rng.choice(["", "x", "yz"])
        return "".join(x)

    rows = [(500 - i, "\n".join(line() for _ in range(rng.randint(0, 5)))) for i in range(90)] + [(900, None), (901, "\n\n \n")]
    df = spark.createDataFrame([(*r, 3) for r in rows], "doc_id long, text string, removed_lines int").repartition(4)
    out = remove_repeated_lines(df, most, copies, per_edit)
    assert out.columns == df.columns
    assert {r.doc_id: r.text for r in out.collect()} == brute_force(rows, most, copies, per_edit)


def test_repeated_rows_missing_ids_and_empty_table(spark):
    text = "the very same line, long enough to count here"
    rows = [(1, text), (1, text), (None, text), (3, text), (4, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    out = sorted((str(r.doc_id), r.text) for r in remove_repeated_lines(df, copies=2).collect())
    assert out == [("1", text), ("1", text), ("3", ""), ("4", None), ("None", "")]
    assert remove_repeated_lines(df.limit(0)).collect() == []


def test_long_lines_go_from_the_second_place_on(spark):
    # Invented lines; the third document's differs in one character.
    long, short = "a passage of some length that three documents share", "Read more"
    rows = [(1, long), (2, f"one\n{long}"), (3, f"{long[:-1]}d\ntwo")] + [(i, "Yes") for i in range(4, 10)] + [(i, short) for i in range(10, 17)]
    out = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in out.collect()} == (
        {1: long, 2: "one", 3: "two"} | dict.fromkeys(range(4, 10), "Yes") | {10: short} | dict.fromkeys(range(11, 17), ""))


def test_short_lines_that_differ_in_a_number_are_one_group(spark):
    rows = [(i, f"Page {i} of 12\ntext {i}") for i in range(1, 10)]  # invented footers
    out = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in out.collect()} == {i: t if i == 1 else f"text {i}" for i, t in rows}
