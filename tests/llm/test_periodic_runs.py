"""Runs of repeated words against a search of every period at every word."""

import random

from barlake.llm.periodic_runs import find_runs
from barlake.llm.queries import described_repetitions


def every_run(words, copies=4, shortest=6):
    found = {}
    for period in range(1, len(words) // copies + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - at + period
            if end > at and length >= max(shortest, copies * period):
                found.setdefault((at, length), period)
            at = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


def random_words(rng):
    words = []
    for _ in range(rng.randint(0, 12)):
        phrase = [rng.choice("abcd") for _ in range(rng.randint(1, 6))]
        words += phrase * rng.randint(1, 8) + ["x"] * rng.randint(0, 1)
    return words


def test_equals_a_search_of_every_period(spark):
    rng = random.Random(7)
    texts = [random_words(rng) for _ in range(400)]
    texts += [["a"] * 30_000, ["a", "b", "a"] * 9_000 + ["c"], [f"w{i % 2500}" for i in range(11_000)]]  # very long runs
    rows = [(i, rng.choice([" ", "\n", "\t \r"]).join(words), i) for i, words in enumerate(texts)]
    found = find_runs(spark.createDataFrame(rows, "doc_id long, text string, runs long").repartition(4))
    for row in found.collect():
        words = texts[row.doc_id]
        runs = [tuple(run) for run in row.runs]
        if len(words) < 10_000:
            assert runs == every_run(words)
        assert row.n_words == len(words) and row.collapsed == collapsed(words, runs)
    long = {row.doc_id: [tuple(run) for run in row.runs] for row in found.where("doc_id >= 400").collect()}
    assert long == {400: [(0, 30_000, 1)], 401: [(0, 27_000, 3)], 402: [(0, 11_000, 2500)]}


def test_odd_rows(spark):
    rows = [(1, None), (1, None), (None, "b b b b b b"), (2, ""), (3, " \n "), (4, "é\u00a0é " * 6), (5, "a a a a a")]
    found = find_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.n_words, len(r.runs), r.collapsed) for r in found) == [
        (0, 6, 1, "b"), (1, 0, 0, ""), (1, 0, 0, ""), (2, 0, 0, ""), (3, 0, 0, ""), (4, 6, 1, "é\u00a0é"), (5, 5, 0, "a a a a a"),
    ]
    assert find_runs(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_the_steadiest_run_is_named(spark):
    text = "x " * 6 + "a b " * 7 + "c d " * 7 + "end"
    row = described_repetitions(spark.createDataFrame([(1, text), (2, "no run")], "doc_id long, text string")).orderBy("doc_id").collect()
    assert tuple(row[0])[:6] == (1, 3, 6, 14, 2, 7000)
    assert tuple(row[1])[1:6] == (0, None, None, None, None)
