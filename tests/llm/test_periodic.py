"""Periodic runs against a search of all periods at all places. All texts are made up for the tests."""

import random
import re

import numpy as np
import pyarrow as pa

from rangewise.llm import periodic, words

WORD = re.compile(words.WORD)


def plain_runs(text):
    """Runs with their smallest period, and the text without the repeats."""
    found, parts = {}, WORD.findall(text or "")
    for period in range(1, len(parts) // 4 + 1):
        at = 0
        while at + period < len(parts):
            end = at
            while end + period < len(parts) and parts[end] == parts[end + period]:
                end += 1
            if end > at and end + period - at >= max(6, 4 * period):
                found.setdefault((at, end + period), period)
            at = end + 1
    runs = sorted(((a, b - a, p) for (a, b), p in found.items()), key=lambda r: (r[0], r[2]))
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return runs, " ".join(w for i, w in enumerate(parts) if i not in dropped)


def made_texts(draw):
    for _ in range(draw.randint(1, 12)):
        parts = [draw.choice("abcdefghijklmnopqrst"[: draw.choice([1, 2, 3, 20])]) for _ in range(draw.randint(0, 60))]
        for _ in range(draw.randint(0, 3)):
            unit = [draw.choice("abcé") for _ in range(draw.randint(1, 6))]
            parts += (unit * draw.randint(1, 9))[: draw.randint(1, 40)]
        yield draw.choice(["", "\n"]) + draw.choice([" ", "\t\n"]).join(parts)


def test_runs_equal_a_plain_search():
    draw = random.Random(3)
    for _ in range(100):
        texts = [None, "", " \n", *made_texts(draw)]
        for text, runs, collapsed in zip(texts, *(x.to_pylist() for x in periodic.runs_of_texts(pa.array(texts, pa.string())))):
            assert ([(r["start"], r["length"], r["period"]) for r in runs], collapsed) == plain_runs(text)


def test_longest_common_extensions():
    draw = random.Random(4)
    text = np.array([draw.choice([0, 0, 1]) for _ in range(3000)] + [2])
    grammar = periodic.Grammar(text)
    a = np.array([draw.randrange(2999) for _ in range(2000)])
    b = np.array([draw.randint(i + 1, 3000) for i in a])
    for i, j, length in zip(a, b, grammar.extension(a, b)):
        assert (text[i : i + length] == text[j : j + length]).all() and text[i + length] != text[j + length]


def test_whole_table(spark):
    texts = [None, "", "same " * 50_000, "a b " * 10, "a b " * 10, " ".join(map(str, range(3000)))]
    docs = spark.createDataFrame([(None if i == 1 else i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, key string")
    found = {r["doc_id"]: r for r in periodic.find_periodic_runs(docs.repartition(2)).collect()}
    assert len(found) == len(texts)
    assert found[2]["runs"] == [(0, 50_000, 1)] and found[2]["collapsed"] == "same"
    assert found[3]["runs"] == found[4]["runs"] == [(0, 20, 2)] and found[3]["collapsed"] == "a b"
    assert found[5]["runs"] == [] and found[5]["collapsed"] == texts[5] and found[None]["collapsed"] == found[0]["collapsed"] == ""
    assert periodic.find_periodic_runs(docs.limit(0)).count() == 0
