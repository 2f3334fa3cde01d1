"""Periodic runs of words against a search over all periods, on small invented texts."""

import random
import re

import numpy as np
import pytest

from dimflow.llm.word_loops import find_runs, lyndon_lengths, runs_of

SCHEMA = "doc_id bigint, text string, runs string, start bigint"


def by_all_periods(words, least_words=24, least_periods=3):
    found = set()
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            whole = words[start : end + period]
            shorter = any(whole[d:] == whole[:-d] for d in range(1, period))
            if len(whole) >= max(least_words, least_periods * period) and not shorter:
                found.add((start, len(whole), period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def loops(seed, size):
    pick = random.Random(seed)
    words = []
    while len(words) < size:
        part = pick.choices(["a", "b", "dog"][: pick.randint(1, 3)], k=pick.randint(1, 9))
        words += (part * 12)[: pick.randint(1, 60)]
    return words


def test_lyndon_lengths_equal_their_definition():
    pick = random.Random(2)
    for _ in range(400):
        word = pick.choices(range(3), k=pick.randint(0, 12))
        longest = [max(k for k in range(1, len(word) - i + 1) if all(word[i : i + k] < word[j : i + k] for j in range(i + 1, i + k))) for i in range(len(word))]
        assert lyndon_lengths(word) == longest


@pytest.mark.parametrize("least_words, least_periods", [(24, 3), (3, 3), (9, 4)])
def test_runs_equal_those_of_all_periods(least_words, least_periods):
    for seed in range(300):
        words = loops(seed, seed % 90)
        assert runs_of(words, least_words, least_periods) == by_all_periods(words, least_words, least_periods)


def test_runs_in_whole_texts(spark):
    pick = random.Random(5)
    prose = ["".join(pick.choices("abcdefgh", k=4)) for _ in range(3000)]
    texts = [None, "", " \n\t", "one two", " ".join(prose)]
    texts += [" \n".join(prose[:k] + loops(k, 150) + prose[k : 2 * k]) + "\t" for k in range(60)]
    texts += [" ".join(prose * 4), " ".join(["é", "日本"] * 40_000), " x " * 30]  # a no-break space is part of a word
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)] + [(7, texts[7], "x", 1)], SCHEMA)
    rows = find_runs(docs).collect()
    assert len(rows) == len(texts) + 1 and find_runs(docs).columns == ["doc_id", "start", "n_words", "runs", "collapsed"]
    for row in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", texts[row.doc_id] or "")
        runs = [tuple(r) for r in row.runs]
        assert row.n_words == len(words)
        if len(words) < 2000:
            assert runs == by_all_periods(words)
        stay = np.ones(len(words), bool)
        for start, length, period in runs:
            stay[start + period : start + length] = False
        assert row.collapsed == " ".join(w for w, s in zip(words, stay) if s)
    by_id = {row.doc_id: [tuple(r) for r in row.runs] for row in rows}
    assert by_id[len(texts) - 3] == [(0, 12_000, 3000)] and by_id[len(texts) - 2] == [(0, 80_000, 2)]


def test_no_rows_give_no_result(spark):
    assert find_runs(spark.createDataFrame([], SCHEMA)).collect() == []


def test_two_periods_are_refused():
    with pytest.raises(ValueError, match="three periods"):
        runs_of(["a"] * 9, 4, 2)
