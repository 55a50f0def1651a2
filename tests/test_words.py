"""Token rules, word counts against DuckDB, and the sketches against exact counts."""

import math

import pytest
from pyspark.sql import functions as F

from smogscope import jobs
from smogscope.plans import words as wd
from smogscope.sources.tables import read_note_lines

from .conftest import data_root
from .oracle import assert_same, duck_rows


def lines_df(spark, values, path="notes/a.txt"):
    rows = [(path, i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "path string, line_no bigint, value string")


def test_separators(spark):
    df = lines_df(spark, [" a\vb\tc\xa0d  e\ff\r\ng "])
    got = [r.word for r in wd.tokenize(df).orderBy("pos").collect()]
    assert got == ["a\vb", "c\xa0d", "e", "f", "g"]


def test_case_punctuation_and_code_points_are_kept(spark):
    # Composed (U+00E9) and decomposed (e + U+0301) accents are different words.
    df = lines_df(spark, ["The the the. caf\u00e9 cafe\u0301", "", "   ", "\U0001F600 \U0001F600"])
    got = {r.word: r["count"] for r in wd.word_count(df).collect()}
    assert got == {"The": 1, "the": 1, "the.": 1, "caf\u00e9": 1, "cafe\u0301": 1, "\U0001F600": 2}


def test_reference_text_counts(spark):
    df = lines_df(spark, ["Hello World Bye World", "How is Hadoop Goodbye Hadoop"])
    got = [(r.word, r["count"]) for r in wd.word_count(df).orderBy("word").collect()]
    assert got == [("Bye", 1), ("Goodbye", 1), ("Hadoop", 2), ("Hello", 1), ("How", 1),
                   ("World", 2), ("is", 1)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [
    (jobs.word_count_by_file, wd.WORD_COUNT_BY_FILE_SQL),
    (jobs.top_words, wd.TOP_WORDS_SQL),
    (jobs.tokenize, wd.TOKENIZE_SQL),
], ids=["word_count_by_file", "top_words", "tokenize"])
def test_matches_oracle(spark, job, sql, folder):
    data_dir = f"{data_root()}/{folder}"
    assert_same(job(spark, data_dir), data_dir, sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_word_count_matches_oracle(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    assert_same(wd.word_count(read_note_lines(spark, data_dir)), data_dir, wd.WORD_COUNT_SQL)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_distinct_within_five_percent(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    est = jobs.approx_distinct_words(spark, data_dir).first()["distinct_words"]
    _, rows = duck_rows(data_dir, f"SELECT count(*) FROM ({wd.WORD_COUNT_SQL})")
    exact = rows[0][0]
    assert abs(est - exact) <= 0.05 * exact


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_heavy_hitters_guarantees(spark, folder):
    data_dir = f"{data_root()}/{folder}"
    lines = read_note_lines(spark, data_dir).repartition(7)
    got = {r.word: r["count"] for r in wd.approx_top_words(lines).collect()}
    exact = {r.word: r["count"] for r in wd.word_count(lines).collect()}
    total = sum(exact.values())
    s = 0.001
    for w, c in exact.items():
        if c >= s * total:
            assert w in got
        if c < s * total / 2:
            assert w not in got
    for w, c in got.items():
        assert abs(c - exact[w]) <= s * total / 2


def test_heavy_hitters_among_many_words(spark):
    # More distinct words than the sketches track.
    values = [" ".join(f"w{i}x{j}" for j in range(30)) + " hot hot hot" for i in range(2000)]
    lines = lines_df(spark, values).repartition(4)
    found = {r.word: r["count"] for r in wd.approx_top_words(lines, support=0.01).collect()}
    assert list(found) == ["hot"] and abs(found["hot"] - 6000) <= 0.005 * 66_000


def test_top_words_ties_by_word(spark):
    df = lines_df(spark, ["b a c", "c b a", "d"])
    got = [(r["rank"], r.word, r["count"]) for r in wd.top_words(df, k=3).collect()]
    assert sorted(got) == [(1, "a", 2), (2, "b", 2), (3, "c", 2)]
    assert dict(wd.top_words(df, k=3).select(F.col("rank").cast("string"), "word").collect()) == {"1": "a", "2": "b", "3": "c"}
