"""Word statistics of free-text station logs.

Lines are split into tokens by one regular expression on the JVM (runs of
characters other than space, tab, LF, CR and form feed).  Counts are
combined map-side, so a very common word costs one partial count per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from smogscope.functions.text import TOKEN_PATTERN, token_array
from smogscope.operators.ranking import ranked_top_k
from smogscope.operators.sketches import heavy_hitters


def tokenize(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """path, line_no, pos (1-based), word: one row per token occurrence."""
    return lines.select(
        "path", "line_no", F.posexplode(token_array(text_col)).alias("pos", "word")
    ).select("path", "line_no", (F.col("pos") + 1).cast("int").alias("pos"), "word")


def words(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """One ``word`` row per token occurrence."""
    return lines.select(F.explode(token_array(text_col)).alias("word"))


def word_count(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """word, count: occurrences of every distinct token (repeated lines count each time)."""
    return words(lines, text_col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_count_by_file(lines: DataFrame, text_col: str = "value") -> DataFrame:
    """path, word, count: token occurrences per file."""
    toks = lines.select("path", F.explode(token_array(text_col)).alias("word"))
    return toks.groupBy("path", "word").agg(F.count(F.lit(1)).alias("count"))


def top_words(lines: DataFrame, k: int = 100, text_col: str = "value") -> DataFrame:
    """rank, word, count: the k most frequent tokens, ties by word in byte order."""
    order = [F.col("count").desc(), F.col("word").asc()]
    return ranked_top_k(word_count(lines, text_col), order, k).select("rank", "word", "count")


def log_keywords(lines: DataFrame, k: int = 10, text_col: str = "value") -> DataFrame:
    """path, rank, word, n, files, score: the k words that characterize each file.

    ``score`` is n * ln(all files / files with the word), so a word that every file holds scores 0 and
    is left out.  Scores are compared at 6 decimals, ties by word in byte order.  Each task keeps
    its own k best words of a file before they are ranked together.
    """
    counts = word_count_by_file(lines, text_col)
    spread = counts.groupBy("word").agg(F.count(F.lit(1)).alias("files"))
    all_files = lines.select("path").distinct().agg(F.count(F.lit(1))).scalar()
    scored = (
        counts.withColumnRenamed("count", "n").join(spread.withColumn("all_files", all_files).where("files < all_files"), "word")
        .withColumn("score", F.col("n") * F.log(F.col("all_files") / F.col("files")))
    )
    best = Window.partitionBy("path").orderBy(F.round("score", 6).desc(), F.col("word").asc())
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "path", "rank", "word", "n", "files", "score")


def approx_distinct_words(lines: DataFrame, rsd: float = 0.01, text_col: str = "value") -> DataFrame:
    """distinct_words: a HyperLogLog++ estimate of the number of distinct tokens.

    The sketch is built map-side and merged, so nothing is shuffled per word;
    the relative standard error is ``rsd``.
    """
    return words(lines, text_col).agg(
        F.approx_count_distinct("word", rsd).alias("distinct_words"))


def approx_top_words(lines: DataFrame, support: float = 0.001, text_col: str = "value") -> DataFrame:
    """word, count: the heavy-hitter tokens with estimated counts.

    Every token whose count is at least support x (all tokens) is reported,
    none below half of that, and each estimate is within half of it.  The
    text is scanned once; the token total comes back with the summaries.
    """
    return heavy_hitters(lines, text_col, support)


# --- oracle statements (DuckDB) ------------------------------------------------

_TOKENS = f"""
  SELECT path, line_no, unnest(regexp_extract_all(value, '{TOKEN_PATTERN}')) AS word FROM note_lines
"""

WORD_COUNT_SQL = f"SELECT word, count(*) AS count FROM ({_TOKENS}) GROUP BY word"

WORD_COUNT_BY_FILE_SQL = f"SELECT path, word, count(*) AS count FROM ({_TOKENS}) GROUP BY path, word"

TOP_WORDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY count DESC, word) AS INTEGER) AS rank, word, count
FROM ({WORD_COUNT_SQL}) ORDER BY count DESC, word LIMIT 100
"""

TOKENIZE_SQL = f"""
SELECT path, line_no, CAST(pos AS INTEGER) AS pos, word FROM (
  SELECT path, line_no, generate_subscripts(t, 1) AS pos, unnest(t) AS word
  FROM (SELECT path, line_no, regexp_extract_all(value, '{TOKEN_PATTERN}') AS t FROM note_lines))
"""

LOG_KEYWORDS_SQL = f"""
WITH c AS ({WORD_COUNT_BY_FILE_SQL}), w AS (SELECT word, count(*) AS files FROM c GROUP BY word),
s AS (SELECT path, word, count AS n, files, count * ln((SELECT count(DISTINCT path) FROM note_lines) / files) AS score
      FROM c JOIN w USING (word) WHERE files < (SELECT count(DISTINCT path) FROM note_lines))
SELECT path, CAST(row_number() OVER (PARTITION BY path ORDER BY round(score, 6) DESC, word) AS INTEGER) AS rank, word, n, files, score
FROM s QUALIFY rank <= 10
"""
