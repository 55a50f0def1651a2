"""Quality rules: simple text statistics and lines that a host repeats across documents.

Everything here is built from Spark's own expressions and runs inside the JVM.

A line that stands in many different documents of one host is boilerplate: a
licence, a notice, a menu.  Such lines are removed, and a document of which too
little remains is rejected.  Copies of a document must not make its own lines look
like boilerplate.  The documents that hold a line are therefore told apart by what
they hold besides it: the smallest hash of the five-word windows in their other lines, which
near copies mostly share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from smogscope.sources.storage import saved

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"
WINDOW = 5


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once for each row."""
    return F.element_at(F.transform(F.array(value), body), 1)


def words(text: Column) -> Column:
    """The runs of characters other than ASCII white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def _windows(w: Column) -> Column:
    """A hash of every run of five words."""
    last = F.size(w) - WINDOW
    return F.when(last >= 0, F.transform(
        F.sequence(F.lit(1), last + 1),
        lambda i: F.xxhash64(*[F.element_at(w, (i + k).cast("int")) for k in range(WINDOW)]),
    )).otherwise(F.array().cast("array<bigint>"))


def _repeat_words(windows: Column) -> Column:
    """How many words lie in a window that occurs at least twice."""
    def covered(at: Column) -> Column:
        # Windows in order of their first word: each adds its words before the next one begins, the last all.
        own = F.zip_with(at, F.slice(at, 2, F.size(at)), lambda a, b: F.coalesce(F.least(b - a, F.lit(WINDOW)), F.lit(WINDOW)))
        return F.aggregate(own, F.lit(0), lambda total, words: total + words)

    def positions(pairs: Column) -> Column:
        same = lambda i, j: F.coalesce(F.get(pairs, i)["h"] == F.get(pairs, j)["h"], F.lit(False))
        repeated = F.filter(F.transform(pairs, lambda p, i: F.when(
            same(i, i + 1) | ((i > 0) & same(i, i - 1)), p["i"])), lambda p: p.isNotNull())
        return F.array_sort(repeated)

    in_order = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)).otherwise(
        _let(_let(in_order, positions), covered))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with a column ``stats``, a struct of figures about column ``text``.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``, characters of
    ``#*$%&|<>``; ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words in five-word windows found twice or more.  All are 0 for a null text.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    figures = lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.regexp_replace(text, SPACE, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, SYMBOLS, "")).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
        _let(_windows(w), _repeat_words).cast("long").alias("n_repeat_words"),
    )
    return docs.withColumn("stats", _let(words(F.col("text")), figures))


def _line_key(line: Column) -> Column:
    """A hash of a line's normal form: lower case, one space between words, 0 for every number."""
    return F.xxhash64(F.trim(F.regexp_replace(F.regexp_replace(F.lower(line), "[0-9]+", "0"), SPACE, " ")))


def measure(docs: DataFrame, host: str) -> DataFrame:
    """What the rules need to know of each row of ``docs`` (with its number, ``row``), without its text.

    ``row``; ``doc_id``; ``host``, empty for null; ``stats`` (see :func:`text_statistics`); ``copy``, a hash of the text;
    ``lines``, for each line with a word its hash, ``size`` (in characters of words), ``n`` (words) and ``low``, the
    smallest hash of its five-word windows.  Written once, since it is read for the counts and the verdicts.

    "Smallest" follows one of 32 orders, chosen by the text, so that no single window decides for all documents.
    """
    copy = F.xxhash64(F.coalesce("text", F.lit("")))
    order = lambda h: h.bitwiseXOR(F.shiftleft(F.col("copy"), 59))
    figures = lambda line: _let(words(line), lambda w: F.struct(
        _line_key(line).alias("line"), F.length(F.array_join(w, "")).alias("size"), F.size(w).alias("n"),
        F.coalesce(F.array_min(F.transform(_windows(w), order)), order(F.xxhash64(w))).alias("low")))
    lines = F.transform(F.split(F.coalesce("text", F.lit("")), "\n"), figures)
    return saved(text_statistics(docs.withColumn("copy", copy)).select(
        "row", "doc_id", F.coalesce(host, F.lit("")).alias("host"), "stats", "copy", F.filter(lines, lambda x: x["size"] > 0).alias("lines")),
        "line-quality")


def boilerplate(measured: DataFrame, max_share: float = 0.05, min_documents: int = 10, long_line: int = 8, min_distinct: float = 0.06) -> DataFrame:
    """The lines that hosts repeat: ``host``, ``line``.

    A line is boilerplate if more than ``min_documents`` different documents of the host hold it.  One of fewer than ``long_line``
    words may repeat by chance and must also stand in more than ``max_share`` of the host's documents.

    Copies count as one document, and so do documents whose other lines have the same smallest window.
    Near copies differ here and there, so of a large group of them some are counted; the different documents must
    therefore be at least ``min_distinct`` of the texts that hold the line.
    """
    texts = measured.groupBy("host", "copy").agg(F.any_value("lines").alias("lines"))
    first = F.array_min(F.transform("lines", lambda x: F.struct(x["low"], x["line"])))
    second = F.array_min(F.transform(F.filter("lines", lambda x: x["line"] != F.col("first.line")), lambda x: x["low"]))
    rest = lambda x: F.when(x["line"] == F.col("first.line"), F.col("second")).otherwise(F.col("first.low"))
    line = lambda x: F.struct(x["line"].alias("line"), x["n"].alias("n"), rest(x).alias("rest"))
    # Each of the 32 orders has a smallest window that near copies share: one document, not 32.
    shared = F.expr("bit_count(bit_or(shiftleft(1L, cast(order as int))))") - 1
    different = F.when(F.count("*") == F.sum("texts"), F.count("*")).otherwise(F.count("*") - shared)
    held = (
        texts.select("host", "copy", "lines", first.alias("first")).withColumn("second", second)
        .select("host", F.col("copy").bitwiseAND(F.lit(31)).alias("order"), F.explode(F.array_distinct(F.transform("lines", line))).alias("x"))
        .groupBy("host", "x.line", "order", "x.rest").agg(F.count("*").alias("texts"), F.max("x.n").alias("n"))
        .groupBy("host", "line").agg(different.alias("different"), F.sum("texts").alias("texts"), F.max("n").alias("n"))
        .where((F.col("different") > F.lit(min_documents)) & (F.col("different") >= F.col("texts") * F.lit(min_distinct)))
    )
    documents = texts.groupBy("host").agg(F.count("*").alias("documents"))
    return (
        held.join(documents, "host").where((F.col("n") >= long_line) | (F.col("different") > F.col("documents") * F.lit(max_share)))
        .select("host", "line")
    )


def judge(docs: DataFrame, host: str = "source", min_left: float = 0.3, min_words: int = 10, max_repeated: int = 20, **limits) -> DataFrame:
    """A verdict on every row of ``docs`` (columns ``doc_id``, ``text`` and ``host``).

    Returns ``doc_id``, the fields of :func:`text_statistics`, ``removed_chars`` and
    ``removed_lines`` (size and hashes of its boilerplate lines), ``base_failed`` and
    ``kept``.  The base rule asks for ``min_words`` words and at most ``max_repeated`` per
    cent of them in repeated windows.  A document that passes is kept unless its
    boilerplate lines leave less than ``min_left`` of its text.  A null text has no
    words and fails.  Repeated rows get a verdict each.  ``limits`` go to :func:`boilerplate`.
    """
    numbered = docs.select("doc_id", "text", F.col(host).alias("host"), F.monotonically_increasing_id().alias("row"))
    return _verdicts(numbered, min_left, min_words, max_repeated, limits).drop("row")


def _verdicts(numbered: DataFrame, min_left: float, min_words: int, max_repeated: int, limits: dict) -> DataFrame:
    """:func:`judge` with the number of each ``row``."""
    measured = measure(numbered, "host")
    removed = (
        measured.select("row", "host", F.explode("lines").alias("x")).select("row", "host", "x.line", "x.size")
        .join(boilerplate(measured, **limits), ["host", "line"])
        .groupBy("row").agg(F.sum("size").alias("removed_chars"), F.collect_set("line").alias("removed_lines"))
    )
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    left = F.col("word_chars") - F.col("removed_chars")
    return (
        measured.join(removed, "row", "left")
        .select("row", "doc_id", "stats.*", F.coalesce("removed_chars", F.lit(0)).alias("removed_chars"),
                F.coalesce("removed_lines", F.array().cast("array<bigint>")).alias("removed_lines"))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~failed & (left >= F.col("word_chars") * F.lit(min_left)))
    )


def clean(docs: DataFrame, host: str = "source", min_left: float = 0.3, min_words: int = 10, max_repeated: int = 20, **limits) -> DataFrame:
    """``docs`` without the rejected rows and without boilerplate lines in the others.

    Takes the limits of :func:`judge` and returns the columns of ``docs``; ``n_chars``, if
    there, follows the text.  Every row is judged by itself, also if it shares its id with others or has none.
    The rows are stored once with their numbers, by which the verdicts find them.
    """
    rows = saved(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("row")), "numbered-documents")
    numbered = rows.select("row", "doc.doc_id", "doc.text", F.col(f"doc.{host}").alias("host"))
    changes = saved(
        _verdicts(numbered, min_left, min_words, max_repeated, limits).where(~F.col("kept") | (F.size("removed_lines") > 0))
        .select("row", "kept", F.when(F.col("kept"), F.col("removed_lines")).alias("lines")), "line-verdicts")
    left = F.array_join(F.filter(F.split(F.col("doc.text"), "\n"), lambda line: ~F.array_contains("lines", _line_key(line))), "\n")
    text = F.when(F.size("lines") > 0, left).otherwise(F.col("doc.text"))
    columns = {"text": text, "n_chars": F.length(text).cast("long")}
    return (
        rows.hint("merge").join(changes, "row", "left").where(F.coalesce("kept", F.lit(True)))
        .select(*[columns.get(c, F.col("doc")[c]).alias(c) for c in docs.columns])
    )
