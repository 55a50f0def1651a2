"""Language identification by compression.

One byte context tree is trained per language.  A text belongs to the language
whose tree gives it the shortest code, that is, the highest probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smogscope.llm.common import slices, texts
from smogscope.llm.context_trees import ContextTree, context_counts, load_trees

UNDETERMINED = "und"


def learn_languages(labelled: DataFrame, order: int = 3, share: float = 2 ** -16,
                    sample: int = 2000) -> dict[str, ContextTree]:
    """A context tree for each language of ``labelled`` (columns ``text`` and ``lang``).

    About ``sample`` distinct texts of each language are used, whole and drawn by a
    hash of the text, so the cost does not grow with the table; a language with
    fewer gives them all.  Copies of a text count once.  Rows without a text or a
    language teach nothing.
    """
    known = labelled.select("text", F.col("lang").alias("model")).where("text is not null and model is not null")
    sizes = known.groupBy("model").agg(F.count_distinct(F.xxhash64("text")).alias("count"))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / F.lit(1 << 30)
    drawn = (
        known.join(F.broadcast(sizes), "model")  # one row per language
        .where(draw * F.col("count") < F.lit(sample))
        .select("model", "text").distinct()
    )
    return load_trees(context_counts(drawn, order, share))


def language_of(spark: SparkSession, trees: dict[str, ContextTree]) -> Callable[[Column], Column]:
    """A column function: text to ``struct<lang string, score double>``.

    ``score`` is the language's probability given the text, all languages being
    equally likely beforehand.  A text that is null or has no letter gets
    ``und`` with score 0, as does every text if there is no tree.  Of equally good
    languages the first in alphabetical order wins.
    """
    shared = spark.sparkContext.broadcast(trees)

    @F.arrow_udf("struct<lang string, score double>")
    def identify(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        models = shared.value
        names = np.array([UNDETERMINED, *sorted(models)], object)
        for column in columns:
            found, sure = [np.empty(0, np.int64)], [np.empty(0)]
            for part in slices(pa.RecordBatch.from_arrays([column], names=["text"]), "text"):
                letters = pc.fill_null(pc.match_substring_regex(part.column(0), r"\p{L}"), False)
                rows = texts(part.column(0))
                # A first row of "undetermined" wins only where there is no letter or no model.
                scores = np.vstack([np.full(len(rows), -np.inf), *(models[n].score(rows) for n in names[1:])])
                scores[0, ~letters.to_numpy(zero_copy_only=False)] = np.inf
                best = scores.argmax(axis=0)
                with np.errstate(invalid="ignore"):
                    odds = 1 / (10 ** (scores - scores.max(axis=0))).sum(axis=0)
                found.append(best)
                sure.append(np.where(best > 0, odds, 0.0))
            yield pa.StructArray.from_arrays(
                [pa.array(names[np.concatenate(found)], pa.string()), pa.array(np.concatenate(sure))],
                names=["lang", "score"])

    return identify.asNondeterministic()  # else a filter on its result would run it once more
