"""Context trees against a direct, symbol-by-symbol coder."""

import math
import random

import numpy as np
import pytest

from smogscope.llm.context_trees import ContextTree, context_counts, count_grams, load_trees

ORDER = 3
TRAIN = ["the thing on the thatch", "théâtre, the end", "", "tttt", "on and on and on"] * 3


def table(parts, order=ORDER):
    """Counts per (context, symbol), made plainly."""
    seen = {}
    for t in parts:
        data = b"\xff" * order + t.encode() + b"\xff"
        for i in range(order, len(data)):
            for k in range(order + 1):
                follows = seen.setdefault(data[i - k:i], {})
                follows[data[i]] = follows.get(data[i], 0) + 1
    return seen


def slow_log10(seen, text: bytes, order=ORDER):
    """Escape from context to context, with the symbols of longer contexts excluded."""
    data, total = b"\xff" * order + text + b"\xff", 0.0
    for i in range(order, len(data)):
        p, excluded = 1.0, set()
        for k in range(order, -1, -1):
            follows = {s: n for s, n in seen.get(data[i - k:i], {}).items() if s not in excluded}
            n, d = sum(follows.values()), len(follows)
            if data[i] in follows:
                p *= follows[data[i]] / (n + d)
                break
            if n:
                p *= d / (n + d)
            excluded |= set(follows)
        else:
            p /= 256 - len(excluded)
        total += math.log10(p)
    return total


def tree(parts):
    rows = [(len(c), int.from_bytes(c, "big"), s, n) for c, f in table(parts).items() for s, n in f.items()]
    return ContextTree(*(np.array(x) for x in zip(*rows)))


def test_scores_equal_the_slow_coder():
    made, seen = tree(TRAIN), table(TRAIN)
    rng = random.Random(5)
    asked = ["", "the", "théâtre", "zebra 12", "漢字", *("".join(rng.choices("theon andé\n", k=40)) for _ in range(30))]
    asked = [t.encode() for t in asked]
    assert made.score(asked) == pytest.approx([slow_log10(seen, t) for t in asked], rel=1e-5)


def test_probabilities_of_all_symbols_sum_to_one():
    made = tree(TRAIN)
    scores = 10 ** made.scores.reshape(-1, made.width).astype(float)[1:]
    weights = np.append(np.ones(made.width - 1), 256 - (made.width - 1))
    assert scores @ weights == pytest.approx(np.ones(len(scores)), rel=1e-5)


def test_counts_from_spark(spark):
    rows = [("a", t) for t in TRAIN] + [("b", "other text"), ("b", None)]
    got = context_counts(spark.createDataFrame(rows, "model string, text string"), ORDER, 0.0).collect()
    for model in "ab":
        want = {(len(c), int.from_bytes(c, "big"), s): n
                for c, f in table([t or "" for m, t in rows if m == model]).items() for s, n in f.items()}
        assert {(r.length, r.context, r.symbol): r["count"] for r in got if r.model == model} == want


def test_rare_contexts_are_left_out(spark):
    docs = spark.createDataFrame([("a", t) for t in TRAIN], "model string, text string")
    kept = context_counts(docs, ORDER, 0.02)
    size = sum(len(t.encode()) + 1 for t in TRAIN)
    totals = {(r.length, r.context): r.n for r in kept.groupBy("length", "context").agg({"count": "sum"})
              .withColumnRenamed("sum(count)", "n").collect()}
    assert min(totals.values()) >= 0.02 * size and totals[0, 0] == size
    assert load_trees(kept)["a"].score([b"the"])[0] < 0


def test_no_training_text(spark):
    assert load_trees(context_counts(spark.createDataFrame([], "model string, text string"), ORDER, 0.1)) == {}
    empty = ContextTree(*(np.empty(0, np.int64) for _ in range(4)))
    assert empty.score([b"ab"]) == pytest.approx([3 * math.log10(1 / 256)])


def test_long_text_is_scored_like_its_parts():
    made = tree(TRAIN)
    text = b"the thatch on and on " * 120_000  # longer than one block
    one, two = made.score([text[:21], text[:42]])
    assert made.score([text])[0] == pytest.approx(one + (two - one) * (120_000 - 1), rel=1e-6)
    assert count_grams([text], ORDER)[1].sum() == len(text) + 1
