"""Small document tables that the tests build: ordinary texts and awkward ones. All text is made up."""

import random

WORDS = "the of and river stone light été über mañana house seven walks under bright morning 42 idea".split()
SCHEMA = ("doc_id long, text string, lang string, source string, row string, hits string, stats string, "
          "place string, model string, doc string, print string, line string")


def prose(seed: int, words: int = 60, per_line: int = 12) -> str:
    rng = random.Random(seed)
    made = [rng.choice(WORDS) + rng.choice(["", "", "", ",", "."]) + rng.choice("abcdefgh") * rng.randint(0, 2) for _ in range(words)]
    return "\n".join(" ".join(made[i:i + per_line]) for i in range(0, words, per_line))


TEXTS = [prose(i) for i in range(40)] + [
    None, "", " \t\n", "one", "One two", "word " * 30, "a b c\x1fd\x00e", "漢字 かな 漢字", "😀 " * 12, "..!?",
    prose(1), prose(1), prose(2).replace("river", "rivers"), prose(3, 9000), "x" * 300_000, "Ä ä A a Z z É é\r\nÉ\x0b\x0cend",
]


def documents(spark, texts=TEXTS):
    """One row for each text, with columns whose names the operators use themselves, in several partitions."""
    rows = [(i, t, None if i % 11 == 0 else "en", None if i % 7 == 0 else f"host{i % 2}", *["own"] * 8) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)
