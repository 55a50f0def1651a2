"""Each operator against a plain, slow version of what it computes."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from smogscope.llm.chat_format import conversation_digests, format_conversations, parse, read_turns, render
from smogscope.llm.decontamination import cut_words, decontaminate, find_benchmark
from smogscope.llm.line_quality import clean, judge
from smogscope.llm.lm_scoring import score_documents
from smogscope.llm.sharding import permute, shard
from smogscope.llm.simhash import deduplicate, fingerprint_of, near_duplicates
from tests.llm.test_context_trees import slow_log10, table as table_of
from tests.llm.rows import TEXTS, documents, prose

SPACE_WORD = r"[^\x20\x09-\x0D]+"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


# --- benchmark passages -------------------------------------------------------------

def test_benchmark_hits_equal_a_plain_search(spark):
    items = [(1, " ".join(prose(5).split()[3:30])), (20, prose(7).upper()), (3, "one two"), (4, ""), (5, None), (3, "seven;WALKS under"), (None, "漢字")]
    word = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    bench = spark.createDataFrame(items, "item_id long, text string")
    for limit in (1 << 20, 150):  # held at once, or in several parts
        got = {r.doc_id: (r.n_words, list(r.hits), list(r["items"])) for r in find_benchmark(documents(spark), bench, limit=limit).collect()}
        for i, text in enumerate(TEXTS):
            words, hits, found = re.findall(word, lower(text)), set(), set()
            for item, other in items:
                of = re.findall(word, lower(other))
                n = min(10, len(of))
                for window in {tuple(of[k:k + n]) for k in range(len(of) - n + 1)} if n else ():
                    for k in range(len(words) - n + 1):
                        if words[k] == window[0] and tuple(words[k:k + n]) == window:
                            hits |= set(range(k, k + n))
                            found.add("" if item is None else str(item))
            assert got[i] == (len(words), sorted(hits), sorted(found)), (i, limit)


@pytest.mark.parametrize("limit", [1 << 20, 20])  # held at once, or in several parts
def test_every_row_has_its_own_hits(spark, limit):
    texts = ["one two three four", "five six seven eight", "five six seven eight", "nine ten eleven twelve"]
    docs = spark.createDataFrame([(None, t) for t in texts], "doc_id long, text string")
    bench = spark.createDataFrame([(1, "two three"), (2, "six seven"), (3, "seven eight"), (4, "no such words")], "item_id long, text string")
    found = find_benchmark(docs, bench, limit=limit).collect()
    assert sorted((r.n_words, r.hits, r["items"]) for r in found) == [
        (4, [], []), (4, [1, 2], ["1"]), (4, [1, 2, 3], ["2", "3"]), (4, [1, 2, 3], ["2", "3"])]


def test_contaminated_documents_go_or_lose_the_passage(spark):
    passage = "eleven plain words that no other document of this test would ever hold"
    docs = documents(spark, [prose(1), f"{prose(2)} {passage}! {prose(3)}", passage, None, prose(1)])
    bench = spark.createDataFrame([(1, passage)], "item_id long, text string")
    assert sorted(r.doc_id for r in decontaminate(docs, bench).collect()) == [0, 3, 4]
    kept = {r.doc_id: r.text for r in decontaminate(docs, bench, max_hit=0.5).collect()}
    assert kept == {0: prose(1), 1: f"{prose(2)} ! {prose(3)}", 3: None, 4: prose(1)}
    assert decontaminate(docs, bench, max_hit=0.5).columns == docs.columns
    assert cut_words(b"a, b. C d", [1, 2]) == b"a,  d"


@pytest.mark.parametrize("limit", [1 << 20, 30])  # the benchmark held at once, or in several parts
@pytest.mark.parametrize("doc_id", [7, None])
def test_rows_that_share_an_id_are_judged_one_by_one(spark, doc_id, limit):
    rows = [(doc_id, "short and clean"), (doc_id, "some longer text that holds two three somewhere near its end")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    bench = spark.createDataFrame([(1, "two three"), (2, "no such words here")], "item_id long, text string")
    assert [r.text for r in decontaminate(docs, bench, limit=limit).collect()] == [rows[0][1]]
    cut = {r.text for r in decontaminate(docs, bench, max_hit=0.5, limit=limit).collect()}
    assert cut == {rows[0][1], "some longer text that holds  somewhere near its end"}
    good = prose(5)
    docs = spark.createDataFrame([(doc_id, good, "h"), (doc_id, "too short", "h")], "doc_id long, text string, source string")
    assert [r.text for r in clean(docs).collect()] == [good]


def test_decontamination_moves_no_text(spark):
    plan = decontaminate(documents(spark), spark.createDataFrame([(1, "a b")], "item_id long, text string"))._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan


# --- chat ------------------------------------------------------------------------------

def test_chats_are_read_back_exactly(spark):
    # Made-up turns that quote the template itself.
    rng = random.Random(3)
    pieces = ["<turn", "</turn>", "<", "\\", "\\turn", '"', ">", "\n", "/turn>", "é", "hello", '<turn "user">', "</turn>\n"]
    for _ in range(3000):
        turns = [(rng.choice(["user", "assistant", 'a">\n</turn', ""]), "".join(rng.choices(pieces, k=rng.randint(0, 8)))) for _ in range(rng.randint(0, 4))]
        assert read_turns(render(turns)) == turns
    assert render([("user", "plain \\ text")]) == '<turn "user">plain \\ text</turn>\n'
    assert parse("no turn") is None and parse('<turn "user">a<turn "b">c</turn>\n') is None


def test_chat_digests(spark):
    rows = [(1, 1, "assistant", "b</turn>"), (1, 0, "user", None), (1, 2, "assistant", "é"), (2, None, None, "x"), (2, None, None, "x"), (3, 0, "assistant", None)]
    got = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    import hashlib
    sha = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert (got[1].n_turns, got[1].turns_sha256) == (3, sha("user\n\nassistant\nb</turn>\nassistant\né\n"))
    assert (got[1].loss_chars, got[1].loss_sha256) == (9, sha("b</turn>é"))
    assert (got[2].n_turns, got[2].turns_sha256, got[2].loss_chars) == (2, sha("\nx\n\nx\n"), 0)
    assert (got[3].loss_sha256, got[3].formatted_chars) == (sha(""), len(render([("assistant", "")])))
    assert format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


# --- fingerprints -------------------------------------------------------------------------

def slow_fingerprint(text):
    words = re.findall(SPACE_WORD, lower(text))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups_equal_a_comparison_of_all_pairs(spark):
    rng = random.Random(1)
    texts = [*TEXTS]
    for base in (prose(90, 400), prose(91, 150)):
        for _ in range(60):
            words = base.split()
            words[rng.randrange(len(words))] = rng.choice("xyz")
            texts.append(" ".join(words))
    texts = [t if t is None or len(t) < 50_000 else t[:3000] for t in texts]
    prints = [slow_fingerprint(t) for t in texts]
    assert [fingerprint_of((t or "").encode()) % (1 << 64) for t in texts] == prints
    root = list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for a in range(len(texts)):
            for b in range(len(texts)):
                if (prints[a] ^ prints[b]).bit_count() <= 2 and root[b] > root[a]:
                    root[b], changed = root[a], True
    got = near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in got} == dict(enumerate(root))
    assert {r.doc_id: r.print % (1 << 64) for r in got} == dict(enumerate(prints))
    assert sorted(r.doc_id for r in deduplicate(documents(spark, texts)).collect()) == sorted(set(root))


# --- quality rules -------------------------------------------------------------------------------

def test_text_statistics_equal_plain_counts(spark):
    texts = TEXTS + ["a b c d e f a b c d e f a b c d e", "w " * 7, "x y\nx y\n \n \nz", "# $a *&%|<> #", "1 2 3 4 5 1 2 3 4 5 9 9 9 9 9 9"]
    got = {r.doc_id: r for r in judge(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        text = text or ""
        words = re.findall(SPACE_WORD, text)
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        count = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if count[w] > 1 for j in range(5)}
        lines = [line for line in text.split("\n") if re.search(SPACE_WORD, line)]
        failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed), i
        assert not (r.kept and r.base_failed)


def test_lines_that_a_host_repeats_are_removed(spark):
    notice = "Copyright of this made-up site, page {}."
    texts = [f"{prose(100 + i)}\n{notice.format(i)}" for i in range(40)]
    texts += [f"one short line of its own here {i} and some more words\n" + "\n".join([notice.format(i)] * 6) for i in range(3)]
    near = [prose(99, 200).replace("river", f"river{i}", 1) for i in range(60)]  # near copies are no boilerplate
    docs = documents(spark, texts + near).selectExpr("* except(source)", "'h' as source")
    verdicts = {r.doc_id: r for r in judge(docs).collect()}
    assert all(verdicts[i].removed_chars > 0 and verdicts[i].kept for i in range(40))
    assert not any(verdicts[i].kept for i in range(40, 43))
    assert all(verdicts[i].kept and not verdicts[i].removed_chars for i in range(43, 103))
    cleaned = {r.doc_id: r.text for r in clean(docs).collect()}
    assert cleaned == {i: prose(100 + i) for i in range(40)} | {43 + i: t for i, t in enumerate(near)}
    assert clean(docs).columns == docs.columns


@pytest.mark.parametrize("seed", range(4))
@pytest.mark.parametrize("notice_lines", [1, 3])
def test_documents_that_are_mostly_one_notice_are_rejected(spark, seed, notice_lines):
    notice = prose(5000 + seed, 90, 90 // notice_lines)
    texts = [prose(10_000 * (seed + 1) + i, 100) for i in range(400)]
    texts += [f"{notice}\n{prose(20_000 * (seed + 1) + 600 + i, 10)}" for i in range(300)]
    verdicts = {r.doc_id: r.kept for r in judge(documents(spark, texts).selectExpr("doc_id", "text", "'h' as source")).collect()}
    assert all(verdicts[i] for i in range(400)) and not any(verdicts[i] for i in range(400, 700))


# --- scores ---------------------------------------------------------------------------------------

@pytest.mark.parametrize("table", [1 << 20, 16])  # all words common, or nearly none
def test_scores_equal_plain_models(spark, table):
    training = {i for i in range(len(TEXTS)) if zlib.crc32(str(i).encode()) % 10}
    tokens = [re.findall(SPACE_WORD, lower(t)) + ["\n"] for t in TEXTS]
    count = Counter(w for i in training for w in tokens[i])
    total, below = sum(count.values()), sum(count.values()) + 0.1 * (len(count) + 1)
    from pyspark.sql import functions as F
    got = {r.doc_id: r for r in score_documents(documents(spark), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 != 0, table=table).collect()}
    for i, words in enumerate(tokens):
        r = got[i]
        assert (r.training, r.n_tokens, r.n_known, r.train_tokens) == (i in training, len(words), sum(w in count for w in words), total)
        assert r.base_score == pytest.approx(sum(np.log10((count[w] + 0.1) / below) for w in words))
    seen = table_of([TEXTS[i] or "" for i in training], 5)
    for i, text in enumerate(TEXTS):
        assert got[i].score == pytest.approx(slow_log10(seen, (text or "").encode(), 5))


def test_scores_without_training_or_documents(spark):
    from pyspark.sql import functions as F
    rows = spark.createDataFrame([(1, "ab"), (1, None), (None, "ab")], "doc_id long, text string")
    got = score_documents(rows, F.lit(None).cast("boolean")).collect()
    assert sorted(r.score for r in got) == pytest.approx([3 * np.log10(1 / 256)] * 2 + [np.log10(1 / 256)])
    assert {(r.n_known, r.train_tokens) for r in got} == {(0, 0)}
    assert score_documents(rows.limit(0), F.lit(True)).collect() == []


# --- shards ------------------------------------------------------------------------------------------

def test_permutation_is_one_and_can_be_inverted():
    for n in (1, 2, 3, 4, 5, 16, 17, 1000, 4097):
        made = permute(np.arange(n), n, 9)
        assert sorted(made) == list(range(n))
        assert (permute(made, n, 9, inverse=True) == np.arange(n)).all()
    made = permute(np.arange(100_000), 100_000, 1)
    assert abs(np.corrcoef(np.arange(100_000), made)[0, 1]) < 0.02 and (made != permute(np.arange(100_000), 100_000, 2)).mean() > 0.99


def test_shards_are_even_and_repeatable(spark):
    got = {r.doc_id: r for r in shard(documents(spark), 5).collect()}
    again = {r.doc_id: r for r in shard(documents(spark).repartition(7), 5).collect()}
    assert got == again and len(got) == len(TEXTS)
    for s in range(5):
        slots = sorted(r.slot for r in got.values() if r.shard == s)
        assert slots == list(range(len(slots))) and len(slots) in (len(TEXTS) // 5, len(TEXTS) // 5 + 1)
    for i, text in enumerate(TEXTS):
        data = (text or "").encode()
        assert (got[i].size, got[i].text_crc32) == (len(data) + 1, zlib.crc32(data))
