"""Operators that learn, on held-out rows, and packing."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from smogscope.llm.html_dom import read_page
from smogscope.llm.html_text import learn_layout, main_text
from smogscope.llm.importance_resampling import resample
from smogscope.llm.language_id import language_of, learn_languages
from smogscope.llm.lm_scoring import Lookup, closed
from smogscope.llm.packing import LevelPacker, default_encoding, load_encoding, pack, token_ids
from tests.llm.rows import TEXTS, documents, prose

# Made-up sentences from a few words of each language.
LANGUAGES = {
    "en": "the house and with that which through where brought night thing would".split(),
    "de": "der und nicht durch schön Straße möchte zwischen wurde eine auch".split(),
    "cs": "který příliš žluťoučký kůň úpěl ďábelské ódy jsem není také".split(),
}


def sentence(lang: str, seed: int) -> str:
    return " ".join(random.Random(seed).choices(LANGUAGES[lang], k=6))


def test_languages_of_held_out_texts(spark):
    rows = [(sentence(lang, i), lang) for lang in LANGUAGES for i in range(60)] + [(None, "en"), ("x", None), ("", "de")]
    trees = learn_languages(spark.createDataFrame(rows, "text string, lang string"))
    assert sorted(trees) == sorted(LANGUAGES)
    asked = [(sentence(lang, 1000 + i), lang) for lang in LANGUAGES for i in range(30)]
    asked += [(None, "und"), ("", "und"), ("12 .. 7", "und")]
    found = spark.createDataFrame(asked, "text string, lang string").select("lang", language_of(spark, trees)("text").alias("f")).collect()
    assert np.mean([r.lang == r.f.lang for r in found]) > 0.97
    assert all(0 <= r.f.score <= 1 for r in found) and all(r.f.score == 0 for r in found if r.f.lang == "und")
    nothing = learn_languages(spark.createDataFrame([], "text string, lang string"))
    assert spark.range(1).select(language_of(spark, nothing)(F.lit("abc")).alias("f")).first().f.lang == "und"


def test_copies_of_a_text_count_once_in_training(spark):
    copied, other = sentence("de", 1), [sentence("en", i) for i in range(40)]
    once = spark.createDataFrame([(copied, "de"), *((t, "en") for t in other)], "text string, lang string")
    often = once.union(spark.range(3000).select(F.lit(copied), F.lit("de")))
    want, got = learn_languages(once, sample=50), learn_languages(often, sample=50)
    assert sorted(got) == ["de", "en"]
    asked = [t.encode() for t in (copied, *other)]
    assert all(got[lang].score(asked).tolist() == want[lang].score(asked).tolist() for lang in want)


def test_resampling_prefers_text_like_the_target(spark):
    good = [(i, prose(i, 80)) for i in range(300)]
    bad = [(1000 + i, prose(i, 80).replace("the", "spam").replace("and", "offer")) for i in range(300)]
    docs = spark.createDataFrame([*good, *bad, (5000, None), (5001, "")], "doc_id long, text string")
    target = spark.createDataFrame(good[:150], "doc_id long, text string")
    drawn = resample(docs, target, 0.5).collect()
    assert len(drawn) == 301 and sorted(r.place for r in drawn) == list(range(301))
    assert np.mean([r.doc_id < 1000 for r in drawn]) > 0.95
    assert resample(docs.limit(0), target, 0.5).count() == 0
    assert resample(docs, target.limit(0), 0.5).count() == 301


def test_noise_draws_equal_weights_evenly(spark):
    docs = spark.range(4000).select(F.col("id").alias("doc_id"), F.lit("same text").alias("text"))
    drawn = [r.doc_id for r in resample(docs, docs, 0.25).collect()]
    assert len(set(drawn)) == 1000 and 1800 < np.mean(drawn) < 2200


# --- packing ---------------------------------------------------------------------------------

def test_ids_equal_those_of_the_json_tokenizer():
    json_form = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encoding = load_encoding(default_encoding())
    rng = random.Random(2)
    pieces = ["the", " ", "  ", "\n", "'s", "'ll", "É", "漢", "😀", "12", "_", "-", "\t", "<|endoftext|>", " ", "á", "²"]
    for text in [*filter(None, TEXTS), *("".join(rng.choices(pieces, k=12)) for _ in range(2000))]:
        assert token_ids(encoding, text).tolist() == [*json_form.encode(text, add_special_tokens=False).ids, 0], text[:80]


def test_every_id_is_packed_once(spark):
    encoding = load_encoding(default_encoding())
    for size in (1024, 64):
        pieces = pack(documents(spark), default_encoding(), size=size).collect()
        whole, windows = {}, {}
        for p in pieces:
            assert len(p.ids) == 4 * p.length
            whole.setdefault(p.doc_id, []).append(p)
            windows.setdefault(p.sequence_id, []).append(p)
        for i, text in enumerate(TEXTS):
            own = sorted(whole[i], key=lambda p: p.start)
            assert b"".join(p.ids for p in own) == token_ids(encoding, text or "").tobytes()
            assert [p.start for p in own] == np.cumsum([0, *(p.length for p in own)])[:-1].tolist()
            assert {p.doc_tokens for p in own} == {sum(p.length for p in own)}
        fills = []
        for held in windows.values():
            held.sort(key=lambda p: p.offset)
            assert [p.offset for p in held] == np.cumsum([0, *(p.length for p in held)])[:-1].tolist()
            fills.append(sum(p.length for p in held))
        assert max(fills) <= size and sum(f < size for f in fills) <= 3  # one for each partition
    assert pack(documents(spark, []), default_encoding()).count() == 0


def test_pieces_go_where_the_sum_of_squares_stays_smallest():
    rng, packer = random.Random(4), LevelPacker(20)
    counts = [0] * 21
    for _ in range(2000):
        length = rng.randint(1, 19)
        def cost(level):
            after = counts.copy()
            after[level] -= level > 0
            after[level + length] += level + length < 20
            return sum(n * n for n in after)
        levels = [0, *(h for h in range(1, 21 - length) if counts[h])]
        best = min(cost(h) for h in levels)
        packer.add(length, None)
        chosen = [h for h in levels if cost(h) == best][-1]
        counts[chosen] -= chosen > 0
        counts[chosen + length] += chosen + length < 20
        assert packer.counts.tolist() == counts


# --- pages -----------------------------------------------------------------------------------------

# A made-up page whose layout is none of the training layouts.
def test_packing_keeps_its_rule_beyond_the_limit_of_open_windows(spark):
    rng, packer, open_ = random.Random(6), LevelPacker(1024), 300
    cut = lambda piece, n: ((piece[0], piece[1], n), (piece[0], piece[1] + n, piece[2] - n))
    pieces, windows = [rng.randint(520, 1000) for _ in range(3000)], []
    for i, length in enumerate(pieces):
        if full := packer.add(length, (i, 0, length)):
            windows.append(full)
        elif packer.counts.sum() > open_:
            windows.append(packer.complete_fullest(cut))
        assert packer.counts.sum() <= open_
        assert packer.counts.sum() == sum(map(len, packer.windows.values()))
    assert all(sum(n for n, _ in w) == 1024 for w in windows) and len(windows) > 1800
    found = sorted((i, start, n) for length, (i, start, n) in [p for w in windows for p in w] + packer.finish())
    ends = {i: 0 for i in range(len(pieces))}
    for i, start, n in found:
        assert start == ends[i]
        ends[i] += n
    assert list(ends.values()) == pieces


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{margin:0}</style></head><body class=home>
<div class="site-header top"><a href="/">Home of news</a></div><nav><ul><li><a href=a>World</a><li><a href=b>Sport</a></ul></nav>
<div id="wrap"><div class="post-content"><h1>The river &amp; the bridge</h1>
<script>var x = "<p>no text</p>";</script><p>First   paragraph of the story,
told at some length, with commas, and more.<p>Second one has <b>bold</b> words &lt;here&gt;, a <a href=x>link</a> and an end.
<div class="advertisement">Buy three, get one.</div><blockquote>Someone said this, and it was long enough to be quoted.</blockquote></div>
<div class="sidebar"><h3>Related</h3><ul><li><a href=1>Other story</a></li></ul></div></div>
<section id="comments"><h3>2 comments</h3><div class="comment"><p>I liked this story very much, thanks for it.</p></div></section>
<div class="cookie-notice">We use cookies, as all do. <button>OK</button></div><form><label>Search</label><input name=q></form>
<footer>&copy; Nobody</footer></body></html>"""


@pytest.fixture(scope="module")
def layout(spark):
    pages = [(f"<p>{prose(i, 40)}</p>",) for i in range(50)]
    return learn_layout(spark.createDataFrame(pages, "html string"))


def test_main_text_of_a_new_layout(spark, layout):
    pages = [PAGE, None, "", "plain words only", "<div", "<p>" * 3000 + "deep", PAGE.replace("</article>", "")[:900]]
    got = [r.t for r in spark.createDataFrame([(i, p) for i, p in enumerate(pages)], "i long, html string").orderBy("i").select(main_text(layout)("html").alias("t")).collect()]
    assert got[0].split("\n") == [
        "The river & the bridge", "First paragraph of the story, told at some length, with commas, and more.",
        "Second one has bold words <here>, a link and an end.", "Someone said this, and it was long enough to be quoted."]
    assert got[1] == got[2] == ""
    assert all(isinstance(t, str) for t in got)


def test_unclosed_elements_end_where_browsers_end_them():
    nodes = read_page("<ul><li>a<li>b<ul><li>c</ul><li>d</ul><p>e<b>f<br>g<p>h &eacute;&nbsp;i</div>j<td>k<!-- <p>no -->")
    texts = [(n.text, nodes[n.parent].tag) for n in nodes if not n.tag]
    assert texts == [("a", "li"), ("b", "li"), ("c", "li"), ("d", "li"), ("ef g", "p"), ("h é ij", "p"), ("k", "td")]


@pytest.mark.parametrize("page", [
    "<html><head><meta charset=utf-8><title>T</title><style>p{}</style><body><p>all of it</p>",
    "<head><title>T</title><script>var a</script><p>all of it</p>",
    "<head><title>T</title></head><p><svg/>all <svg width='1' />of it</p><svg><text>icon</text></svg>",
    "<object-x><p>all of it</p></object-x><object data=x>none</object>",
])
def test_silent_elements_end_before_the_page_text(page):
    assert " ".join(n.text for n in read_page(page) if not n.tag) == "all of it"


def test_stray_quotes_and_inline_images_stay_inside_their_line():
    page = """<p title='it's'>Text <img src="a.png" alt="x > y"> goes on<input value=1>.</p><p class="b"">More</p><a href=x/>end"""
    assert [n.text for n in read_page(page) if not n.tag] == ["Text goes on.", "More", "end"]


def test_lookup_uses_its_table_without_a_copy():
    keys, values = closed(np.array([-5, 0, 3, 1 << 40]), np.array([0.5, 1.0, 1.5, 2.0]))
    table = Lookup(keys, values)
    assert table.keys is keys and table.values is values
    found, hit = table.find(np.array([3, 4, -5, 1 << 40, np.iinfo(np.int64).max]))
    assert found.tolist() == [1.5, 0, 0.5, 2.0, 0] and hit.tolist() == [True, False, True, True, False]
    assert not Lookup(*closed(keys[:0], values[:0])).find(keys)[1].any()
