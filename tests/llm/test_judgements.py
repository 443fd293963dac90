"""Quality, language, toxicity, page texts and vector search: loops, held-out rows, small sites."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from math import log

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadsift.llm import language_id, quality_rules, toxicity
from roadsift.llm.common import held_out, read
from roadsift.llm.html_text import Node, extract_text, node_importance, page_trees
from roadsift.llm.vector_search import nearest

# Odd texts made up for the test.
ODD = [None, "", " \n \n", "### $$$", "a b c d e f g h " * 9, "12 34\n12 34\n\n12 34",
       "one\x0btwo three\n" * 12, " ".join(f"w{i % 50}" for i in range(100_000))]


def figures(text: str | None) -> tuple[int, int, int, int, int]:
    text = text or ""
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(runs)
    covered = {i + k for i, r in enumerate(runs) if often[r] > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            len(lines) - len(set(lines)), len(covered))


def test_rule_figures_match_plain_loops(spark, sf_small):
    texts = [*ODD, *(r.text for r in read(spark, sf_small, "documents").collect())]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)],
                                 "doc_id long, text string, KEPT string, words int")
    good = docs.where("doc_id % 3 = 0").select("doc_id")
    found = quality_rules.apply_rules(docs, quality_rules.fit_ratios(docs, good))
    for r in found.collect():
        n = figures(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == n
        assert r.base_failed == (n[0] < 20 or 100 * n[4] > 30 * n[0])
        assert r.kept == (not r.base_failed and r.ratio >= quality_rules.THRESHOLD)
    none = quality_rules.fit_ratios(docs.limit(0), good.limit(0))
    assert set(none) == {0.0} and quality_rules.apply_rules(docs.limit(0), none).collect() == []


def test_likelihood_ratio_tells_texts_like_the_trusted_ones(spark):
    rng = random.Random(3)
    plain, junk = ([f"{k}{i}word" for i in range(300)] for k in "pj")
    rows = [(i, " ".join(rng.choices(plain if i % 2 else junk, k=60))) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ratios = quality_rules.fit_ratios(docs, docs.where("doc_id % 4 = 1").select("doc_id"))
    kept = {r.doc_id for r in quality_rules.apply_rules(docs, ratios).where("kept").collect()}
    assert kept == {i for i, _ in rows if i % 2}


def test_words_repeated_in_a_row_are_not_good_text(spark):
    # Made-up texts of the same words: one half in changing order, the other each word seven times.
    rng = random.Random(4)
    words = [f"{i}word" for i in range(300)]
    rows = [(i, " ".join(rng.choices(words, k=70) if i % 2 else
                         [w for w in rng.sample(words, 10) for _ in range(7)])) for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    ratios = quality_rules.fit_ratios(docs, docs.where("doc_id % 4 = 1").select("doc_id"))
    found = quality_rules.apply_rules(docs, ratios).where("not base_failed").collect()
    assert len(found) == 200 and {r.doc_id for r in found if r.kept} == {i for i, _ in rows if i % 2}


def test_plans_do_not_spell_out_the_ratios(spark, capsys):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    quality_rules.apply_rules(docs, [i / 7 for i in range(quality_rules.BUCKETS)]).explain(True)
    assert 1000 < len(capsys.readouterr().out) < 100_000


def test_languages_of_held_out_texts(spark, sf_mid):
    docs = read(spark, sf_mid, "documents")
    filters = language_id.trained_filters(docs)
    named = language_id.predict_languages(docs.where(held_out("doc_id")), filters)
    right, rows = named.where("lang is not null and lang_pred <> 'und'").agg(
        F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert rows > 100 and right > 0.95
    odd = spark.createDataFrame([(t, 1) for t in [None, "", "12 ?!", "x"]], "text string, LANG_PRED int")
    found = [(r.lang_pred, r.lang_score) for r in language_id.predict_languages(odd, filters).collect()]
    assert found[:3] == [("und", 0.0)] * 3 and found[3][0] in filters.languages
    empty = language_id.fit_filters(docs.limit(0))
    assert empty.languages == []
    assert language_id.predict_languages(odd, empty).where("lang_pred <> 'und'").count() == 0


def test_maximal_segments_match_their_definition():
    rng = random.Random(6)
    for _ in range(300):
        words = [rng.choice([-1.0, -1.0, -1.0, 1.5, 2.5]) for _ in range(rng.randrange(1, 40))]
        places = [i for i, w in enumerate(words) if w > 0]
        found = toxicity.segments(places, [words[i] for i in places], -1.0)

        def best(a: int, b: int, words: list[float] = words) -> list[tuple[int, int, float]]:
            """The highest segment of a stretch, the shortest of equals, and those beside it."""
            sums = np.concatenate(([0], np.cumsum(words[a:b])))
            spans = [(sums[j] - sums[i], i - j, -i) for i in range(b - a) for j in range(i + 1, b - a + 1)]
            if not spans or max(spans)[0] <= 0:
                return []
            score, length, start = max(spans)
            first, end = a - start, a - start - length
            return [*best(a, first), (first, end, float(score)), *best(end, b)]

        assert sum(s for *_, s in found) == pytest.approx(sum(s for *_, s in best(0, len(words))))
        assert all(s == pytest.approx(sum(words[a:b])) for a, b, s in found)


def test_toxicity_of_held_out_texts(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = read(spark, folder, "labels").select("doc_id", F.col("toxic").alias("truth"))
    scored = toxicity.document_toxicity(spark, folder).join(labels, "doc_id").where(
        "held_out and truth is not null").toPandas()
    hits = ((scored.predicted == 1) & (scored.truth == 1)).sum()
    assert hits / (scored.truth == 1).sum() > 0.8 and hits / (scored.predicted == 1).sum() > 0.8


def test_toxicity_of_odd_rows_and_without_labels(spark):
    none = toxicity.fit_toxicity(spark.createDataFrame([], "doc_id long, text string, toxic int"))
    odd = spark.createDataFrame([(None, 1), ("", 2), ("word " * 50_000, 3)], "text string, Toxicity int")
    rows = toxicity.score_toxicity(odd, none).collect()
    assert len(rows) == 3 and all(0 <= r.toxicity < 0.3 and not r.toxic_passages for r in rows)


def test_a_toxic_passage_is_found_after_its_words_were_seen(spark):
    # Made-up insults: each once early in a long text, and all of them densely much later.
    insults = [f"insult{i}" for i in "abcdefgh"]
    words = [f"plain{i % 900}" for i in range(20_000)]
    words[500:5300:600] = insults
    single = " ".join(words)
    words[15_000:15_048:2] = insults * 3
    model = toxicity.ToxicityModel(dict.fromkeys(insults, 7.0), -0.05)
    docs = spark.createDataFrame([(1, single), (2, " ".join(words))], "doc_id long, text string")
    found = {r.doc_id: r for r in toxicity.score_toxicity(docs, model).collect()}
    assert not found[1].is_toxic and found[2].is_toxic
    assert [(p.first, p.end) for p in found[2].toxic_passages] == [(15_000, 15_047)]


def test_nearest_vectors_match_exact_scores(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(700, 19)).astype(np.float32)
    x[100:140] = x[7]  # ties
    rows = [(i, v.tolist(), "s") for i, v in enumerate(x)]
    odd = [(900, None, "s"), (901, [], "s"), (902, [float("nan")] * 19, "s"), (903, [None] * 19, "s"),
           (904, [float("inf")] * 19, "s"), (None, x[0].tolist(), "s")]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, score string")
    whole = np.floor(x.astype(float) * 1024).astype(np.int64)
    want = []
    for q in range(0, 700, 50):
        scores = whole @ whole[q]
        order = [i for i in np.lexsort((np.arange(700), -scores)) if i != q][:10]
        want += [(q, k, int(i), int(scores[i])) for k, i in enumerate(order, 1)]
    found = nearest(vectors, F.col("vec_id") % 50 == 0)
    assert sorted(map(tuple, found.collect())) == want
    few = nearest(vectors.where("vec_id < 4"), F.col("vec_id") == 0).collect()
    assert len(few) == 3 and nearest(vectors.limit(0), F.lit(True)).collect() == []


@pytest.mark.parametrize("size", [3e3, 1e5, 1e6])
def test_large_components_are_scored_exactly(spark, size):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 24)) * size
    x[50:400] = x[rng.integers(0, 50, 350)] + rng.integers(-3, 4, (350, 24)) / 1024  # nearly equal scores
    whole = [[int(v) for v in row] for row in np.floor(x * 1024)]
    most, want = 2 ** 63 - 1, []
    for q in range(0, 400, 100):
        scores = [max(-most, min(most, sum(a * b for a, b in zip(row, whole[q], strict=True)))) for row in whole]
        order = sorted((i for i in range(400) if i != q), key=lambda i: (-scores[i], i))[:10]
        want += [(q, k, i, scores[i]) for k, i in enumerate(order, 1)]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    assert sorted(map(tuple, nearest(vectors, F.col("vec_id") % 100 == 0).collect())) == want


def test_main_text_without_what_the_site_repeats(spark):
    def page(i: int, body: str) -> tuple[int, str, str]:
        # A made-up site: the same words around a text of its own.
        return i, f"https://site.example/{i}", (
            "<html><head><title>T</title><style>p{}</style></head><body><div class='top'>Home News</div>"
            f"<div class='main'><h1>Story {i}</h1>{body}</div><div class='comments'>Nice {i}!</div>"
            "<div class='low'>All rights reserved</div><script>var a = '<p>no</p>';</script></body></html>")

    rows = [page(i, f"<p>Caf&eacute; &amp;\n <b>text</b> {i}<p>more &#8212; {i * i}") for i in range(12)]
    rows += [(50, None, "<article>Alone<br>here</article><nav>Menu</nav>"), (51, "x", None), (52, None, "")]
    pages = spark.createDataFrame([(*r, 1, "x") for r in rows],
                                  "page_id long, url string, html string, TEXT int, host string")
    found = {r.page_id: r.text for r in extract_text(pages).collect()}
    assert found == {i: f"Story {i} Café & text {i} more — {i * i}" for i in range(12)} | {
        50: "Alone here", 51: "", 52: ""}
    assert extract_text(pages.limit(0)).collect() == []


def test_copies_of_a_page_keep_the_main_text(spark):
    def page(host: str, text: str) -> tuple[str, str]:
        # Made-up sites with plain elements alone.
        return f"https://{host}.example/", f"<div class='top'>Home</div><div class='text'>{text}</div>"

    pages = [page("many", "Copied story")] * 80 + [page("many", f"Story {i}") for i in range(20)]
    pages += [page("two", "Same story")] * 2
    found = Counter(r.text for r in extract_text(
        spark.createDataFrame(pages, "url string, html string")).collect())
    assert found == {"Copied story": 80, "Home Same story": 2} | {f"Story {i}": 1 for i in range(20)}


def test_names_alone_do_not_remove_the_main_text(spark):
    # Made-up pages.
    pages = [
        ("<div class='content sidebar'><article>Story</article></div><div class='ad'>Buy</div>", "Story"),
        ("<article><div class='entry-header'><h1>Head</h1></div>Story<div class='ad'>Buy</div></article>",
         "Head Story"),
        ("<form id='search'><div>A long story of its own</div></form><div class='ad'>Buy</div>",
         "A long story of its own")]
    found = extract_text(spark.createDataFrame(
        [(f"https://{i}.example/", page, text) for i, (page, text) in enumerate(pages)],
        "url string, html string, want string")).collect()
    assert [r.text for r in found] == [r.want for r in found]


def test_main_text_without_notices_repeated_in_the_article(spark):
    # A made-up site.
    pages = [(f"https://site.example/{i}", f"<article><h1>Head {i}</h1><div class='x1'>Read our terms</div>"
              f"<p>Story {i}</p></article>") for i in range(12)]
    found = extract_text(spark.createDataFrame(pages, "url string, html string")).collect()
    assert {r.text for r in found} == {f"Head {i} Story {i}" for i in range(12)}


def test_broken_markup_hides_no_text(spark):
    # Made-up pages with missing end tags, stray quotes and elements that end themselves.
    story = "A long story"
    pages = [
        (f"<head><title>T</title><body><article>{story}</article>", story),
        (f"<title>T</title><meta charset=utf-8><p>{story}", story),
        (f"<article><svg class='i'/>{story}</article>", story),
        (f"<article><svg><path d='M0'/><svg><text>x</text></svg><text>y</text></svg>{story}</article>", story),
        (f"<article><a title=it's>{story}</a> isn't over</article>", f"{story} isn't over"),
        (f"<article><a title=\"it's\" alt = 'a>b' x=\"1\">{story}</a></article>", story),
        (f"<article><div><button>Go</div><p>{story}</p></article>", story),
        (f"<article><div><select><option>1<option>2</div>{story}</article>", story),
        (f"<article><p>{story}<p>goes on<ul><li>one<li>two</article>", f"{story} goes on one two"),
        (f"<article>1 < 2 {story} <", f"1 < 2 {story} <"),
        (f"<article>{'<div>' * 3000}{story}{' word' * 100_000}", story + " word" * 100_000)]
    found = extract_text(spark.createDataFrame(
        [(f"https://{i}.example/", page, text) for i, (page, text) in enumerate(pages)],
        "url string, html string, want string")).collect()
    for r in found:
        assert r.text == r.want, r.html[:80]


def test_entropies_match_plain_counts(spark):
    chance = random.Random(8)
    # Made-up pages of two sites, copies among them.
    pages = [(f"https://{chance.choice('ab')}.example/", "".join(
        f"<div class='{c}'>{c}{chance.choice('xyz')}</div>" for c in "pqr" if chance.random() < 0.8))
        for _ in range(60)]
    shown = defaultdict(lambda: defaultdict(Counter))
    for host, page in set(pages):
        for name, text in re.findall("class='(.)'>(..)", page):
            shown[host][name][text] += 1
    want = sorted(
        round(1 - sum(n * log(n) for n in texts.values()) / (m * log(m)), 9)
        for names in shown.values() for texts in names.values() for m in [sum(texts.values())])
    rows = spark.createDataFrame(pages, "host string, html string").withColumn("page", F.md5("html"))
    found = node_importance(page_trees(rows)).collect()
    body = Node("body", "", None).path
    assert sorted(round(r.weight, 9) for r in found if r.path != body) == want
