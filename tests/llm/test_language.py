"""Languages of pages: held-out accuracy, and what each clue adds."""

import random
import time

from tickertape.llm.language import fit_trigrams, identify_languages

SYLLABLES = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["schr", "eng", "ich", "ung"], "cc": ["eau", "que", "oi", "ment"]}


def sentence(r, lang, n=12):
    """Invented words of an invented language."""
    return " ".join("".join(r.choices(SYLLABLES[lang], k=3)) for _ in range(n))


def test_pages(spark):
    r = random.Random(1)
    docs = spark.createDataFrame([(i, sentence(r, lang, 60), lang) for i, lang in enumerate("aa bb cc".split() * 40)] + [(999, None, "aa"), (1000, "x", None)], "doc_id long, text string, lang string")
    model = fit_trigrams(docs, docs.select("doc_id", "lang"))
    assert model[0] == ["aa", "bb", "cc"]
    rows, want = [], []
    for i in range(300):
        lang = r.choice("aa bb cc".split())
        want.append(lang)
        rows.append((i, f"https://www.{lang}{i % 9}.example.{lang}/p?x=1", f'<html lang="{lang}-X"><script>{sentence(r, "aa", 99)}</script><p>{sentence(r, lang)}</p>', "x"))
    odd = [
        (300, "http://bb1.example.bb/", None, "x"),  # host only
        (301, None, '<HTML dir=ltr LANG=cc><p></p>', "x"),  # markup only
        (302, None, None, "x"),
        (303, "no address", "", "x"),
        (None, "//aa1.example.aa", sentence(r, "bb", 50_000), "x"),  # long text against its host
    ]
    out = identify_languages(spark.createDataFrame(rows + odd, "page_id long, url string, html string, lang string"), *model).collect()
    got = {x["page_id"]: x["lang"] for x in out}
    assert len(out) == 305 and [got[i] for i in range(300)] == want
    assert (got[300], got[301], got[None]) == ("bb", "cc", "bb")
    assert got[302] == got[303] is not None


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    pages = spark.createDataFrame([(1, "http://a.b", "x")], "page_id long, url string, html string")
    assert identify_languages(pages, *fit_trigrams(docs, docs.select("doc_id", "lang"))).first()["lang"] is None
    assert identify_languages(pages.limit(0), *fit_trigrams(docs, docs.select("doc_id", "lang"))).count() == 0


def test_time_grows_with_the_page(spark):
    """Pages of 5 MB whose tags and comments are never closed, made up for the test."""
    r = random.Random(2)
    docs = spark.createDataFrame([(i, sentence(r, lang, 60), lang) for i, lang in enumerate("aa bb".split() * 9)], "doc_id long, text string, lang string")
    opened = spark.createDataFrame([(i, x) for i, x in enumerate(["<!--", "<script>", "<p ", "<html ", "&a", "</script ", "<"])], "page_id long, opened string")
    pages = opened.selectExpr("page_id", "concat('//', repeat('a', 100000), '.bb') as url", "concat('<p>schreng</p>', repeat(opened, 5000000 div length(opened))) as html")
    model = fit_trigrams(docs, docs.select("doc_id", "lang"))
    began = time.monotonic()
    assert len(identify_languages(pages, *model).select("page_id", "lang").collect()) == 7
    assert time.monotonic() - began < 120
