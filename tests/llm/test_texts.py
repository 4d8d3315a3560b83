"""Operators that look at one text at a time, on small rows made up for the tests."""

import os
import time

import pytest
from pyspark.sql import functions as F

from feedstar.llm import html_text, language_id, license_notices, licenses, pii, quality_rules, sentencepiece_fst

ODD = "doc_id long, text string, kind string, _m string"


def odd_rows(spark, *texts):
    """Rows with nulls in every column, a repeated row and columns whose names operators use inside."""
    rows = [(i, t, "x", "y") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, None, None, None), (99, "", None, None)], ODD)


def test_quality_measurements_and_policies(spark):
    phrase = "one two three four five six seven eight"
    text = f"{phrase} nine\n{phrase} ten\n\nsame #line\nsame #line"
    rows = {r.doc_id: r for r in quality_rules.build_ledger(odd_rows(spark, text, "word " * 30)).collect()}
    r = rows[0]
    assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (22, 89, 2, 1, 16)
    assert rows[1].n_repeat_words == 30 and rows[99].n_words == rows[None].n_words == 0
    ledger = quality_rules.build_ledger(odd_rows(spark, text, "word " * 30))
    costs = {r.rule: (r.n_failed, r.n_only_this_rule, r.n_rejected_without) for r in quality_rules.ablate_policy(ledger, "base").collect()}
    assert costs == {"few_words": (2, 2, 3), "repeated_passages": (3, 3, 2)}


def test_repeated_words_equal_a_plain_count():
    words = [b"a", b"b"] * 9 + [b"c"] + [b"a", b"b"] * 5
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(8)}
    assert quality_rules.count_repeated_words(words) == len(covered)


@pytest.mark.parametrize(
    ("text", "spans"),
    [
        ("mail jo.x@a-b.example.com.", [(5, 25, "email")]),
        ("a@b.c@d.e", [(0, 5, "email")]),
        ("at 10.0.0.255 not 10.0.0.256", [(3, 13, "ip")]),
        ("card 4111 1111 1111 1111, not 4111 1111 1111 1112", [(5, 24, "card")]),
        ("call +1 (555) 010-2030 now", [(5, 22, "phone")]),
        ("é jo [at] mail [dot] example [dot] com.", [(2, 38, "email")]),
        ("write to jo at mail dot example dot com", [(9, 39, "email")]),
        ("we looked at the red dot on it at home", []),
        ("plus four four two zero seven nine four six zero", [(0, 48, "phone")]),
        ("host 192 dot 168 dot 10 dot 25", [(5, 30, "ip")]),
        ("+44 dash 20 dash 7946 dash 0958", [(0, 31, "phone")]),
        ("plus 44 20 seven 946 0958", [(0, 25, "phone")]),
        ("write to jo at mail dot nl", [(9, 26, "email")]),
        ("write to jo at mail dot it, or not", [(9, 26, "email")]),
        ("we stayed at home.It was late", []),
        ("ｊｏ＠ｍａｉｌ．ｃｏｍ", [(0, 11, "email")]),
        ("jo@ma\u200bil.com", [(0, 12, "email")]),
        ("plus double four two zero seven nine four six zero", [(0, 50, "phone")]),
        ("ask a at b at home dot com", [(9, 26, "email")]),
        ("", []),
    ],
)
def test_personal_data_spans(text, spans):
    # All identifiers are made up for the test.
    assert [(s, e, pii.KINDS[k]) for s, e, k in pii.find_all(text)[1]] == spans


@pytest.mark.parametrize("pattern", ["a dot ", "1", "1.", "a@b.cd ", "@", "+1 ", "one ", "a at b dot ", "one dot "])
def test_personal_data_in_very_long_texts(pattern):
    text = pattern * (300_000 // len(pattern)) + " x@y.zz"
    started = time.monotonic()
    assert pii.find_all(text)[0][-1] == (len(text) - 6, len(text), pii.EMAIL)
    assert time.monotonic() - started < 10  # about a second; work that grows with the square would take minutes


def test_personal_data_over_odd_rows(spark):
    rows = odd_rows(spark, "a x@y.zz b")
    found = pii.find_personal_data(rows).select("doc_id", pii.describe_spans("found").alias("s")).collect()
    assert sorted((r.doc_id is None, r.doc_id, r.s) for r in found if r.doc_id is not None) == [(False, 0, "email:2:8")] * 2 + [(False, 99, "")]
    assert {r.t for r in rows.select(pii.redacted("text").alias("t")).collect()} == {"a [EMAIL] b", None, ""}


def test_main_text_without_boilerplate(spark):
    page = (
        "<html><head><title>T</title></head><body class='has-sidebar'><header>Site</header><nav><a href='/'>Home</a></nav>"
        "<div class='cookie-notice'>We use cookies</div><article><h1>Head</h1><p>One&nbsp;&amp; <b>t</b>wo.<p>Short."
        "<div class=\"ad\">Buy</div><p>Last</p><section id=comments><p>Nice!</p></section></article>"
        "<script>var t='</p>';</script><footer>&copy; Us</footer></body></html>"
    )
    plain = "<div class=menu><a>Home</a></div><div><p>A long enough first line.</p><p>End.</p></div><div class=footer>F</div>"
    got = html_text.extract_main_text(odd_rows(spark, page, plain), "text", "out").collect()
    assert [r.out for r in got] == ["Head One & two. Short. Last", "A long enough first line. End.", "Head One & two. Short. Last", "", ""]


LONG = "A long sentence of the article that goes on for quite a while, as such sentences do."


def test_a_body_outside_article_elements_beats_teasers():
    page = f"<div><h1>Head</h1><p>{LONG}</p></div><div><article><h2>T</h2><p>Teaser.</p></article><article><p>Other.</p></article></div>"
    assert html_text.main_text(page) == f"Head {LONG}"


@pytest.mark.parametrize("between", ["<ul class=share><li>a<li>b<li>c</ul>", "<div class=ad><p>x<p>y<p>z</div>"])
def test_boilerplate_parts_no_article(between):
    page = f"<div><h1>Head</h1>{between}{f'<p>{LONG}</p>' * 4}{between}<p>Last.</p></div>"
    assert html_text.main_text(page) == " ".join(["Head", *[LONG] * 4, "Last."])


@pytest.mark.parametrize(
    "page",
    [
        "<html><head><title>T</title><meta charset=utf-8><body><p>{}</p></body></html>",
        "<body><svg class='x'/><p>{}</p><svg><text>no</text></svg></body>",
        "<body><form id=page><nav>Menu</nav><p>{}</p></form></body>",
        "<body><p>{}</p><form><p>Your name</p></form></body>",
    ],
)
def test_open_empty_and_wrapping_elements_hide_no_article(page):
    assert html_text.main_text(page.format(LONG)) == LONG


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<div class='post comments-open'><p>{}</p></div>", "{}"),
        ("<div id=widget-content><p>{}</p></div>", "{}"),
        ("<div class=widget><p>{}</p></div>", "{}"),
        ("<div><p>{}</p><p class=share-price>Up.</p><p id=search-engines>Found.</p></div>", "{} Up. Found."),
        ("<div><h1><a href=x>Head</a></h1><p>{}</p><p><a href=y>Read on</a></p></div>", "Head {} Read on"),
        ("<h1><a href=x>Head</a></h1><div><p>{}</p><p>{}</p></div><ul><li><a>More</a></ul>", "Head {} {}"),
        ("<div><p>{}</p></div><div class=site-footer>Us</div><div id='post-comments'><p>Nice!</p></div>", "{}"),
    ],
)
def test_names_and_links_hide_no_article(page, text):
    assert html_text.main_text(page.replace("{}", LONG)) == text.replace("{}", LONG)


@pytest.mark.parametrize("pattern", ['<a "', "<svg>", "<!-", "<a b='", "<div>", "< ", "<svg x='1' ", "<p>a</p>"])
def test_main_text_of_very_long_pages(pattern):
    started = time.monotonic()
    assert html_text.main_text(f"<p>{LONG}</p>" + pattern * (300_000 // len(pattern))).startswith(LONG)
    assert time.monotonic() - started < 10  # about a second; work that grows with the square would take minutes


def test_license_notices(spark):
    text = "Intro. Released under\nthe MIT License. More text. Released under the MIT License! Licensed under the Apache Licence, Version 2.0."
    (row,) = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert [(n.license, text[n.start : n.end]) for n in row.notices] == [
        ("MIT", "Released under\nthe MIT License"),
        ("MIT", "Released under the MIT License"),
        ("Apache-2.0", "Licensed under the Apache Licence, Version 2.0"),
    ]
    assert [len(r.notices) for r in licenses.scan_licenses(odd_rows(spark, "the under license")).collect()] == [0] * 4


@pytest.mark.parametrize(
    ("text", "license_id"),
    [
        ("Released under the BSD License.", "LicenseRef-BSD"),
        ("Released under the 3-Clause BSD License.", "BSD-3-Clause"),
        ("Licensed under CC BY 4.0.", "CC-BY-4.0"),
        ("Licensed under CC BY-SA 4.0.", "CC-BY-SA-4.0"),
        ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        ("This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported License.", "CC-BY-NC-SA-3.0"),
        ("This work is licensed under the GNU General Public License, version 2.", "GPL-2.0"),
        ("This work is licensed under the GNU Lesser General Public License, version 2.1.", "LGPL-2.1"),
        ("Licensed under the Apache License v2", "Apache-2.0"),
        (
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as "
            "published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
            "GPL-3.0",
        ),
    ],
)
def test_licenses_worded_alike_are_told_apart(text, license_id):
    scanner = licenses.NoticeScanner(license_notices.known_notices(), licenses.MIN_COVERAGE)
    assert [n[2] for n in scanner.scan(f"Some words before. {text} Some words after.")] == [license_id]


def test_full_license_texts_are_found_whole():
    notices = license_notices.known_notices()
    scanner = licenses.NoticeScanner(notices, licenses.MIN_COVERAGE)
    for license_id, text, _ in notices[-1 - len(license_notices.TEXT_MARKS) :]:
        ((start, end, found, coverage),) = scanner.scan(f"Some words before. {text} Some words after.")
        assert (found, coverage) == (license_id, 1) and end - start > 0.98 * len(text.strip())


def test_alignment_is_a_common_subsequence():
    a, b = "x a b c d a y".split(), "a b q c c d z a y".split()
    pairs = licenses.align(a, b)
    assert all(a[i] == b[j] for i, j in pairs) and pairs == sorted(pairs) and len({j for _, j in pairs}) == len(pairs) == 6


def test_languages_on_held_out_texts(spark):
    words = {"xx": ["ka", "lo", "mira", "tok"], "yy": ["schu", "wen", "ibt", "greu"]}
    rows = [(i, " ".join(words[l][(i * k) % 4] for k in range(1, 12)), l) for i in range(60) for l in words]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_languages(docs.where("doc_id < 40"), max_rows=40)
    tested = docs.where("doc_id >= 40").select("lang", language_id.predictor(model)("text").alias("p"))
    assert tested.where("lang != p.lang_pred or p.score < 0.5").count() == 0
    assert model.predict([None, "", "12 !?", "½ ² Ⅷ"])[0] == ["und"] * 4
    assert language_id.fit_languages(docs.where("false")).predict(["text"])[0] == ["und"]


def test_pieces_equal_the_library(spark):
    library = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    with open(path, "rb") as file:
        model = file.read()
    texts = ["Hello  world, it's (fine).", " " * 40 + "x", "日本語 💩\n\ttab", "aaaaaaaaaaaaa", "www.example.com/a?b=c==--", "Straße über été"]
    reference = library.SentencePieceProcessor(model_file=path)
    encoded = sentencepiece_fst.encode_documents(odd_rows(spark, *texts), model)
    got = {r.doc_id: r for r in encoded.collect()}
    assert [list(got[i].piece_ids) for i in range(len(texts))] == [reference.encode(t) for t in texts]
    assert got[None].piece_ids is None and got[99].piece_ids == [] and all(r.restored for r in got.values())
    decoded = sentencepiece_fst.decode_documents(encoded, model).where(F.col("doc_id") < 99)
    assert {r.doc_id: r.text for r in decoded.collect()} == dict(enumerate(texts))
