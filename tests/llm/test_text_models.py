"""Language identification, page text, language model and surrogates."""

from __future__ import annotations

import collections
import math
import os
import random
import re
import resource

import pytest
from pyspark.sql import functions as F

from paylens.llm import html_text, language_id, surrogates


def test_long_texts_take_bounded_memory():
    """Pieces of a text add up to its vector; a script of very many letters needs no more memory."""
    draw = random.Random(3)
    text = "".join(chr(draw.randint(0x4E00, 0x9FFF)) for _ in range(600_000))
    before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
    language_id.text_vectors([text])
    assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 400_000
    words = "the quick brown fox jumps over the lazy dog " * 20_000
    (whole, half), _ = language_id.text_vectors([words, words[: len(words) // 2]])
    assert whole @ half / (whole @ whole * (half @ half)) ** 0.5 > 0.9999


@pytest.fixture(scope="module")
def corpus(spark):
    return spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))


def test_held_out_languages(spark, corpus, documents):
    prototypes = language_id.learn(corpus.where(~language_id.held_out()))
    found = language_id.predict(corpus.where(language_id.held_out()), prototypes).join(corpus, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95
    odd = documents([(1, None), (2, ""), (3, "12 !?"), (4, "the and of that with"), (5, "🤔 🦀")])
    got = {r.doc_id: (r.lang_pred, r.score > 0) for r in language_id.predict(odd, prototypes).collect()}
    assert got == {1: ("und", False), 2: ("und", False), 3: ("und", False), 4: ("en", True), 5: ("und", False)}
    assert [r.doc_id for r in language_id.keep_identified(odd, prototypes).collect()] == [4]
    labelled = odd.withColumn("lang", F.when(F.col("doc_id") == 4, None).otherwise("xx"))
    kept = language_id.keep_identified(labelled, prototypes)
    assert [(r.doc_id, r.lang, r._row) for r in kept.collect()] == [(4, "en", 2)] and kept.columns == labelled.columns
    unlabelled = language_id.learn(odd.withColumn("lang", F.lit(None).cast("string")))
    assert [r.doc_id for r in language_id.keep_identified(odd, unlabelled).collect()] == [4]
    assert language_id.learn(documents([]).withColumn("lang", F.lit("en"))) == {}
    assert {r.lang_pred for r in language_id.predict(odd, {}).collect()} == {"und"}


def test_page_text(spark):
    # Made-up pages.
    pages = [
        (1, "<nav><a href=/>Home</a></nav><article><h1>Tea &amp;\n milk</h1><p>Short.<p>It is <b>bold</b>ly<br>told.</p>"
            "<div class='share'>Send this to a friend</div></article><footer>All rights</footer><script>x='</p>'</script>"),
        (2, None), (3, ""), (4, "<div class=cookie-notice><p>We use cookies on this site for many good reasons</p></div>"),
    ]
    table = spark.createDataFrame([(n, p, "old") for n, p in pages], "page_id long, html string, text string")
    got = {r.page_id: r.text for r in html_text.extract_text(table).collect()}
    assert got == {1: "Tea & milk\nShort.\nIt is boldly told.", 2: "", 3: "", 4: ""}


def test_pages_named_after_their_furniture(spark):
    # Made-up pages.
    story = "The ferry left the old harbour at noon and reached the island before the rain began to fall. " * 3
    text = f"<h1>A trip to the old island</h1><p>{story}</p><p>{story}</p>"
    side = "<div class=sidebar><p>Read our other stories about boats and harbours</p></div>"
    talk = f"<div id=comments><article class=comment><p>{story}</p></article></div>"
    pages = [
        f"<body class='single no-sidebar'>{text}{side}</body>", f"<body><article class='post comments-open'>{text}</article>{side}{talk}</body>",
        f"<div class='site has-sidebar'><nav><a href=/>Home</a></nav>{text}{side}{talk}</div>", f"<form id=page>{text}{side}</form>",
        f"<div class='site comments-open'>{text}{side}</div>",
    ]
    found = html_text.extract_text(spark.createDataFrame(list(enumerate(pages)), "page_id long, html string")).collect()
    assert {r.page_id: r.text for r in found} == dict.fromkeys(range(5), f"A trip to the old island\n{story.strip()}\n{story.strip()}")


def test_surrogates(documents):
    # Made-up personal data.
    text = "Mrs Anna Berg, jo.b@mail.example.com, +1 (555) 123-4567, 10.0.0.1, card 4111 1111 1111 1111."
    rows = [(1, text), (2, "Again: jo.b@mail.example.com"), (3, None), (4, "nothing here"), (5, "a" * 100_000)]
    got = {r.doc_id: r for r in surrogates.replace_personal_data(documents(rows), "key").collect()}
    assert [e.kind for e in got[1].entities] == ["name", "email", "phone", "ip", "card"]
    for entity in got[1].entities:
        old = text[entity.start : entity.start + entity.length]
        assert old not in got[1].text and entity.surrogate in got[1].text
    name, email, _, _, card = got[1].entities
    assert name.surrogate.split(" ")[1].lower() in surrogates.FEMALE_NAMES
    assert surrogates.passes_card_check(card.surrogate.replace(" ", ""))
    assert got[2].text == "Again: " + email.surrogate
    assert (got[3].text, got[4].text, got[5].text) == ("", "nothing here", "a" * 100_000)
    make = surrogates.Surrogates(b"key").replace
    assert len({make("card", f"411111111111{n:04}") for n in range(2000)}) == 2000


def test_names_change_under_every_key():
    """No known name stays, and none becomes the surrogate of two."""
    for n in range(300):
        make = surrogates.Surrogates(f"key {n}".encode()).name
        for names in surrogates.NAME_LISTS.values():
            found = [make(name) for name in names]
            assert sorted(found) == sorted(names) and not any(map(str.__eq__, found, names))
    made_up = [f"Name{chr(97 + a)}{chr(97 + b)}" for a in range(26) for b in range(26)]
    found = list(map(surrogates.Surrogates(b"key").name, made_up))
    assert len(set(found)) == len(made_up) and not any(map(str.__eq__, found, made_up))


def test_order_numbers_are_no_cards():
    # Made-up numbers: the first is a valid card number, the others fail its checksum.
    text = "4111111111111111 4111111111111112 1700000000001"
    assert [e["start"] for e in surrogates.Surrogates(b"key").apply(text)[1]] == [0]


def test_national_phone_numbers():
    # Made-up numbers.
    phones = ["555-123-4567", "020 7946 0958", "1-800-555-0199", "030/1234567", "01 23 45 67 89", "612 34 56 78", "555.123.4567", "(020) 7946 0958"]
    others = ["01.02.2023 10:30", "912 345 678", "2023-01-02", "0.1234567891", "1999-2000", "05/06/2024"]
    text = "; ".join(phones + others)
    found, entities = surrogates.Surrogates(b"key").apply(text)
    assert [text[e["start"] :][: e["length"]] for e in entities] == phones and {e["kind"] for e in entities} == {"phone"}
    assert found.endswith("; ".join(others)) and not any(p in found for p in phones)
    assert [e["kind"] for e in surrogates.Surrogates(b"key").apply(found)[1]] == ["phone"] * len(phones)


def test_all_mentions_of_a_name_agree():
    # Made-up people.
    text = "Anna Berg came. Mrs Anna Berg's son met Dr. J. Kowal; BERG and Kowal left for the berg. Mr and Mrs Lund-Holm saw Lund-Holm."
    found, entities = surrogates.Surrogates(b"key").apply(text)
    make = surrogates.Surrogates(b"key").name
    anna, berg, kowal, lund = map(make, ["Anna", "Berg", "Kowal", "Lund-Holm"])
    assert found == (
        f"{anna} {berg} came. Mrs {anna} {berg}'s son met Dr. {make('J.')} {kowal}; {berg.upper()} and {kowal} left for the berg. "
        f"Mr and Mrs {lund} saw {lund}."
    )


WHOLE_PAGES = [
    # made-up pages, each with all of its main text
    ("<html><head><title>x</title><body><article><h1>Rain</h1><p>It rained all day long.</p></article>", "Rain\nIt rained all day long."),
    ("<article><h1>A</h1><p>one two</p><video-player>play</video-player><p>three four</p><svg/><p>five six</p></article>", "A\none two\nplay\nthree four\nfive six"),
    ('<article><h1>A</h1><p class="search-results">one two</p><p id="notice-period">three four</p><p class="ad">Buy!</p></article>', "A\none two\nthree four"),
    ("<article><p>Let <math><mi>x</mi><mo>=</mo><mn>2</mn></math> be</p></article>", "Let x=2 be"),
    ("<h1>News</h1><p>Rain today.</p><p>Sun tomorrow.</p>", "News\nRain today.\nSun tomorrow."),
    ("<article><p>one two</p><div><select><option>a<option>b</div><p>three four</p><svg><text>no</text></svg></article>", "one two\nthree four"),
    ("<article><h1>A</h1><p>" + "word " * 60 + "</p></article><div class='comments'><p>" + "chatter " * 900 + "</p></div>", "A\n" + ("word " * 60).strip()),
    ("<article>" + "<p>very long page</p>" * 20_000 + "</article>", "\n".join(["very long page"] * 20_000)),
]


def test_no_main_text_is_lost(spark):
    rows = [(n, page) for n, (page, _) in enumerate(WHOLE_PAGES)] + [(0, WHOLE_PAGES[0][0]), (90, None), (91, "")]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id long, html string"))
    expected = [(n, text) for n, (_, text) in enumerate(WHOLE_PAGES)] + [(0, WHOLE_PAGES[0][1]), (90, ""), (91, "")]
    assert sorted((r.page_id, r.text) for r in found.collect()) == sorted(expected)
    assert html_text.extract_text(spark.createDataFrame([], "page_id long, html string")).count() == 0
