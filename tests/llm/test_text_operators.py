"""Tokens, licences, languages, page text and near copies on small made-up rows, odd ones included."""

from __future__ import annotations

import hashlib
import itertools
import os
import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from tillroll.llm import bpe, html_text, language, licences, minhash

SCHEMA = "doc_id long, text string, lang string, source string, kept string, lang_pred string, token_ids string, label int"


def documents(spark, texts, langs=None):
    """Rows whose extra columns bear names that the operators use themselves."""
    rows = [(n, text, langs[n] if langs else None, "s", "x", "x", "x", 1) for n, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", " ", "a", "  two  spaces \n\n end  ", "it's 12½ ▁<unk> 漢字🙂\x00\x1c x", "word " * 30000, "x" * 100000, "same", "same"]


def test_tokens_equal_those_of_the_reference_encoder_and_decode(spark):
    tokens = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE))
    exact = tiktoken.Encoding("exact", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks={t: n for n, t in enumerate(tokens)}, special_tokens={})
    coded = bpe.decode_documents(bpe.encode_documents(documents(spark, ODD), bpe.vocabulary(spark)), bpe.vocabulary(spark))
    for row in coded.collect():
        assert bpe.token_list(row.token_ids) == exact.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()
    digest = bpe.token_digests(documents(spark, ["same"]), bpe.vocabulary(spark)).first()
    assert digest.decoded_sha256 == hashlib.sha256(b"same").hexdigest()


def test_licence_places_equal_a_word_by_word_search(spark):
    texts = ODD + ["MIT-License, the mit license", "GNU General Public\nLicense v3 apache license", "Licensed under CC BY-NC 4.0.",
                   licences.NOTICES[0][1], "general public", "xmit license"]
    for row in licences.licence_report(documents(spark, texts)).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), texts[row.doc_id] or ""))
        places = [(n, label) for phrase, label in licences.PHRASES.items() for n in range(len(words))
                  if words[n:n + len(phrase.split())] == phrase.split()]
        assert (row.n_words, row.n_base) == (len(words), len(places))
        assert row.first_word == min(places, default=(None,))[0] and row.last_word == max(places, default=(None,))[0]
        assert row.base_labels == ",".join(sorted({label for _, label in places}))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) | {""}
    labels = {row.doc_id: row.labels for row in licences.licence_report(documents(spark, texts)).collect()}
    assert (labels[12], labels[13], labels[14]) == ("cc-by-nc", "mit", "")


def test_licence_notices_and_their_spans(spark):
    full = dict(licences.standard_notices()[len(licences.NOTICES):])
    notices = {
        "cc-by": "Licensed under CC BY 4.0", "cc-by-nc": "Licensed under CC BY-NC 4.0", "cc-by-nc-sa": "Licensed under CC BY-NC-SA 4.0",
        "isc": full["isc"], "unlicense": full["unlicense"], "cc0": full["cc0"], "mit": full["mit"], "bsd": full["bsd"],
    }
    docs = documents(spark, [f"Some words first. {text} And some after." for text in notices.values()])
    assert [row.labels for row in licences.licence_report(docs).orderBy("doc_id").collect()] == list(notices)
    twice = documents(spark, ["one two Licensed under CC BY 4.0 three. Licensed under CC BY 4.0"])
    spans = [(c.first, c.last, c.share) for c in licences.scan_documents(twice).first().covered if c.label == "cc-by" and c.share == 1]
    assert spans == [(2, 7, 1.0), (9, 14, 1.0)]


def test_languages_of_held_out_texts(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    found = language.language_report(docs).filter("held_out").join(docs.select("doc_id", "lang"), "doc_id").filter("lang IS NOT NULL").collect()
    assert sum(row.lang == row.lang_pred for row in found) >= 0.97 * len(found) > 0


def test_a_hundred_languages(spark):
    """Made-up languages, each with a dozen syllables of its own."""
    rng = np.random.default_rng(6)
    syllables = ["".join(pair) for pair in itertools.product("bcdfghjklmnprstvwz", "aeiouäöü")]
    tongues = {f"l{n:02d}": rng.choice(syllables, 12, replace=False) for n in range(100)}
    texts = [(" ".join("".join(rng.choice(own, 2)) for _ in range(120)), name) for name, own in tongues.items() for _ in range(12)]
    docs = documents(spark, [text for text, _ in texts], [name for _, name in texts])
    found = language.language_report(docs).filter("held_out").join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert sum(row.lang == row.lang_pred for row in found) >= 0.95 * len(found) > 0
    assert len(language.train(docs).languages) == 100
    assert sorted(map(str, language.language_report(docs).collect())) == sorted(map(str, language.language_report(docs.repartition(9)).collect()))


def test_languages_of_odd_rows(spark):
    texts = ODD + ["der die das und", "the and of that"] * 20
    found = language.language_report(documents(spark, texts, [None] * 10 + ["de", "en"] * 20)).collect()
    assert {row.doc_id for row in found if row.lang_pred == "und"} == {0, 1, 2}
    assert all(0 <= row.score <= 1 for row in found)
    assert all(row.lang_pred == ("de", "en")[row.doc_id % 2] for row in found if row.doc_id >= 10)
    assert {row.lang_pred for row in language.language_report(documents(spark, ODD)).collect()} == {"und"}


def test_unlabelled_documents_stay_in_the_corpus(spark):
    docs = documents(spark, ODD)
    kept = corpus_pipeline.identified_language(spark, docs, "").collect()
    assert sorted(row.doc_id for row in kept) == [3, 4, 5, 6, 7, 8, 9]
    assert {row.lang for row in kept} == {None}


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<nav>menu</nav><footer>f</footer>", ""),
    ("<nav><li>menu</nav><article><h1>T &amp; t</h1><p>one\n two<p><b>b<br>c</p><div class='ad'>buy</div><p>.</article><footer>f", "T & t\n\none two\n\nb c\n\n."),
    ("<head><title>t</title><body><p>No end tag of the head.", "No end tag of the head."),
    ("<script>var t='<p>';</script><div>A long enough text of an article.</div><div id=comments>me too</div>", "A long enough text of an article."),
])
def test_page_text(spark, html, text):
    pages = spark.createDataFrame([(1, "u", html, "extra")], "page_id long, url string, html string, text string")
    row = html_text.extract_pages(pages).first()
    assert (row.text, row.n_chars) == (text, len(text))


def paragraphs(*texts):
    return "".join(f"<p>{text}</p>" for text in texts)


def test_page_text_keeps_short_paragraphs_beside_long_ones():
    long, short, said = "long " * 1999 + "long.", "short " * 49 + "short.", "said " * 23 + "said."
    for blocks in ([long, *[short] * 10], [long[:1500].strip(), *[said] * 8, long[:1500].strip(), "The end.", "A. Writer"]):
        assert html_text.main_text(f"<nav>menu</nav><div>{paragraphs(*blocks)}</div>") == "\n\n".join(blocks)


@pytest.mark.parametrize("wrapper", [
    'div class="layout has-sidebar"', 'div class="elementor-widget-container"', 'div class="sidebar"', 'form id="search"', "nav",
])
def test_page_text_survives_its_wrapper(wrapper):
    tag, story = wrapper.split()[0], ["A title", "The story " * 20 + "ends."]
    inner = f"<article>{paragraphs(*story)}</article>"
    for body in [inner, f"<main>{paragraphs(*story)}</main>"] + [paragraphs(*story)] * (tag != "nav"):
        page = f'<{wrapper}>{body}<div class="ad">buy</div></{tag}><div class="comments">{paragraphs("No! " * 99)}</div>'
        assert html_text.main_text(page) == "\n\n".join(story)


@pytest.mark.parametrize("beside", [
    '<article class="comment">{}</article>', '<article class="ad">{}</article>', '<div class="comment-body">{}</div>',
    '<div class="user-comments">{}</div>', '<div class="newsletter-box">{}</div>'])
def test_page_text_leaves_out_comments_and_adverts_by_name(beside):
    story, other = ["Headline", "A long first paragraph. " * 9, "A second one. " * 9], paragraphs("Not part of it. " * 5, "Nor this.")
    expected = "\n\n".join(block.strip() for block in story)
    inside = f"<article><h1>{story[0]}</h1>{paragraphs(*story[1:])}{beside.format(other)}</article>"
    outside = f"<main><h1>{story[0]}</h1>{paragraphs(*story[1:])}</main>{beside.format(other)}"
    within = f"<main><h1>{story[0]}</h1>{paragraphs(*story[1:])}{beside.format(other)}</main>"
    assert [html_text.main_text(page) for page in (inside, outside, within)] == [expected] * 3
    wrapped = f'<div class="post comments-open has-ads"><h1>{story[0]}</h1>{paragraphs(*story[1:])}</div>'
    assert html_text.main_text(wrapped) == expected


def test_page_text_without_marks_starts_at_its_headline_and_ends_before_the_copyright():
    story = ["Headline", "A long first paragraph. " * 9, "Short.", "A last one. " * 9]
    page = f"<div>My Site</div><h1>{story[0]}</h1>{paragraphs(*story[1:])}<div>© 2024 My Site</div>"
    assert html_text.main_text(page) == "\n\n".join(block.strip() for block in story)
    shared = "<ul class='share'>" + "<li>x</li>" * 5 + "</ul>"
    page = f"<article><h1>{story[0]}</h1><nav>{shared}</nav>{paragraphs(*story[1:])}</article>"
    assert html_text.main_text(page) == "\n\n".join(block.strip() for block in story)


def test_page_text_finds_a_story_beside_a_marked_teaser():
    story, menu = ["The story " * 20 + "goes on."] * 4, "<nav><p>a<p>b<p>c<p>d</nav>"
    page = f"<div>{paragraphs(*story)}</div>{menu}<article>{paragraphs('Read this too')}</article>"
    assert html_text.main_text(page) == "\n\n".join(story)
    page = f"<p>Skip to the text</p><article>{paragraphs(*story)}</article><p>Top of page</p>"
    assert html_text.main_text(page) == "\n\n".join(story)


def components(texts, width, percent):
    sets = {}
    for n, text in enumerate(texts):
        words = (text or "").encode().lower().split()
        sets[n] = {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    group = {n: n for n in sets}
    for a in sets:
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {n: low if g == high else g for n, g in group.items()}
    return group, {n: len(s) for n, s in sets.items()}


def test_near_copies_equal_a_comparison_of_all_pairs(spark):
    base = [f"w{n}" for n in range(60)]
    chain = [" ".join(base[:n] + [f"new{n}"] + base[n + 1:]) for n in range(0, 60, 2)]
    texts = ODD + chain + [" ".join(base), " ".join(base).upper(), "w1 w2", "W1\tw2", "w2 w1"]
    for near in (minhash.Similarity(3, 85), minhash.Similarity(), minhash.Similarity(3, 85, block=20_000)):
        group, sizes = components(texts, near.width, near.percent)
        found = minhash.near_duplicates(documents(spark, texts), near).collect()
        assert {row.doc_id: row.component_id for row in found} == group
        assert {row.doc_id: row.n_shingles for row in found} == sizes
        assert all(row.kept == (row.doc_id == row.component_id) for row in found)


def test_empty_tables(spark):
    none = documents(spark, ["x"]).limit(0)
    assert minhash.near_duplicates(none).count() == 0
    assert bpe.token_digests(none, bpe.vocabulary(spark)).count() == 0
    assert licences.licence_report(none).count() == 0
    assert language.language_report(none).count() == 0
