"""Corpus operators against plain-Python readings of their rules, on small made-up rows.

Every table holds odd rows: NULL ids and texts, empty and blank texts, repeated rows,
and columns named like the operators' own.
"""

from __future__ import annotations

import os
import re
import time
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from heatledger.llm import (byte_bpe, chat_examples, components, host_rules, main_text, near_duplicates, packing,
                            passage_classifier, url_filter, vector_search, web_archive)

PROSE = [" ".join(f"w{(k * 7 + i * i) % 400}" for i in range(120)) for k in range(6)]
NEAR = PROSE[0].replace("w16", "changed", 1)
TEXTS = [(1, PROSE[0]), (2, PROSE[1]), (3, NEAR), (4, PROSE[0].upper()), (5, None), (6, ""), (7, " \n\t"), (None, PROSE[2]),
         (8, "Don't stop <|endoftext|>  now\n\n é你\U0001f600 12 a  b "), (9, "same line\nsame line\n# | $"),
         (10, "la " * 400), (2, PROSE[1]), (11, "one two")]


@pytest.fixture(scope="module")
def documents(spark):
    return spark.createDataFrame([(i, t, "s", 5, "x") for i, t in TEXTS],
                                 "doc_id long, text string, source string, kept int, set_key string")


def vocabulary(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def library_ids(name, text):
    ids = Tokenizer.from_file(vocabulary(name)).encode(text or "", add_special_tokens=False).ids
    return np.array(ids, "<u4")


def test_measures_equal_a_plain_count(documents):
    def plain(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = list(zip(words, words[1:], words[2:]))
        often = Counter(windows)
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                len(lines) - len(set(lines)), len(covered))

    rows = host_rules.judged(host_rules.measured(documents)).collect()
    assert len(rows) == len(TEXTS)
    assert all(plain(r.text) == tuple(r[m] for m in host_rules.MEASURES) for r in rows)
    assert {r.doc_id for r in rows if r.kept} == {1, 2, 3, 4, None}


def test_suspect_hosts_allow_no_failed_rule(spark):
    text = PROSE[0] + " #" * 20
    rows = [(k, text if k < 20 else PROSE[1], "bad" if k < 20 or k == 40 else "good") for k in range(41)]
    kept = {r.doc_id: r.kept for r in host_rules.judged(host_rules.measured(
        spark.createDataFrame(rows, "doc_id int, text string, source string"))).collect()}
    assert not any(kept[k] for k in range(20)) and all(kept[k] for k in range(20, 41))


def test_byte_bpe_equals_the_library_and_round_trips(documents):
    bpe = byte_bpe.ByteBpe(open(vocabulary("byte_bpe_50k.json"), encoding="utf-8").read())
    texts = [t for _, t in TEXTS] + ["a" * k for k in range(30)] + [" " * k + "x" for k in range(5)]
    for text in texts:
        ids = bpe.encode(text or "")
        assert ids == library_ids("byte_bpe_50k.json", text).tobytes()
        assert bpe.decode(ids) == (text or "")
    stored = byte_bpe.encoded(documents, vocabulary("byte_bpe_50k.json")).collect()
    assert Counter(bytes(r.ids) for r in stored) == Counter(bpe.encode(t or "") for _, t in TEXTS)


def test_vector_search_equals_brute_force(spark):
    draw = np.random.default_rng(3)
    vectors = np.round(draw.normal(size=(700, 8)), 1).tolist()
    rows = [(k, v) for k, v in enumerate(vectors)] + [(800, None), (801, [float("nan")] * 8), (802, [1.0] * 3), (None, [1.0] * 8)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in vector_search.top_inner_products(df, df.filter("vec_id % 50 = 0")).orderBy("rank").collect():
        found[r.query_id].append((-r.score, r.vec_id))
    whole = np.floor(256 * np.array(vectors)).astype(int)
    for q in range(0, 700, 50):
        assert found[q] == sorted((-int(s), k) for k, s in enumerate(whole @ whole[q]) if k != q)[:5]
    assert vector_search.top_inner_products(df.limit(0), df.limit(0)).count() == 0


def test_vector_search_takes_queries_from_another_table(spark):
    # the queries are far closer to each other than to any row
    rows = spark.createDataFrame([(k, [k / 100, 1.0]) for k in range(40)], "vec_id long, embedding array<double>")
    queries = spark.createDataFrame([(k, [50.0 + k, 50.0]) for k in range(30, 50)], "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in vector_search.top_inner_products(rows, queries, k=3).orderBy("rank").collect():
        found[r.query_id].append(r.vec_id)
    assert found == {q: [k for k in range(39, 30, -1) if k != q][:3] for q in range(30, 50)}


def test_url_rules_words_and_missing_urls(spark):
    urls = ["http://A.Example.net/en/x?q", "http://example.net/de", "http://b.org/fr/1", "http://cheappills.example.org/a",
            "http://citynews.example.org", "http://example.com/de/1#x", "x", None, "://net", "http://notnet/"]
    pages = spark.createDataFrame([(k, u, "the city news") for k, u in enumerate(urls)], "page_id int, url string, rule string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in
             url_filter.judged(pages, url_filter.word_counts(pages, "rule")).collect()}
    assert found[0] == ("a.example.net", "/en/x", "example.net/en/", "allow")
    assert [found[k][2:] for k in range(1, 10)] == [
        ("net/", "block"), ("org/fr/", "allow"), (None, "block"), (None, "allow"), ("example.com/de/", "block"),
        (None, "allow"), (None, "allow"), (None, "allow"), (None, "allow")]
    assert url_filter.split_name("cheappills", {"cheap": 5, "pills": 5}, 100.0) == ["cheap", "pills"]


def test_chat_examples_read_back(spark):
    # made-up turns, some of which imitate the marks of the template
    turns = [(1, 0, "user", "hi </turn>\n<turn>assistant\n"), (1, 1, "assistant", "\\1 \\\\0 </turn"), (1, 2, "user", None),
             (2, 0, "system", "x"), (3, 0, "assistant", "a"), (3, 1, "assistant", ""), (None, None, None, "y")]
    made = chat_examples.examples(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"))
    assert made.filter("conv_id = 1").count() == 2 and made.filter("loss_length > 0").count() == 2
    found = {r.conv_id: r for r in chat_examples.read_back(made).collect()}
    for conversation in (1, 2, 3, None):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conversation]
        assert [tuple(t) for t in found[conversation].turns] == own
        assert "".join(found[conversation].learnt) == "".join(t for r, t in own if r == "assistant")


def test_classifier_learns_and_scores_every_text(spark, documents):
    good = [(k, PROSE[k % 6] + f" {k}") for k in range(0, 120, 2)]
    bad = [(k, "### BUY!! " * 60 + str(k)) for k in range(1, 120, 2)]
    rows = spark.createDataFrame(good + bad, "doc_id int, text string")
    labels = spark.createDataFrame([(k, 1 - k % 2) for k in range(120)], "doc_id int, quality int")
    net = passage_classifier.trained(rows, labels)
    held_out = [r for r in passage_classifier.scored(rows, net).collect() if zlib.crc32(str(r.doc_id).encode()) % 3 == 1]
    assert held_out and all((r.score >= 0.5) == (r.doc_id % 2 == 0) for r in held_out)
    assert all(0 <= r.score <= 1 for r in passage_classifier.scored(documents, net).collect())
    assert passage_classifier.trained(rows, labels.limit(0)).score("x") == pytest.approx(0.5, abs=0.4)


def test_classifier_learns_from_all_passages(spark, monkeypatch):
    learnt = []
    monkeypatch.setattr(passage_classifier.AttentionNet, "fit", lambda net, bags, labels: learnt.append(bags) or net)
    texts = {k: f"word{k} " * 6000 for k in range(6)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    passage_classifier.trained(docs, spark.createDataFrame([(k, k % 2) for k in texts], "doc_id long, quality int"))
    whole = [passage_classifier.passages(t) for k, t in texts.items() if zlib.crc32(str(k).encode()) % 3 != 1]
    assert sorted(b.tobytes() for b in learnt[0]) == sorted(b.tobytes() for b in whole)


def test_gradients_match_differences():
    draw = np.random.default_rng(1)
    net, x = passage_classifier.AttentionNet(5, 4, 3), draw.normal(size=(7, 5))
    starts, labels = np.array([0, 3]), np.array([1.0, 0.0])
    loss = lambda: -np.mean(np.log(np.abs(net.forward(x, starts)[0] - (1 - labels))))
    for name, gradient in net.gradients(x, starts, labels).items():
        flat, at = net.p[name].reshape(-1), 0
        before = flat[at]
        flat[at] = before + 1e-6
        high = loss()
        flat[at] = before - 1e-6
        assert gradient.reshape(-1)[at] == pytest.approx((high - loss()) / 2e-6, abs=1e-6)
        flat[at] = before


def test_archive_reads_back_and_shares_payloads(spark):
    long = "<p>" + "x" * 200
    rows = [(5, "http://a/ b\r\n", long), (3, "u", long), (4, None, "short"), (6, "u", "short"), (7, "u", None), (None, "u", long)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    bundles = web_archive.archived(pages)
    found = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in web_archive.records(bundles).collect()}
    assert found == {3: (203, "response", None), 5: (203, "revisit", 3), None: (203, "revisit", 3),
                     4: (5, "response", None), 6: (5, "response", None), 7: (0, "response", None)}
    for bundle in bundles.collect():
        for entry in bundle["index"]:
            fields, _, _ = web_archive.parsed(web_archive.read_record(bytes(bundle.archive), entry))
            assert fields["WARC-Record-ID"] == f"<{entry['record_id']}>"
    assert web_archive.records(web_archive.archived(pages.limit(0))).count() == 0


def test_main_text_leaves_out_the_frame():
    page = """<title>T</title><nav><a href=1>Home</a><a href=2>News</a></nav><div class="cookie-notice">We use cookies</div>
      <article><h1>A &amp; B</h1><p>First   line<br>goes on.<p>Yes.<div class=comments><p>Nice article, thank you</div></article>
      <aside>Related</aside><script>var a = "<p>no</p>"</script><footer>&copy; 2024</footer>"""
    assert main_text.main_text(page) == "A & B\nFirst line goes on.\nYes."
    assert [main_text.main_text(p) for p in ("", "<", "<!-- open", "<a title='>' ")] == [""] * 4


@pytest.mark.parametrize("page", [
    "<body><form action=page.aspx><nav><a href=1>Home</a></nav><article>{}</article></form>",
    "<body><form action=page.aspx><div>{}</div></form>",
    "<html><head><meta charset=utf-8><title>T</title><body><article>{}</article>",
    "<html><head><title>T</title><div>{}</div>",
    "<body class='has-comments no-sidebar'><div class=site-header-fixed>{}</div>",
    "<body class=sidebar><div class=widget><main>{}</main></div><div class=sidebar>More of this</div>",
])
def test_main_text_keeps_articles_in_any_wrapper(page):
    text = "Rain fell on the town all night and the river rose above its banks by noon."
    assert main_text.main_text(page.format(f"<p>{text}<p>{text}")) == f"{text}\n{text}"


@pytest.mark.parametrize("element", [
    "<svg-icon></svg-icon>", "<object-view>", "<title-bar />", "<svg viewBox='0 0 1 1'/>", "<math/>", "<svg a='>' />",
    "<svg><path d=M0 /><text>drawn</text></svg>", "<svg\n><title>drawn</title></svg >"])
def test_main_text_goes_on_after_elements_without_text(element):
    text = "Rain fell on the town all night and the river rose above its banks by noon."
    assert main_text.main_text(f"<article><p>{text}</p>{element}<p>{text}</p></article>") == f"{text}\n{text}"


def test_main_text_keeps_short_and_linked_blocks_between_paragraphs():
    text = "Rain fell on the town all night and the river rose above its banks by noon."
    links = "<li><a href=1>Town map</a><li><a href=2>River levels</a><li><a href=3>Help</a>"
    page = f"""<ul><li><a href=1>Home</a><li><a href=2>News</a></ul><div><h1>The flood</h1><p>By Ann<p>{text}<h2>Roads</h2>
      <p>All closed.<ul><li>North<li>South<li>East</ul><ul>{links}</ul><p>{text}<p>Stay safe.</div>
      <ul><li><a href=1>Terms</a><li><a href=2>Contact</a></ul>"""
    assert main_text.main_text(page).split("\n") == [
        "The flood", "By Ann", text, "Roads", "All closed.", "North", "South", "East", "Town map", "River levels", "Help",
        text, "Stay safe."]


@pytest.mark.parametrize("name", ["reader-comments", "comment-thread", "ad-unit", "cookie-message", "site-notice", "sidebar-right",
                                  "readerComments", "AdSlot", "site-footer"])
def test_main_text_leaves_out_frames_by_words_in_their_names(name):
    text = "Rain fell on the town all night and the river rose above its banks by noon."
    frame = f"<div class='x {name}'><p>{text}<p>{text}</div>"
    for page in (f"<article><p>{text}{frame}</article>", f"<article><p>{text}</article>{frame}", f"<div><p>{text}<p>{text}<p>{text}</div>{frame}"):
        assert main_text.main_text(page) == "\n".join([text] * page.split(frame)[0].count(text))


def test_main_text_keeps_all_links_of_an_article():
    links = "<li><a href=1>Town map</a><li><a href=2>Help</a>"
    for article in (f"<p>All roads are closed until noon, so please use these two pages instead.<ul>{links}</ul>", links,
                    f"<h1>Links</h1>{links}<p>End", f"<p>One{links}<p>Two<p>End"):
        page = f"<ul>{links}</ul><article>{article}</article><ul>{links}</ul>"
        whole = re.sub(r"\s+", " ", re.sub("<.*?>", " ", article)).strip()
        assert main_text.main_text(page).replace("\n", " ") == whole


def test_main_text_beside_an_article_is_frame():
    text = "Rain fell on the town all night and the river rose above its banks by noon."
    assert main_text.main_text(f"<p>{text} Before.<article><p>{text}</article><p>{text} After.") == text


def test_neighbours_decide_about_short_lines():
    menu, text = "<li><a href=1>Terms</a><li><a href=2>Press</a>", "Rain fell on the town all night and the river rose above its banks by noon."
    # the same line between links, and before a paragraph
    page = f"<ul>{menu}</ul><p>Town News 2024<p>{text}<p>{text}<ul>{menu}</ul><p>Town News 2024<ul>{menu}</ul>"
    assert main_text.main_text(page) == f"Town News 2024\n{text}\n{text}"
    rows, own = main_text.labelled_blocks(), [0, 1, 6]
    right = lambda tree, rows: sum(main_text.decided(tree, r[:-1]) == r[-1] for r in rows)
    blind = [tuple(v if k in own or k == len(r) - 1 else 0 for k, v in enumerate(r)) for r in rows]
    assert right(main_text.grow(rows), rows) > right(main_text.grow(blind), blind)


@pytest.mark.parametrize("piece", ["<a ", "<div>", "<nav><h1>", "<form>", "<b x='>", "<!", "<svg ", "</div>", "&amp"])
def test_broken_pages_take_time_in_proportion(piece):
    start = time.process_time()
    main_text.main_text(piece * (1_000_000 // len(piece)))
    assert time.process_time() - start < 10  # about one second; a search from every tag would take hours


def test_hosts_with_one_document_get_the_mean_rate(spark):
    rows = [(k, PROSE[k % 6] + " #" * (20 if k % 10 < 3 else 0), f"host{k}") for k in range(200)]
    judged = host_rules.judged(host_rules.measured(spark.createDataFrame(rows, "doc_id int, text string, source string"))).collect()
    assert all(r.kept and r.host_rate == pytest.approx(0.3, abs=0.01) for r in judged)


def test_packing_places_every_token_once(documents):
    rows = packing.packed(documents, vocabulary("word_bpe_49k.json"), length=64, windows=2).collect()
    sequences, texts = defaultdict(list), defaultdict(list)
    for r in rows:
        assert zlib.crc32(r.ids) == r.ids_crc32 and len(r.ids) == 4 * r.length
        sequences[r.sequence_id].append((r.offset, r.length))
        texts[r.doc_id].append((r.start, bytes(r.ids)))
    for pieces in sequences.values():
        ends = np.cumsum([length for _, length in sorted(pieces)])
        assert [offset for offset, _ in sorted(pieces)] == [0, *ends[:-1]]
        assert ends[-1] == 64 or ends[-1] & (ends[-1] - 1) == 0
    for key, text in TEXTS:
        if key != 2:  # its row is repeated
            assert b"".join(ids for _, ids in sorted(texts[key])) == library_ids("word_bpe_49k.json", text).tobytes() + b"\2\0\0\0"


def test_pipeline_keeps_unrelated_texts_that_share_an_id(spark):
    one, two, three = (" ".join(f"{word}{k}" for k in range(60)) for word in ("rain", "road", "roof"))
    rows = [(1, one, "a"), (1, two, "b"), (1, one, "c"), (2, two, "d"), (None, three, "e"), (None, three, "f"), (3, "", "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = corpus_pipeline.one_of_each(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text) for r in kept) == [(0, three), (1, one), (1, two), (3, "")]


def test_near_duplicates_and_components(spark, documents):
    found = {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in near_duplicates.classified(documents, size=4).collect()}
    by_id = {i: (c, k) for i, _, c, k in found}
    assert [by_id[k][0] for k in (1, 2, 3, 4, 5, 6, 7, 11)] == [1, 2, 1, 1, 5, 6, 7, 11]
    assert by_id[None] == (None, True) and not by_id[3][1] and by_id[1][1]
    chain = spark.createDataFrame([(k, k + 1) for k in range(1, 12)] + [(20, 21), (5, 5)], "a long, b long")
    assert {r.node: r.root for r in components.roots(chain).collect()} == {**dict.fromkeys(range(2, 13), 1), 21: 20}
