"""Corpus operators against brute-force versions on small rows made up for the tests."""

import hashlib
import random
import re
import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import (contamination, exact_copies, language, licenses, main_text, mixing, near_copies, quality,
                            url_templates, warc)

WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
LETTERS = {"aa": "abcdefg", "bb": "mnopqrs", "cc": "çéèuvwx"}


def split_words(text):
    lower = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
    return WORD.findall((text or "").encode().translate(lower))


def invented(rng, n, letters="abcdefghijklmnop"):
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(n))


#: Rows that every operator has to take: null, empty and blank texts, repeated rows, no letters, other scripts.
ODD = [(900, None, None, None), (901, "", "aa", "s1"), (902, "  \n\t ", None, "s1"), (903, "12 + 34 = 46", "aa", None),
       (904, "Same row", "aa", "s1"), (904, "Same row", "aa", "s1"), (905, "漢字 かな 한글 𝒳𝒴 ÄÖ", "bb", "s2"),
       (906, "\x00nul\x00 and | pipes", "cc", "s2")]
SCHEMA = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    rows = [(i, invented(rng, rng.choice([3, 40, 200]), LETTERS[lang]), lang, f"s{i % 4}")
            for i, lang in enumerate(rng.choices(list(LETTERS), k=120))]
    rows += [(200 + i, rows[i % 7][1], rows[i % 7][2], "s1") for i in range(40)]  # copies
    longest = max(rows[:120], key=lambda r: len(r[1]))
    for i in range(60):  # near copies
        words = longest[1].split()
        words[rng.randrange(len(words))] = "changed"
        rows.append((300 + i, " ".join(words), longest[2], "s2"))
    rows.append((400, invented(rng, 30_000, LETTERS["aa"]), "aa", "s3"))
    return rows + ODD


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).withColumn("score", F.lit("clash")).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_copies(docs, rows, no_docs):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    expected = sorted((i, max(ids), len(ids), hashlib.sha256(text.encode()).hexdigest())
                      for text, ids in groups.items() for i in ids)
    assert sorted(map(tuple, exact_copies.group_copies(docs).collect())) == expected
    assert exact_copies.group_copies(no_docs).count() == 0


def test_chunks_make_up_the_text_and_follow_its_content(spark):
    rng = random.Random(1)
    text = invented(rng, 8_000)
    frame = spark.createDataFrame([(text,), ("inserted " + text,), ("漢" * 20_000,), ("",)], "text string")
    found = [r[0] for r in frame.select(exact_copies.chunks(F.col("text"))).collect()]
    assert ["".join(c) for c in found] == [text, "inserted " + text, "漢" * 20_000, ""]
    assert all(len(c) <= exact_copies.MAX_CHUNK for chunks in found for c in chunks)
    assert len(set(found[0]) & set(found[1])) > len(found[0]) / 2


def brute_classes(rows, width=5, threshold=0.8):
    sets = {}
    for doc_id, text, *_ in rows:
        words = split_words(text)
        sets[doc_id] = {tuple(words[i:i + width]) for i in range(max(len(words) - width + 1, min(len(words), 1)))}
    label = {i: i for i in sets}
    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b]):
                low, high = sorted((label[a], label[b]))
                label = {i: low if x == high else x for i, x in label.items()}
    return label


def test_near_copies(docs, rows, no_docs, monkeypatch):
    monkeypatch.setattr(near_copies, "PART_GRAMS", 5_000)
    found = near_copies.near_copies(docs).collect()
    assert len(found) == len(rows)
    assert {r.doc_id: r.class_id for r in found} == brute_classes(rows)
    assert {r.n_links > 0 for r in found if r.doc_id in range(300, 360)} == {True}
    assert near_copies.near_copies(no_docs).count() == 0


def test_near_copies_of_one_original_and_their_links(spark, monkeypatch):
    """Variants that resemble a common original, but not each other, are all in its class."""
    monkeypatch.setattr(near_copies, "PART_GRAMS", 10_000)
    monkeypatch.setattr(near_copies, "COLUMNS", 100)
    rng = random.Random(8)
    original = invented(rng, 400).split()
    texts = {100: original}
    for i in [*range(100), *range(101, 201)]:
        texts[i] = list(original)
        for at in rng.sample(range(0, 400, 6), 8):
            texts[i][at] = f"changed{i}"
    alike = invented(rng, 300).split()
    for i in range(300, 400):  # every one resembles all others
        texts[i] = [*alike, f"end{i}"]
    rows = [(i, " ".join(words)) for i, words in texts.items()]
    found = near_copies.near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: 0 if i < 300 else 300 for i in texts}
    sets = {i: {tuple(w[k:k + 5]) for k in range(len(w) - 4)} for i, w in texts.items()}
    links = {i: sum(i != j and len(a & b) >= 0.8 * len(a | b) for j, b in sets.items()) for i, a in sets.items()}
    assert links[100] == 200 and sum(links[i] for i in range(100)) < 1_000 and links[350] == 99
    assert {r.doc_id: r.n_links for r in found} == links


def test_matching_depth_shortens_until_recall_is_reached():
    assert near_copies.matching_depth(0.99, 20, 8, 0.99) == 8
    depth = near_copies.matching_depth(0.8, 20, 8, 0.999)
    assert 1 - (1 - 0.8 ** depth) ** 20 >= 0.999 > 1 - (1 - 0.8 ** (depth + 1)) ** 20


def brute_hits(rows, items, width):
    windows = defaultdict(set)
    for item, text in items:
        words = split_words(text)
        k = min(width, len(words))
        for i in range(len(words) - k + 1 if k else 0):
            windows[tuple(words[i:i + k])].add(str(item))
    found = []
    for doc_id, text, *_ in rows:
        words, ids, hit = split_words(text), set(), set()
        for k in {len(w) for w in windows}:
            for i in range(len(words) - k + 1):
                if own := windows.get(tuple(words[i:i + k])):
                    ids |= own
                    hit |= set(range(i, i + k))
        found.append((doc_id, len(words), len(hit), sorted(ids)))
    return sorted(found)


@pytest.mark.parametrize("bytes_per_pass", [4 << 20, 150])
def test_benchmark_text(spark, docs, rows, no_docs, bytes_per_pass):
    long = next(r[1] for r in rows if r[0] == 400).split()
    items = [(1, " ".join(long[5_000:5_030])), (2, "Same, ROW!"), (3, None), (4, ""), (5, " ".join(long[-9:])),
             (5, " ".join(long[-9:])), (6, "row same"), (7, rows[2][1]), (8, " ".join(long[5_010:5_025]))]
    frame = spark.createDataFrame(items, "item_id long, text string")
    found = contamination.contaminated_documents(docs, frame, bytes_per_pass=bytes_per_pass)
    got = sorted((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in found.collect())
    assert got == brute_hits(rows, items, 10)
    assert contamination.contaminated_documents(no_docs, frame).count() == 0
    assert {r.n_hit for r in contamination.contaminated_documents(docs, frame.limit(0)).collect()} == {0}


def test_proximity_matches_allow_other_words_between(spark):
    docs = spark.createDataFrame([(1, "red x green y blue"), (2, "red green blue"), (3, "red green"), (4, "blue")],
                                 "doc_id long, text string").coalesce(1)
    items = spark.createDataFrame([(1, "red green blue")], "item_id long, text string")

    def hit(slack):
        found = contamination.contaminated_documents(docs, items, width=None, slack=slack)
        return sorted(r.doc_id for r in found.where("n_hit > 0").collect())

    assert hit(0) == [2]
    assert hit(2) == [1, 2]


def test_language_of_many_texts_takes_little_memory():
    texts = pa.RecordBatch.from_pydict({"text": ["the cat sat on the mat " * 100] * 4_000})
    model = language.build_model({"en": "the cat sat on the mat", "fr": "le chat est sur le tapis"})
    tracemalloc.start()
    found = [name for batch in language._predict(iter([texts]), model) for name in batch.column("lang_pred").to_pylist()]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found == ["en"] * 4_000 and peak < 50 << 20


def test_language(docs, rows, no_docs):
    learned = docs.where(F.crc32(F.col("doc_id").cast("string")) % 4 != 2)
    model = language.train_language_model(learned)
    found = {r.doc_id: r for r in language.predict_language(docs, model).collect()}
    assert len(found) == len({r[0] for r in rows})
    held_out = [r for r in rows if r[0] < 200 and zlib.crc32(str(r[0]).encode()) % 4 == 2]
    assert len(held_out) > 20 and all(found[r[0]].lang_pred == r[2] for r in held_out)
    assert {found[i].lang_pred for i in (900, 901, 902, 903)} == {"und"}
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language.train_language_model(no_docs) is None
    assert {r.lang_pred for r in language.predict_language(docs, None).collect()} == {"und"}


def fewest_phrases(text, sample):
    """Phrases of ``text`` cut by the longest match in ``sample``, after a letter that it lacks."""
    count, at = 0, 0
    while at < len(text):
        begin = end = at + (text[at] not in sample)
        while end < len(text) and text[begin:end + 1] in sample:
            end += 1
        count, at = count + 1, end
    return count


def test_phrase_counts_match_a_search_in_the_sample():
    rng = random.Random(3)
    samples = {"aa": invented(rng, 300, "abc"), "bb": invented(rng, 300, "abd")}
    texts = [invented(rng, 30, "abcd") for _ in range(9)] + ["", "a"]
    counts, letters = language.phrase_counts([t.encode() for t in texts], language.build_model(samples))
    for i, text in enumerate(texts):
        assert letters[i] == sum(map(str.isalpha, text))
        text += " " if text and i < len(texts) - 1 else ""
        if len(text) <= language.STRETCH:
            assert [counts[k, i] for k in (0, 1)] == [fewest_phrases(text, samples[s]) for s in ("aa", "bb")]


def test_quality_separates_held_out_texts(spark, docs, no_docs):
    rng = random.Random(8)

    def text(good):
        plain = invented(rng, rng.randint(30, 150))
        return plain if good else plain.upper().replace(" ", "!! ") if rng.random() < 0.5 else invented(rng, 2) + " win" * 90

    labelled = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(900)]
    frame = spark.createDataFrame(labelled, "doc_id long, text string, quality int")
    labels = frame.select("doc_id", "quality").where("doc_id < 600")
    model = quality.train_quality_model(frame, labels)
    found = quality.score_quality(frame.where("doc_id >= 600"), model).collect()
    assert np.mean([(r.score >= 0.7) == (r.quality == 1) for r in found]) > 0.95
    assert all(0 <= r.score <= 1 for r in quality.score_quality(docs, model).collect())
    untrained = quality.train_quality_model(no_docs, labels)
    assert {r.score for r in quality.score_quality(docs, untrained).collect()} == {0.5}


def brute_phrases(text, phrases):
    words, found = split_words(text), []
    for phrase in phrases:
        wanted = phrase.text.encode().split()
        found += [(phrase.label, i) for i in range(len(words)) if words[i:i + len(wanted)] == wanted]
    return sorted(found)


def test_license_phrases_and_notices(spark, docs, no_docs):
    texts = ["Released under the MIT License. Also under the\nMIT license", "CC-BY-NC 4.0; cc by nc cc by nc", "under the MIT",
             "Permission is hereby granted, free of charge, to any person who is obtaining a copy of this software", "İ CC BY NC"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").union(docs.select("doc_id", "text"))
    spans = licenses.find_licenses(frame).collect()
    for i, text in enumerate(texts):
        exact = sorted((s.label, s.first_word) for s in spans if s.doc_id == i and s.template < len(licenses.PHRASES))
        assert exact == brute_phrases(text, licenses.PHRASES)
    assert [s.label for s in spans if s.doc_id == 3] == ["mit"]
    assert licenses.find_licenses(no_docs).count() == 0


def test_mix_reaches_targets(docs, rows, no_docs):
    found = mixing.mix_sources(docs, lambda sources: [3.0, 1.0, 1.0, 1.0, 1.0][:len(sources)]).collect()
    assert len(found) == len(rows) and all(0 <= r.copies <= 3 for r in found)
    size = {i: len((text or "").split()) for i, text, *_ in rows}
    assert all(r.size == size[r.doc_id] or r.doc_id == 906 for r in found)
    assert sum({r.source: r.target for r in found}.values()) == pytest.approx(sum(r.size for r in found))
    for source in {r.source for r in found}:
        own = [r for r in found if r.source == source]
        taken, longest = sum(r.size * r.copies for r in own), max(r.size for r in own)
        assert abs(taken - own[0].target) <= max(longest / 2, 5)
    again = mixing.mix_sources(docs, lambda sources: [3.0, 1.0, 1.0, 1.0, 1.0][:len(sources)]).collect()
    assert sorted(map(str, found)) == sorted(map(str, again))
    assert mixing.mix_sources(no_docs, lambda sources: []).count() == 0


def test_balance_in_blocks_keeps_words_and_documents(spark):
    rng = random.Random(4)
    units = [(i, "s", int(rng.lognormvariate(5, 1)), 0.37) for i in range(3_000)]
    found = mixing.sample_copies(spark.createDataFrame(units, "doc_id long, source string, size long, rate double"),
                                 block_rows=200).collect()
    wanted = 0.37 * sum(u[2] for u in units)
    assert len(found) == 3_000
    assert sum(r.size * r.copies for r in found) == pytest.approx(wanted, rel=0.005)
    assert sum(r.copies for r in found) == pytest.approx(0.37 * 3_000, rel=0.05)


def test_share_out_moves_the_excess_to_others():
    assert mixing.share_out([10, 100, 100], [8, 1, 1], 3) == pytest.approx([30, 90, 90])
    assert mixing.share_out([0, 10], [5, 1], 3) == [0, 10]
    assert mixing.share_out([], [], 3) == []


def test_url_rules_and_templates(spark):
    rules = (("com/", "allow"), ("bad.com/en/", "block"), ("www.bad.com/en/", "allow"))
    urls = {"http://WWW.Bad.com/en/1?x": ("www.bad.com", "/en/1", "www.bad.com/en/", "allow"),
            "http://m.bad.com/en/#a?b": ("m.bad.com", "/en/", "bad.com/en/", "block"),
            "http://notbad.com/en/": ("notbad.com", "/en/", "com/", "allow"),
            "http://a.com?x/": ("a.com", "", None, "allow"), "no scheme": ("", "", None, "allow"), None: ("", "", None, "allow")}
    pages = [(i, u, "clash") for i, u in enumerate(urls)]
    found = url_templates.judge_urls(spark.createDataFrame(pages, "page_id long, url string, verdict string"), rules).collect()
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in found} == urls
    # Most of x.org/spam is under a blocking rule; the rest of that template follows, other branches don't.
    pages = [f"http://x.org/spam/{w}/page" for w in ("a", "b", "c") for _ in range(60)] + ["http://x.org/news/a/page"] * 50
    rules = (("x.org/spam/a/", "block"), ("x.org/spam/b/", "block"), ("x.org/news/a/", "allow"))
    pages += ["http://x.org/spam/7/page", "http://x.org/news/8/page"]
    found = url_templates.judge_urls(spark.createDataFrame([(u,) for u in pages], "url string"), rules,
                                     reject_from=0.7).collect()
    assert {r.verdict for r in found if r.path == "/news/8/page"} == {"allow"}
    assert all(r.verdict == "block" for r in found if r.path.startswith(("/spam/a", "/spam/b")))
    assert url_templates.judge_urls(spark.createDataFrame([], "url string"), rules).count() == 0


def test_url_templates_are_blocked_on_labelled_pages_of_their_own(spark):
    rules = (("big.com/", "block"), ("c.net/es/", "block"), ("c.net/fr/", "block"))
    urls = [f"http://big.com/{i % 3}/page" for i in range(900)] + ["http://other.org/a/page"] * 20
    urls += [f"http://c.net/{part}/page" for part in ("es", "fr") for _ in range(40)] + ["http://c.net/en/page"] * 3
    for limit in (0.8, 0.4):
        found = url_templates.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules, limit).collect()
        assert {r.verdict for r in found if r.rule is None} == {"allow"}
        assert {r.verdict for r in found if r.rule} == {"block"}


def test_only_the_template_tree_blocks_these_pages(spark):
    """Pages that no rule covers are judged by labelled pages of their own template, however deep it lies."""
    blocked = [f"http://h.org/a/b/c/d/e/shop/item-{i}/buy" for i in range(60)]
    clean = [f"http://h.org/a/b/c/d/e/help/topic-{i}/read" for i in range(60)]
    # Two labelled pages are few, but all that lies beside them is blocked.
    thin = ["http://h.org/a/b/c/d/e/shop/item-1/pay?old", "http://h.org/a/b/c/d/e/shop/item-2/pay"]
    free = {"http://h.org/a/b/c/d/e/shop/item-900/buy": "block", "http://h.org/a/b/c/d/e/shop/item-901/pay": "block",
            "http://h.org/a/b/c/d/e/help/topic-902/read": "allow", "http://h.org/a/b/c/d/e/news/903/read": "allow",
            "http://h.org/" + "x/" * 2_000: "allow"}
    rules = [(u.split("//")[1].split("?")[0], "block") for u in thin] + [
        (f"h.org/a/b/c/d/e/{part}-{i}/{end}", says) for i in range(60)
        for part, end, says in (("shop/item", "buy", "block"), ("help/topic", "read", "allow"))][:60]
    found = url_templates.judge_urls(spark.createDataFrame([(u,) for u in blocked + clean + thin + list(free)], "url string"), tuple(rules))
    got = {r.url: r.verdict for r in found.where("rule IS NULL").collect()}
    assert {u: got[u] for u in free} == free
    assert {got[u] for u in clean if u in got} == {"allow"} and {got[u] for u in blocked if u in got} == {"block"}


PAGE = """<!DOCTYPE html><html><head><title>T &amp; t</title><style>p{}</style></head><body>
<nav><ul><li><a href="/a">Home</a></li></ul></nav><div class="ad">Buy now.</div>
<article><h1>A &lt;title&gt;</h1><p>First <b>bo</b>ld
 paragraph&nbsp;here.<p>Second one.<br>Same block.</p><script>var x = "</p>";</script><div class="comments"><p>Reader says.</p></div>
</article><form><input><label>Mail</label></form><footer>&copy; me</footer></body></html>"""


def test_main_text(spark):
    wanted = "A <title> First bold paragraph here. Second one. Same block."
    plain = "<p>Some sentence that is long enough to be the text of a page without any article.</p>"
    pages = [(1, PAGE), (2, None), (3, ""), (4, plain), (5, "<nav><a>Only a menu</a></nav>"), (6, "<article><p>Cut <b off"),
             (7, "<article>" + "<p>Again.</p>" * 3_000)]
    frame = spark.createDataFrame(pages, "page_id long, html string").withColumn("text", F.lit("clash"))
    found = {r.page_id: r.text for r in main_text.extract_main_text(frame).collect()}
    assert found == {1: wanted, 2: "", 3: "", 4: plain[3:-4], 5: "", 6: "Cut", 7: " ".join(["Again."] * 3_000)}


def test_names_around_the_article_do_not_hide_it():
    article = "<article class='with-header'><p>The text of the page.</p><div class='comments'><p>Reader says.</p></div></article>"
    for name in ("has-sidebar", "no-ads", "with-header", "modal-open", "search", "modal"):
        for page in (f"<html class='{name}'><body class='{name}'>{article}</body></html>",
                     f"<body><div id='{name}'><main role='search'>{article}</main></div><div class='ads'><p>Buy now.</p></div></body>"):
            assert main_text.main_text(page) == "The text of the page."
    reader = "<div id='x' class='a comments'><article><p>Reader says.</p></article></div>"
    assert main_text.main_text(f"<body>{article}{reader}</body>") == "The text of the page."


def test_minimum_cut_has_the_least_cost():
    rng = random.Random(2)
    for n in (1, 2, 5, 8):
        content, boilerplate = ([rng.uniform(0, 4) for _ in range(n)] for _ in range(2))
        edges = [(a, b, rng.uniform(0, 2)) for a in range(n) for b in range(a + 1, n) if rng.random() < 0.6]

        def cost(labels):
            return (sum(boilerplate[i] if x else content[i] for i, x in enumerate(labels))
                    + sum(w for a, b, w in edges if labels[a] != labels[b]))

        best = min(cost([bool(k >> i & 1) for i in range(n)]) for k in range(1 << n))
        assert cost(main_text.minimum_cut(content, boilerplate, edges)) == pytest.approx(best)


def test_chunked_bodies_and_bodies_that_are_not_text():
    page = b"<p>Hello there.</p><p>Good bye.</p>"
    chunks = b"".join(b"%x;name=1\r\n%s\r\n" % (len(c), c) for c in (page[:9], page[9:]))
    head = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n"
    for body in (chunks + b"0\r\n\r\n", chunks, page):  # whole, cut off, and stored in one piece
        assert warc.derive({}, head + b"\r\n" + body)[1]["content"] == "Hello there.\nGood bye."
    packed = zlib.compress(page)
    body = b"%x\r\n%s\r\n0\r\n\r\n" % (len(packed), packed)
    assert warc.derive({}, head + b"Content-Encoding: deflate\r\nContent-Type: text/html\r\n\r\n" + body)[1]["content"] == "Hello there.\nGood bye."
    for kind in (b"Content-Type: image/png\r\n", b""):
        assert [r["warc_type"] for r in warc.derive({}, b"HTTP/1.1 200 OK\r\n" + kind + b"\r\n\x89PNG\0\0")] == ["metadata"]


def test_derived_warc_records(spark, tmp_path):
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nX-A: 1\r\nX-A: 2\r\n\r\n"
    body = "<title>Caf\xe9</title><p>Un caf\xe9.</p><a href='b?x=1&amp;y'>link</a>".encode("latin-1")
    source = {"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:1>", "WARC-Target-URI": "http://h.org/a/",
              "WARC-Date": "2024-01-01T00:00:00Z", "WARC-Payload-Digest": "sha1:GIVEN"}
    rows = [(source, http + body), ({"WARC-Type": "request"}, b"GET /"), (None, None),
            ({"WARC-Type": "response", "WARC-Record-ID": None}, None)]
    records = spark.createDataFrame(rows, "headers map<string,string>, block binary")
    derived = warc.derived_records(records)
    found = [r for r in derived.collect() if r.refers_to]
    assert [(r.warc_type, r.target_uri, r.source_payload_digest) for r in found] == [
        (kind, "http://h.org/a/", "sha1:GIVEN") for kind in ("metadata", "conversion")]
    assert found[1].content == "Un café.\nlink" and found[1].block_digest == warc.digest(found[1].content.encode())
    for part in ('"title": "Café"', '"links": ["http://h.org/a/b?x=1&y"]', '"x-a": "1, 2"', '"status": 200', "sha1:GIVEN"):
        assert part in found[0].content
    assert derived.count() == 4 and len({r.record_id for r in derived.collect()}) == 4
    # Round trip through a WARC file.
    derived.where("refers_to IS NOT NULL").coalesce(1).select(warc.warc_text()).write.text(f"{tmp_path}/w", lineSep="\r\n\r\n")
    data, at, contents = next((tmp_path / "w").glob("part-*")).read_bytes(), 0, []
    while at < len(data):
        head, _, _ = data[at:].partition(b"\r\n\r\n")
        size = int(re.search(rb"Content-Length: (\d+)", head)[1])
        at += len(head) + 4
        contents.append(data[at:at + size].decode())
        assert data[at + size:at + size + 4] == b"\r\n\r\n"
        at += size + 4
    assert contents == [r.content for r in found]
