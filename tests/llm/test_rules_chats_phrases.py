"""Host rules, conversation repair and phrase collocations against brute-force versions on rows made up for the tests."""

import hashlib
import random
import re
import time
import tracemalloc
from collections import Counter, defaultdict
from itertools import product

import pytest
from pyspark.sql import functions as F

from ledgerflow.llm import collocations, conversations, host_rules, main_text

DOCS = "doc_id long, text string, lang string, source string, n_words long"
SPACE = " \t\n\x0b\x0c\r"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(3)
    words = "red green Blue ÄÖ wolf ab cd".split()
    made = [(i, "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", ", ", ".\n", "  "]) for _ in range(rng.choice([4, 60, 300]))),
             rng.choice(["aa", "aa", None]), f"s{i % 3}", 0) for i in range(40)]
    odd = [None, "", " \n\t ", "a b c a b c", "x\n\nx\n x\nx", "# | <> 漢字 𝒳𝒴 #\x0b$", "one " * 3_000, "same", "same"]
    return made + [(100 + i, text, None, None, 0) for i, text in enumerate(odd)]


def test_text_measures(spark, docs):
    word = re.compile(r"[^\x20\x09-\x0D]+")
    wanted = []
    for doc_id, text, *_ in docs:
        words = word.findall(text or "")
        runs = Counter(zip(words, words[1:], words[2:]))
        hit = {i + k for i in range(len(words) - 2) if runs[tuple(words[i:i + 3])] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if word.search(line)]
        wanted.append((doc_id, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
                       len(lines), len(lines) - len(set(lines)), len(hit)))
    found = host_rules.measure_texts(spark.createDataFrame(docs, DOCS), "doc_id").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")
    assert sorted(map(tuple, found.collect())) == sorted(wanted)


def test_hosts_are_judged_by_shrunken_rates(spark):
    good, bad = " ".join(f"word{i}" for i in range(80)), "too short"
    made = [(1000 * h + i, good if i % 10 else bad, None, f"good{h}", 0) for h in range(8) for i in range(60)]
    made += [(20_000 + i, good if i % 20 == 0 else bad, None, "spam", 0) for i in range(100)]
    made += [(30_000, bad, None, "new", 0), (30_001, good, None, "new", 0), (30_002, good, None, None, 0)]
    found = {r.doc_id: r for r in host_rules.judge_by_host(spark.createDataFrame(made, DOCS)).collect()}
    assert len(found) == len(made)
    assert {r.host for r in found.values() if r.host_failed} == {"spam"}  # one bad document does not condemn a new host
    assert found[20_000].host_failed and not found[20_000].base_failed
    rates = {r.host: r.short for r in host_rules.host_rates(host_rules.measure_texts(
        spark.createDataFrame(made, DOCS).withColumnRenamed("source", "host"), "host")).collect()}
    assert 0.1 < rates["new"] < 0.5 and rates["spam"] > 0.9
    empty = spark.createDataFrame([], DOCS)
    assert host_rules.judge_by_host(empty).count() == 0


def cheapest(turns):
    """Try every edit sequence with up to two inserted turns before each turn and at the end."""
    faults, seen = [], set()
    for role, text in turns:
        bare = text.strip(SPACE)
        faults.append("blank" if not bare else "duplicate" if (role, text) in seen else "" if bare[-1] in ".!?" else "truncated")
        seen.add((role, text))
    best = None
    for inserted in product(range(3), repeat=len(turns) + 1):
        for edits in product("DKR", repeat=len(turns)):
            if any(e != "D" and f in ("blank", "duplicate") for e, f in zip(edits, faults)):
                continue
            audit = "".join("I" * n + e for n, e in zip(inserted, (*edits, "")))
            out, at = [], 0
            for edit in audit:
                role, text = turns[at] if edit != "I" else ("", "")
                if edit in "IR":
                    role = "assistant" if out and out[-1][0].startswith("u") else "user"
                if edit != "D":
                    out.append((role, text))
                at += edit != "I"
            if not re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "?" for r, _ in out)):
                continue
            cost = sum({"D": 3, "I": 2, "K": 0, "R": 2}[e] for e in audit) + sum(
                e != "D" and f == "truncated" for e, f in zip(edits, faults))
            if best is None or (cost, audit) < best[:2]:
                best = cost, audit, "\n".join(f"{r}:{t}" for r, t in out)
    cost, audit, text = best
    return cost, audit, hashlib.sha256(text.encode()).hexdigest(), *(faults.count(f) for f in ("blank", "duplicate", "truncated"))


@pytest.fixture(scope="module")
def chats(spark):
    # Chat turns made up for the test.
    rng = random.Random(8)
    made = {c: [(rng.choice(["user", "assistant", "system", "tool", ""]), rng.choice(["Yes.", "No", "Why?", " ", "Fine! ", "Go.\n"]))
                for _ in range(rng.randint(1, 4))] for c in range(60)}
    rows = [(c, t + 1, role, text, "x") for c, turns in made.items() for t, (role, text) in enumerate(turns)]
    return made, spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, letters string")


def test_repair_is_the_cheapest(spark, chats):
    made, turns = chats
    columns = ["conv_id", "cost", "audit", "repaired_sha256", "blank", "duplicate", "truncated"]
    found = conversations.conversation_report(conversations.repair_conversations(turns))
    assert sorted(map(tuple, found.select(columns).collect())) == [(c, *cheapest(t)) for c, t in made.items()]


def test_repair_of_conversations_in_many_blocks(spark, chats):
    _, turns = chats
    long = turns.withColumns({"turn": F.col("conv_id") * 10 + F.col("turn"), "conv_id": F.col("conv_id") % 2})
    whole, cut = (sorted(map(repr, conversations.conversation_report(conversations.repair_conversations(long, n)).collect()))
                  for n in (1_000, 3))
    assert whole == cut and len(whole) == 2


def test_repair_of_odd_turns(spark):
    schema = "conv_id long, turn long, role string, text string"
    rows = [(1, None, None, None), (1, 5, "user", "Hi."), (1, 5, "user", "Hi."), (1, 9, "assistant", "Bye."), (None, 1, "user", "a" * 100_000 + ".")]
    found = {r.conv_id: r for r in conversations.conversation_report(
        conversations.repair_conversations(spark.createDataFrame(rows, schema))).collect()}
    assert (found[1].gaps, found[1].blank, found[1].duplicate, found[1].audit, found[1].cost) == (3, 1, 1, "DKDK", 6)
    assert found[None].audit == "KI"
    assert conversations.conversation_report(conversations.repair_conversations(spark.createDataFrame([], schema))).count() == 0


def test_collocations(spark, docs):
    found = collocations.find_collocations(spark.createDataFrame(docs, DOCS), min_count=10, top=40)
    counts = defaultdict(Counter)
    for _, text, lang, *_ in docs:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            counts[lang or "und"].update(tuple(words[i:i + n]) for n in range(1, 5) for i in range(len(words) - n + 1))
    wanted = []
    for lang, f in counts.items():
        phrases = {p: a for p, a in f.items() if len(p) > 1 and a >= 10}
        rows = []
        for p, a in phrases.items():
            if any(100 * b >= 80 * a for q, b in phrases.items() if len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))):
                continue
            score, k = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k) for k in range(1, len(p)))
            rows.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        n = sum(a for p, a in f.items() if len(p) == 1)
        wanted += [(lang, i, p.decode(), -a, left, right, n, -score) for i, (score, a, p, left, right) in enumerate(sorted(rows)[:40], 1)]
    assert sorted(map(tuple, found.collect())) == sorted(wanted) and wanted
    assert collocations.find_collocations(spark.createDataFrame([], DOCS)).count() == 0


def test_cutting_words_takes_little_memory():
    text = b" ".join(b"w%d" % (i % 5_000) for i in range(200_000)) + b"\n  end"
    tracemalloc.start()
    found, peak = collocations._words(text), tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found.to_pylist() == text.replace(b"\n", b" \n ").split()[:200_000] + [b"\n", b"end"]
    assert peak < 4 * len(text)


def test_broken_tags_and_names_inside_an_article():
    page = ("<article><p title=it's>First text is here. It's good.</p><div class='cookie-banner'>We use cookies.</div>"
            "<p>Second text ends here.</p><ul class='user-comments'><li>Me too.</ul></article>")
    assert main_text.main_text(page) == "First text is here. It's good. Second text ends here."
    start = time.monotonic()
    main_text.main_text("<a " * 350_000)
    assert time.monotonic() - start < 5
