"""Benchmark passages, source divergence and spelling variants against plain recounts of small made-up corpora."""

import random
import re
from collections import Counter, defaultdict

import pytest

from fleetpulse.llm import contamination, divergence, spelling
from tests.llm.conftest import COLUMNS, invented


def table(spark, rows):
    return spark.createDataFrame([(i, *r, 1, "", "") for i, r in enumerate(rows)], COLUMNS).repartition(5)


def lower(text):
    return re.sub("[A-Z]+", lambda m: m.group().lower(), text or "")


def expected_hits(text, items):
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    words, hit, found = re.findall(pattern, lower(text)), set(), set()
    for item_id, item in items:
        w = re.findall(pattern, lower(item))
        n = min(10, len(w))
        windows = {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if w else set()
        for i in range(len(words) - n + 1):
            if tuple(words[i:i + n]) in windows:
                hit |= set(range(i, i + n))
                found.add(str(item_id))
    return len(words), len(hit), sorted(found)


def test_benchmark_hits_equal_a_search_for_every_window(spark):
    rng = random.Random(4)
    template = "Which of the following words is the right one for "
    items = [(i, template + invented(rng, rng.randint(3, 40))) for i in range(30)]
    items += [(100, "Äpfel, 12 Birnen!"), (101, "zz9"), (102, None), (103, "?!"), (104, invented(rng, 9)), (105, invented(rng, 10)), (105, invented(rng, 10))]
    texts = [None, "", "...", "zz9 ZZ9 zz99", "x äpfel 12 birnen y", "Äpfel 12 Birnen", template * 40, "the of " * 200]
    for _ in range(80):
        words = rng.choice(items)[1] or ""
        part = words.split()[rng.randint(0, 9):]
        texts.append(" ".join([invented(rng, rng.randint(0, 30)), *part[:rng.randint(1, 40)], invented(rng, rng.randint(0, 5)), rng.choice(items)[1] or ""]))
    texts += texts[10:14]
    got = contamination.hits(table(spark, [(t, None, None) for t in texts]), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert len(got) == len(texts) and "text" not in got[0]["doc"].asDict()
    for r in got:
        found = (r["n_words"], sum(s["stop"] - s["start"] for s in r["spans"]), r["items"])
        assert found == expected_hits(texts[r["doc"]["doc_id"]], items), texts[r["doc"]["doc_id"]]


def expected_audit(rows, top):
    """All parts of the result, recounted with plain integers."""
    counts, used = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        counts[lang or "", source or ""].update(terms)
        used[lang or ""].update(set(terms))
    out = set()
    for lang, docs in {lang: used[lang] for lang, _ in counts}.items():
        kept = [t for t, n in docs.items() if n >= 3]
        groups = {s: c for (l, s), c in counts.items() if l == lang}
        groups[None] = sum(groups.values(), Counter())
        totals = {s: sum(c[t] for t in kept) + len(kept) for s, c in groups.items()}
        p = {s: {t: 1 + 10**9 * (c[t] + 1) // totals[s] for t in kept} for s, c in groups.items()}
        value = lambda a, b: (a - b) ** 2 // b
        for s in groups.keys() - {None}:
            pairs = [(-sum(value(p[s][t], p[o][t]) for t in kept), o.encode()) for o in groups if o not in (None, s)]
            terms = [(-value(p[s][t], p[None][t]), t.encode()) for t in kept if groups[s][t] and p[s][t] > p[None][t]]
            out |= {(lang, s, "pair", o.decode(), -v, i) for i, (v, o) in enumerate(sorted(pairs), 1)}
            out |= {(lang, s, "term", t.decode(), -v, i) for i, (v, t) in enumerate(sorted(terms)[:top], 1)}
    return out


@pytest.mark.parametrize("block", [500_000, 40])
def test_divergence_equals_a_plain_recount(spark, block):
    rng = random.Random(9)
    words = [invented(rng, 1) for _ in range(150)] + ["Été", "été", "naïve", "ß"]
    rows = [(" ".join(rng.choices(words[k:k + 90], k=rng.randint(0, 120))), lang, source)
            for k, source in enumerate(["a", "b", "é", None, "z"]) for lang in ("en", "de") for _ in range(9)]
    rows += [(None, "en", "silent"), ("once only", "fr", "a"), ("", "fr", "b"), ("x1y-x", None, None), ("x", None, None), ("X", None, None), ("y", None, "q")]
    got = divergence.audited(table(spark, rows), top=20, block=block)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    assert {tuple(r) for r in got.select(columns).collect()} == expected_audit(rows, 20)


def near(a, b):
    if abs(len(a) - len(b)) > 1 or a == b:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + (len(a) >= len(b)):] == b[i + (len(b) >= len(a)):]


def test_spelling_variants_equal_a_comparison_of_all_words(spark):
    rng = random.Random(2)
    counts = Counter()
    for _ in range(40):
        word = invented(rng, 3).replace(" ", "")[:rng.randint(6, 14)].ljust(6, "é")
        counts[word] += rng.choice([5, 30, 200, 900])
        for _ in range(12):
            i, kind = rng.randrange(len(word)), rng.randrange(3)
            word = word[:i] + rng.choice(["", "a", "ß", "t"]) + word[i + (kind > 0):]
            counts[word] += rng.choice([1, 4, 5, 6, 25, 40])
    tokens = [w if rng.random() < 0.7 else w.upper() if w.isascii() else w for w, n in counts.items() for _ in range(n)]
    rng.shuffle(tokens)
    texts = [None, "", "123 --"] + [" ".join(tokens[i:i + 50]) + "." for i in range(0, len(tokens), 50)]
    n = {w: c for w, c in Counter(re.findall("[a-zÀ-ÿ]+", lower(" ".join(tokens)))).items() if len(w) >= 6 and c >= 5}
    form = {}
    for w in n:
        best = min(((-n[o], o.encode()) for o in n if near(w, o)), default=None)
        form[w] = best[1].decode() if best and -best[0] >= 5 * n[w] else None
    rows = spelling.variants(table(spark, [(t, None, None) for t in texts])).collect()
    assert len(rows) == len(n) and any(form[f] for f in form.values() if f)
    for r in rows:
        root = r["word"]
        while form[root]:
            root = form[root]
        assert (r["n"], r["form"], r["root"]) == (n[r["word"]], form[r["word"]], root), r
        assert r["n_near"] == sum(near(r["word"], o) for o in n) and r["form_n"] == n.get(r["form"])


def test_texts_are_changed_where_their_words_are_counted(spark, capsys):
    docs = spark.createDataFrame([(1, "Harbour harbour light"), (2, "harbour"), (3, None)], "doc_id long, text string")
    counts = spelling.word_counts(docs, 6, lambda doc_id, text: text and f"{text} lantern{'s' * doc_id}", ("doc_id", "text"))
    counts.explain()
    plan = capsys.readouterr().out
    assert plan.count("MapInArrow") == 1 and "EvalPython" not in plan
    assert {tuple(r) for r in counts.collect()} == {("harbour", 3), ("lanterns", 1), ("lanternss", 1)}


def test_odd_rows_and_no_rows(spark, odd_docs, no_docs):
    items = spark.createDataFrame([(None, "word"), (7, None), (8, "word word")], "item_id long, text string")
    rows = contamination.hits(odd_docs, items).collect()
    assert len(rows) == odd_docs.count() and {r["doc"]["doc_id"] for r in rows if r["spans"]} == {4} and not any(r["items"] for r in rows)
    assert contamination.hits(odd_docs, items.limit(0)).filter("size(spans) > 0").count() == 0
    assert contamination.hits(no_docs, items).count() == 0
    assert {r["source"] for r in divergence.audited(odd_docs).filter("part = 'pair'").collect()} == {"a", "b", "c", ""}
    assert divergence.audited(no_docs).count() == 0
    assert spelling.variants(odd_docs).filter("n < 5").count() == 0
    assert spelling.variants(no_docs).count() == 0


def test_signatures_of_words_are_not_broadcast(spark, tmp_path, capsys):
    rng = random.Random(8)
    words = [(w, 9) for w in {"".join(rng.choice("aeilnrst") for _ in range(8)) for _ in range(2000)}]   # made up for the test
    spark.createDataFrame(words, "word string, n long").write.parquet(f"{tmp_path}/words")
    spelling.near_words(spark.read.parquet(f"{tmp_path}/words")).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
