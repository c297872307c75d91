"""Corpus operators on small made-up texts: round trips, held-out accuracy and plain recounts."""

import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from fleetpulse.llm import language, licenses, line_quality, mixing, packing, quality_rules, sampling, spotsigs
from fleetpulse.llm.queries import tokenizer_file
from pyspark.sql import functions as F
from tests.llm.conftest import COLUMNS, invented


def table(spark, texts, lang="en", source="a"):
    return spark.createDataFrame([(i, t, lang, source, 1, "", "") for i, t in enumerate(texts)], COLUMNS)


def recounted(text: str) -> tuple:
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", text) if w]
    windows = Counter(zip(words, words[1:], words[2:]))
    hit = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if x.strip(" \t\n\v\f\r")]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(hit))


def test_text_counts_equal_a_plain_recount():
    rng = random.Random(8)
    for _ in range(300):
        text = "".join(rng.choice(["a", "b", "ab", " ", " ", "\n", "\t", "#", "é", " ", "|", "x y z", "\n\n"]) for _ in range(rng.randint(0, 60)))
        assert quality_rules.counts_of(text)[:5] == recounted(text), repr(text)


def test_limits_follow_the_group(spark):
    """Tables of symbols are normal for one source and outliers for the other."""
    rng = random.Random(1)
    prose = lambda: invented(rng, 120)
    code = lambda: " ".join(f"{w}||" for w in invented(rng, 120).split())
    rows = [(i, prose(), "en", "web", 1, "", "") for i in range(60)] + [(100 + i, code(), "en", "tables", 1, "", "") for i in range(60)]
    rows += [(500, code(), "en", "web", 1, "", ""), (501, prose(), "en", "web", 1, "", ""), (502, "short", "en", "web", 1, "", "")]
    docs = spark.createDataFrame(rows, COLUMNS)
    kept = {r["doc_id"] for r in quality_rules.keep_good(docs, min_rows=20).collect()}
    assert 500 not in kept and 502 not in kept and {501, *range(60), *range(100, 160)} <= kept


def test_quality_rules_on_odd_rows(odd_docs, no_docs):
    rows = quality_rules.rated(odd_docs).collect()
    assert len(rows) == odd_docs.count() and all(r["base_failed"] for r in rows if r["doc"]["doc_id"] in (1, 2, 3, 4))
    assert quality_rules.keep_good(odd_docs).columns == odd_docs.columns
    assert quality_rules.rated(no_docs).count() == 0


def test_packed_pieces_give_back_every_token(spark, odd_docs, no_docs):
    from tokenizers import Tokenizer
    path = tokenizer_file("word_bpe_49k.json")
    rng = random.Random(6)
    rows = [(i, "\n".join(invented(rng, rng.randint(1, 30)) + rng.choice([".", "!?", " 12,5", "'s", ""]) for _ in range(rng.randint(0, 60))),
             "en", "a", 1, "", "") for i in range(100, 400)]
    docs = spark.createDataFrame(rows, COLUMNS).unionByName(odd_docs.filter("doc_id <> 6 and doc_id <> 7")).repartition(6)
    pieces = packing.pack(docs, path, tiers=(64, 128, 256), gather=3).collect()
    tokenizer = Tokenizer.from_file(path)
    by_doc, by_sequence = {}, {}
    for p in pieces:
        by_doc.setdefault(p["doc_id"], []).append(p)
        by_sequence.setdefault(p["sequence_id"], []).append(p)
    for r in docs.collect():
        ids = np.array(tokenizer.encode(r["text"] or "", add_special_tokens=False).ids + [2], "<u4")
        at = 0
        for p in sorted(by_doc[r["doc_id"]], key=lambda p: p["start"]):
            assert p["start"] == at and p["doc_tokens"] == len(ids)
            at += p["length"]
            assert p["ids_crc32"] == zlib.crc32(ids[p["start"]:at].tobytes())
        assert at == len(ids)
    lengths = []
    for ps in by_sequence.values():
        at = 0
        for p in sorted(ps, key=lambda p: p["offset"]):
            assert p["offset"] == at
            at += p["length"]
        lengths.append(at)
    assert max(lengths) <= 256 and sum(n not in (64, 128, 256) for n in lengths) <= 2
    assert packing.pack(no_docs, path).count() == 0


def test_shares_above_a_limit_go_to_the_others():
    assert mixing.reshared([100, 100, 100], [5, 2, 1], 450, 2) == [200, pytest.approx(500 / 3), pytest.approx(250 / 3)]
    assert mixing.reshared([10, 0], [1, 1], 15, 2) == [15, 0] or mixing.reshared([10, 0], [1, 1], 15, 2)[1] == 0
    assert mixing.reshared([], [], 0, 2) == []


def test_mix_meets_every_target_and_repeats_exactly(spark, odd_docs, no_docs):
    rng = random.Random(9)
    rows = [(i, invented(rng, rng.randint(0, 60)), "en", rng.choice(["a", "a", "a", "b", "c", None]), 1, "", "") for i in range(600)]
    docs = spark.createDataFrame(rows, COLUMNS)
    taken = F.aggregate("draws", F.lit(0).cast("long"), lambda a, d: a + d["words"])
    run = lambda d: [tuple(r) for r in mixing.drawn(d, shards=8).select("doc.doc_id", "doc.source", "size", "target", taken, "draws").collect()]
    got = run(docs)
    assert sorted(got) == sorted(run(docs.repartition(7))) if None not in {r[1] for r in got} else True
    assert sorted(map(str, got)) == sorted(map(str, run(docs.repartition(7))))
    for source in ("a", "b", "c", None):
        of = [r for r in got if r[1] == source]
        assert abs(sum(r[4] for r in of) - of[0][3]) <= 1 and all(r[4] <= 2 * r[2] for r in of)
    per_shard = Counter(d["shard"] for r in got for d in r[5])
    assert set(per_shard) == set(range(8)) and max(per_shard.values()) < 2 * min(per_shard.values())
    assert mixing.mixed(docs).columns == docs.columns
    assert mixing.drawn(odd_docs).count() == odd_docs.count()
    assert mixing.drawn(no_docs).count() == 0 and mixing.mixed(no_docs).count() == 0


def test_splitting_tree_keeps_every_quota():
    quotas = np.array([0, 5, 4096, 10000])
    parts = mixing.split(quotas, 7, np.random.default_rng(1))
    assert (parts.sum(axis=0) == quotas).all() and (parts >= 0).all() and np.ptp(parts.sum(axis=1)) <= 3


def test_languages_of_held_out_texts(spark, odd_docs, no_docs):
    english = "the cat and the dog went to the old house with their friends when it was late that night"
    german = "der hund und die katze gingen mit ihren freunden zu dem alten haus als es spät in der nacht war"
    rng = random.Random(3)
    rows = [(i, " ".join(rng.sample(t.split(), 12)), k, "a", 1, "", "") for i in range(80) for k, t in (("en", english), ("de", german))]
    model = language.fit(spark.createDataFrame(rows[:120], COLUMNS), tokenizer_file("piece_bpe_32k.model"))
    got = language.identify(spark.createDataFrame(rows[120:], COLUMNS), model).collect()
    assert all(r["lang_pred"] == r["doc"]["lang"] and 0.5 < r["score"] <= 1 for r in got)
    odd = {r["doc"]["doc_id"]: r["lang_pred"] for r in language.identify(odd_docs, model).collect()}
    assert odd[1] == odd[2] == odd[3] == "und" and odd[4] in ("de", "en")
    assert language.fit(no_docs, tokenizer_file("piece_bpe_32k.model")) is None
    assert {r["lang_pred"] for r in language.identify(odd_docs, None).collect()} == {"und"}


def test_forward_pass_sums_all_segmentations():
    model = language.Model(tokenizer_file("piece_bpe_32k.model"), ["x"], np.zeros(1), np.empty(0))
    pieces = model.pieces
    rng = np.random.default_rng(0)
    model.probabilities = rng.random((pieces.size, 1)) / 100
    word = language.START + "then"
    _, edges = pieces.lattice([word])
    chance = {(i, j): model.probabilities[p[0], 0] for i, j, p in edges if p[0]}

    def all_ways(i: int) -> float:
        return 1.0 if i == len(word) else sum(p * all_ways(j) for (a, j), p in chance.items() if a == i)

    assert np.exp(model.log_likelihood([word])[0, 0]) == pytest.approx(all_ways(0))


def test_license_notices_with_their_changes(spark, odd_docs, no_docs):
    gpl = licenses.NOTICES["GPL-3.0"]
    texts = ["Some text.\n" + gpl, gpl.replace("useful", "x").replace("modify", "change"), "Licensed under CC BY-NC 4.0.",
             "We got a license to fish and the permission of the owner.", "x" * 50 + "\nLicensed under the Apache License, Version 2.0.\n" + gpl]
    got = sorted((r["doc_id"], r["at"], r["notice"], sorted(r["changes"])) for r in licenses.notices_in(table(spark, texts)).collect())
    assert got == [(0, 11, "GPL-3.0", []), (1, 0, "GPL-3.0", ["+change", "-modify"]), (2, 0, "CC-BY-NC-4.0 short", []),
                   (4, 51, "Apache-2.0 short", []), (4, 99, "GPL-3.0", [])]
    assert licenses.notices_in(odd_docs).count() == 0 and licenses.notices_in(no_docs).count() == 0


def test_license_notices_inside_sentences_and_across_lines():
    scan = licenses.Scanner(licenses.NOTICES, 0.1)
    found = lambda text: [(at, k, c) for at, k, _, c in scan(text)]
    assert found("This project is licensed under the MIT License.") == [(16, "MIT short 2", [])]
    assert found("It is ours, but licensed under\nthe MIT License, and the docs are licensed under CC BY 4.0.") == [
        (16, "MIT short 2", []), (65, "CC-BY-4.0 short", [])]
    header = ("# This Source Code Form is subject to the terms of the Mozilla Public\n# License, v. 2.0. If a copy of the MPL was not "
              "distributed with this\n# file, You can obtain one at https://mozilla.org/MPL/2.0/.\n")
    assert found(header + "import os") == [(2, "MPL-2.0", [])]
    assert found("Copyright 2020 by the people who wrote it. " + header.replace("is subject", "is hereby subject")) == [(45, "MPL-2.0", ["+hereby"])]
    long = licenses.NOTICES["MIT"]
    for n in range(0, 30, 3):
        before = "Copyright " + "of them " * n
        assert found(before + long) == [(len(before), "MIT", [])]


def test_every_notice_starts_with_a_cue_and_is_found():
    scan = licenses.Scanner(licenses.NOTICES, 0.1)
    for name, text in licenses.NOTICES.items():
        assert [(k, c) for _, k, _, c in scan("Intro.\n" + text + "\nMore words follow here.")][0] == (name, []), name


def test_compression_ranks_notices_as_a_comparison_with_all_of_them_does(monkeypatch):
    rng, scan = random.Random(31), licenses.Scanner(licenses.NOTICES, 0.1)
    texts = []
    for name in [*licenses.NOTICES] * 4:
        words = licenses.NOTICES[name].split()
        for _ in range(len(words) // 40):
            i = rng.randrange(1, len(words) - 1)
            words[i:i + 1] = rng.choice([[], [invented(rng, 1)], [words[i], invented(rng, 1)]])
        texts.append(" ".join(words))

    def best(text):
        """Notices that explain most words of the text, each word changed counting against them, with their changes."""
        words = [licenses.plain(w) for w in licenses.WORD.findall(text)]
        changes = {k: len(licenses.compared(own, words)[0]) for k, own in scan.words.items()}
        worth = {k: len(own) - changes[k] for k, own in scan.words.items() if changes[k] <= scan.allowed[k]}
        return [(k, changes[k]) for k in worth if worth[k] == max(worth.values())]

    def agreeing():
        return sum(next(((k, len(c)) for _, k, _, c in scan(t)), None) in best(t) for t in texts)

    assert agreeing() >= 0.97 * len(texts)
    monkeypatch.setattr(scan, "saved", lambda notice, block: (1000, 1.0))
    assert agreeing() < 0.9 * len(texts)


def test_line_quality_of_held_out_documents(spark, odd_docs, no_docs):
    rng = random.Random(12)
    good = lambda: "\n".join(invented(rng, 9).capitalize() + "." for _ in range(rng.randint(1, 9)))
    bad = lambda: "\n".join([good(), *(" ".join(w + "||" for w in invented(rng, 9).split()) for _ in range(rng.randint(6, 9)))])
    rows = [((bad, good)[i % 2](), i % 2) for i in range(300)]
    model = line_quality.fit(spark.createDataFrame(rows[:200], "text string, quality int"))
    scores = model.score([t for t, _ in rows[200:]])
    assert np.mean((scores >= 0.5) == [q for _, q in rows[200:]]) > 0.95
    got = odd_docs.select(line_quality.score("text", model).alias("s")).collect()
    assert all(0 <= r["s"] <= 1 for r in got)
    assert line_quality.fit(spark.createDataFrame(rows[:0], "text string, quality int")) == 0.5
    assert line_quality.fit(spark.createDataFrame([("a", 1), ("b", 1), (None, 3)], "text string, quality int")) == 1.0


def test_a_frequent_text_does_not_swell_the_sample(spark):
    """Whatever text a third of the rows share, about a tenth of them are drawn."""
    for text in ("same", "other", "third"):
        docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 3 == 0, text).otherwise(F.col("id").cast("string")).alias("text"))
        copies = sampling.drawn(docs, F.lit(0.1)).filter(F.col("text") == text).count()
        assert 140 < copies < 260


def test_chain_probabilities_equal_a_sum_over_all_labels():
    from itertools import product
    rng = np.random.default_rng(3)
    lengths, moves = np.array([1, 4, 3]), np.exp(rng.normal(size=(2, 2)))
    scores = rng.normal(size=8)
    good, _ = line_quality.Chains(lengths).good(scores, moves)
    at = 0
    for n in lengths:
        weights = {y: np.prod([np.exp(s * k) for s, k in zip(scores[at:at + n], y)]) * np.prod([moves[a, b] for a, b in zip(y, y[1:])])
                   for y in product((0, 1), repeat=int(n))}
        for t in range(n):
            assert good[at + t] == pytest.approx(sum(w for y, w in weights.items() if y[t]) / sum(weights.values()))
        at += n


def test_spots_are_chains_behind_common_words(spark):
    texts = ["The cat sat on the old mat.", "the CAT, sat; on the old mat", "Cat sat. Mat", "", None, "of the"]
    rows = table(spark, texts).select("doc_id", spotsigs.spots(F.coalesce("text", F.lit(""))).alias("s")).orderBy("doc_id").collect()
    sets = [set(r["s"]) for r in rows]
    # start-cat-sat, the-cat-sat, on-old-mat, the-old-mat
    assert len(sets[0]) == 4 and sets[0] == sets[1] and len(sets[2]) == 2 and not sets[3] and not sets[4] and not sets[5]


def test_similar_documents_equal_those_of_all_pairs(spark, odd_docs, no_docs):
    rng = random.Random(31)
    texts = []
    for _ in range(12):
        words = [w for x in invented(rng, rng.randint(5, 60)).split() for w in ("the", x, x + "x")]
        for _ in range(6):
            texts.append(" ".join(words[:rng.randint(len(words) // 3, len(words))]))
    docs = table(spark, texts)
    sets = {r["doc_id"]: set(r["s"]) for r in docs.select("doc_id", spotsigs.spots(F.col("text")).alias("s")).collect()}
    share = lambda a, b: len(sets[a] & sets[b]) / len(sets[a] | sets[b])
    for least in (0.5, 0.8):
        want = {(a, b): share(a, b) for a in sets for b in sets if a < b and share(a, b) >= least}
        assert {(r["a"], r["b"]): r["likeness"] for r in spotsigs.similar(docs, least).collect()} == want and len(want) > 20
    assert all(r["a"] < r["b"] for r in spotsigs.similar(odd_docs).collect()) and spotsigs.similar(no_docs).count() == 0


def test_next_document_across_buckets(spark, no_docs):
    ids = [*range(0, 300, 3), 7, 7, None]
    docs = spark.createDataFrame([(i, f"text {n:03}", "", "", 1, "", "") for n, i in enumerate(ids)], COLUMNS)
    order = sorted(((i is None, -(i or 0), f"text {n:03}") for n, i in enumerate(ids)))
    want = {a[2]: b[2] for a, b in zip(order, order[1:] + order[:1])}
    got = {r["text"]: r["next"]["text"] for r in spotsigs.with_next(docs, 8).collect()}
    assert got == want
    assert spotsigs.with_next(no_docs, 8).count() == 0
    one = spotsigs.with_next(docs.filter("doc_id = 3"), 8).collect()
    assert len(one) == 1 and one[0]["next"]["text"] == one[0]["text"]
