"""Near-duplicate classes against the components of all pairs."""

import math
import random
from functools import partial

import numpy as np
from pyspark.sql import functions as F

from fleetpulse.llm import near_duplicates as nd
from fleetpulse.llm.components import components
from tests.llm.conftest import COLUMNS, invented


def grouped(pairs: list[tuple[int, int]], n: int) -> list[int]:
    root = list(range(n))
    for a, b in sorted((min(p), max(p)) for p in pairs):
        a, b = root[a], root[b]
        root = [min(a, b) if r in (a, b) else r for r in root]
    return root


def weighted(text: str) -> dict[tuple, int]:
    """The weight of each shingle: sixteenths of the logarithm of its length."""
    words = text.lower().split()
    return {s: round(16 * math.log2(1 + len("".join(s).encode()))) for s in
            (tuple(words[i:i + 5]) for i in range(max(len(words) - 4, min(len(words), 1))))}


def share(a: dict, b: dict) -> float:
    return sum(a[s] for s in a.keys() & b.keys()) / sum((a | b).values())


def test_classes_equal_components_of_all_pairs(spark):
    rng = random.Random(11)
    texts = []
    for _ in range(25):
        words = invented(rng, rng.randint(3, 200)).split()
        for _ in range(rng.randint(1, 12)):
            copy = list(words)
            for _ in range(rng.choice((0, 0, 1, 1, 2, 6))):
                copy[rng.randrange(len(copy))] = invented(rng, 1)
            texts.append(" ".join(copy))
    docs = spark.createDataFrame([(i, t, None, None, 1, "", "") for i, t in enumerate(texts)], COLUMNS)
    sets = [weighted(t) for t in texts]
    pairs = [(i, j) for i in range(len(texts)) for j in range(i) if share(sets[i], sets[j]) >= 0.8]
    got = {r["doc_id"]: r["class_id"] for r in nd.classified(docs).collect()}
    assert [got[i] for i in range(len(texts))] == grouped(pairs, len(texts))
    kept = sorted(r["doc_id"] for r in nd.keep_one(docs).collect())
    assert kept == sorted(set(got.values()))


def edited(rng: random.Random, words: list[str], n: int) -> str:
    """The text with ``n`` words replaced, far enough apart to change five shingles each."""
    copy = list(words)
    for i in rng.sample(range(1, len(words) // 6 - 1), n):
        copy[6 * i] = invented(rng, 1) + "x"
    return " ".join(copy)


def test_hundreds_of_edited_copies_stay_with_their_original(spark):
    """Copies are 0.82 like the original, but only about 0.69 like each other."""
    rng = random.Random(21)
    words = invented(rng, 304).split()
    texts = [" ".join(words)] + [edited(rng, words, 6) for _ in range(400)]
    docs = spark.createDataFrame([(i, t, None, None, 1, "", "") for i, t in enumerate(texts)], COLUMNS)
    assert {r["class_id"] for r in nd.classified(docs).collect()} == {0}
    assert nd.classes(docs, part_bytes=100_000).select("root").distinct().count() == 1
    assert [r["doc_id"] for r in nd.keep_one(docs).collect()] == [0]


def test_repeated_lines_do_not_part_texts(spark):
    """One text of each pair also has a line of 40 words, 20 times; as sets of shingles they are 0.87 alike."""
    rng = random.Random(22)
    texts = []
    for _ in range(12):
        words, line = invented(rng, 304), invented(rng, 40)
        texts += [words, "\n".join([words] + [line] * 20)]
    docs = spark.createDataFrame([(i, t, None, None, 1, "", "") for i, t in enumerate(texts)], COLUMNS)
    assert all(r["class_id"] == r["doc_id"] // 2 * 2 for r in nd.classified(docs).collect())


def test_registers_agree_as_often_as_texts_are_alike():
    """Words that differ are long ones, so weights take the texts further apart than their numbers of shingles."""
    rng = random.Random(2)
    words = "a b c d e f g h i j k l m n o p q r s t u v w x y z".split()
    agreed, by_number = [], []
    for i in range(60):
        same = [rng.choice(words) for _ in range(300)]
        a, b = (" ".join(same + ["".join(rng.choice(words) for _ in range(60)) for _ in range(60)]) for _ in range(2))
        p, q = nd.signatures([a, b])
        a, b = weighted(a), weighted(b)
        agreed.append((p == q).mean() - share(a, b))
        by_number.append((p == q).mean() - len(a.keys() & b.keys()) / len(a | b))
    assert abs(np.mean(agreed)) < 0.02 and np.mean(by_number) < -0.1


def test_crowds_are_told_apart_by_rare_shingles(spark):
    """Pages of one template, about 0.7 alike, of which some are copied with a few words more."""
    rng = random.Random(24)
    template, texts = invented(rng, 200), []
    for i in range(200):
        page = f"{template} {invented(rng, 40)}"
        texts += [page, f"{page} {invented(rng, rng.randint(1, 60))}"] if i % 10 == 0 else [page]
    sets = [weighted(t) for t in texts]
    pairs = [(i, j) for i in range(len(texts)) for j in range(i) if share(sets[i], sets[j]) >= 0.8]
    docs = spark.createDataFrame([(i, t, None, None, 1, "", "") for i, t in enumerate(texts)], COLUMNS)
    signed = docs.select(F.col("doc_id").alias("node"), F.lit(0).cast("long").alias("root"), nd.signed("text").sketch.alias("sketch"), "text")
    left = {r["node"]: r["root"] for r in nd.told_apart(signed, 0.8).collect()}
    assert pairs and all(left[i] == left[j] for i, j in pairs) and len(left) <= 2 * 20
    got = {}
    for r in nd.classes(docs, part_bytes=50_000).collect():
        got.setdefault(r["root"], set()).add(r["id"])
    roots = grouped(pairs, len(texts))
    assert sorted(map(min, got.values())) == sorted(set(roots)) and all(len({roots[i] for i in ids}) == 1 for ids in got.values())


def test_large_groups_are_divided_and_stay_connected(spark):
    rng = random.Random(4)
    words = invented(rng, 150).split()
    rows = []
    for i in range(120):
        copy = list(words)
        copy[i] = invented(rng, 1)
        rows.append((f"{i:03}", " ".join(copy)))
    texts = (spark.createDataFrame(rows, "copy string, text string").select("copy", nd.signed("text").alias("s"))
             .select("copy", "s.*"))
    links = nd.candidates(texts, 0.8, block=16)
    assert components(links).filter("root <> '000'").count() == 0
    assert links.count() < 120 * 60


def test_pairs_in_large_groups_are_found(spark, monkeypatch):
    """Pages of one template, 0.6 alike, hold pairs that are 0.9 alike; groups count as large from 9 texts on."""
    monkeypatch.setattr(nd, "candidates", partial(nd.candidates, block=8))
    rng = random.Random(23)
    template, texts = invented(rng, 180), []
    for _ in range(150):
        page = f"{template} {invented(rng, 60)}"
        texts += [page, f"{page} {invented(rng, 15)}"]
    docs = spark.createDataFrame([(i, t, None, None, 1, "", "") for i, t in enumerate(texts)], COLUMNS)
    assert all(r["class_id"] == r["doc_id"] // 2 * 2 for r in nd.classified(docs).collect())


def test_components_of_chains_and_stars(spark):
    links = [(f"{i:04}", f"{i + 1:04}") for i in range(60)] + [("a", f"b{i}") for i in range(40)] + [("z", "z")]
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a string, b string")).collect()}
    assert {got[f"{i:04}"] for i in range(61)} == {"0000"} and {got[f"b{i}"] for i in range(40)} == {"a"} and len(got) == 102


def test_odd_rows_and_no_rows(odd_docs, no_docs):
    got = [(r["doc_id"], r["class_id"]) for r in nd.classified(odd_docs).collect()]
    assert len(got) == odd_docs.count() and got.count((6, 6)) == 2 and (1, 1) in got
    kept = nd.keep_one(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count() - 1
    assert nd.classified(no_docs).count() == 0 and nd.keep_one(no_docs).count() == 0
