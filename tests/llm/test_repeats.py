"""Removal of repeated strings and passages against a search of every window."""

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from fleetpulse.llm import automata, suffix_runs
from fleetpulse.llm.repeats import Units, run_hashes
from tests.llm.conftest import COLUMNS, invented



def expected(sequences: list[list], length: int) -> list[list[bool]]:
    """Which units are covered by a window that occurs twice."""
    windows = Counter(tuple(s[i:i + length]) for s in sequences for i in range(len(s) - length + 1))
    out = []
    for s in sequences:
        gone = [False] * len(s)
        for i in range(len(s) - length + 1):
            if windows[tuple(s[i:i + length])] > 1:
                gone[i:i + length] = [True] * length
        out.append(gone)
    return out


def corpus() -> list[str | None]:
    rng = random.Random(3)
    passages = [invented(rng, n) for n in (14, 25, 40, 90)]
    texts = [None, "", "x", "of " * 300, "of " * 280, "ab" * 400]
    for i in range(60):
        parts = [invented(rng, rng.randint(0, 40)), rng.choice(passages), invented(rng, rng.randint(0, 9)), rng.choice(passages)]
        p = rng.choice(passages)
        cut = rng.randint(0, len(p))
        texts.append(" ".join(parts) + p[cut:cut + rng.randint(0, 300)])
    return texts + texts[8:12]


@pytest.mark.parametrize("most", [5000, 3])
def test_repeated_bytes_equal_a_search_of_every_window(spark, most):
    texts = corpus()
    docs = spark.createDataFrame([(i, t, None, None, 1, "", "") for i, t in enumerate(texts)], COLUMNS).repartition(5)
    units = Units(of=suffix_runs.BYTES.of, width=1, length=100, gram=16)
    got = {r["doc"]["doc_id"]: r["result"] for r in suffix_runs.deduplicated(docs, units, most).collect()}
    raw = [(t or "").encode() for t in texts]
    for i, (b, gone) in enumerate(zip(raw, expected([list(b) for b in raw], 100))):
        kept = bytes(c for c, g in zip(b, gone) if not g)
        spans = sum(g and not before for g, before in zip(gone, [False, *gone]))
        assert (got[i]["n_bytes"], got[i]["n_removed"], got[i]["n_spans"]) == (len(b), sum(gone), spans), i
        assert got[i]["kept_sha256"] == sha256(kept).hexdigest()


@pytest.mark.parametrize("most", [5000, 3])
def test_repeated_passages_equal_a_search_of_every_window(spark, most):
    texts = corpus()
    docs = spark.createDataFrame([(i, t, None, None, 1, "", "") for i, t in enumerate(texts)], COLUMNS).repartition(5)
    units = Units(of=automata.word_hashes, width=8, length=12, gram=4)
    got = {r["doc"]["doc_id"]: r["result"] for r in automata.deduplicated(docs, units, most).collect()}
    words = [(t or "").split() for t in texts]
    for i, (w, gone) in enumerate(zip(words, expected(words, 12))):
        kept = " ".join(x for x, g in zip(w, gone) if not g)
        assert (got[i]["n_words"], got[i]["n_removed"]) == (len(w), sum(gone)), i
        assert got[i]["kept_sha256"] == sha256(kept.encode()).hexdigest()


def test_run_hashes_depend_on_the_run_alone():
    values = np.array([3, 1, 4, 1, 5, 9, 2, 6, 3, 1, 4, 1, 5, 9, 2, 6], np.uint64)
    for n in (1, 2, 3, 5, 7, 8):
        h = run_hashes(values, n)
        assert len(h) == len(values) - n + 1 and (h[:9 - n] == h[8:]).all() and len(set(h.tolist())) >= 7 - (n == 1)


def test_merge_gives_all_suffixes_in_order_with_their_common_prefixes():
    rng = random.Random(1)
    runs = []
    for _ in range(7):
        run, last = [], b""
        for s in sorted(bytes(rng.choice(b"ab") for _ in range(rng.randint(0, 12))) for _ in range(rng.randint(0, 30))):
            common = suffix_runs.common_prefix(last, s)
            run.append((common, s[common:], "row"))
            last = s
        runs.append(run)
    out = list(suffix_runs.merged(runs))
    words = [s for _, s, _ in out]
    assert len(out) == sum(map(len, runs)) and words == sorted(words)
    assert [c for c, _, _ in out[1:]] == [suffix_runs.common_prefix(a, b) for a, b in zip(words, words[1:])]


def test_odd_rows_and_no_rows(odd_docs, no_docs):
    for module in (suffix_runs, automata):
        rows = module.deduplicated(odd_docs).collect()
        assert len(rows) == odd_docs.count()
        assert all(r["result"]["n_removed"] > 0 for r in rows if r["doc"]["doc_id"] in (6, 9))
        assert all(r["result"]["n_removed"] == 0 for r in rows if r["doc"]["doc_id"] in (1, 2, 3, 4, 5, 8, None))
        assert module.deduplicated(no_docs).count() == 0
    assert suffix_runs.without_repeats(odd_docs).columns == odd_docs.columns
