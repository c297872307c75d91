"""The whole preparation of a corpus, from documents to sequences."""

import random

import corpus_pipeline
from fleetpulse.llm import packing
from fleetpulse.llm.queries import tokenizer_file
from tests.llm.conftest import COLUMNS, invented


def test_copies_go_and_odd_rows_pass_through_all_stages(spark, odd_docs, tmp_path):
    rng = random.Random(31)
    texts = [invented(rng, 120) for _ in range(30)]
    rows = [(100 + i, t, "en", "a", 1, "", "") for i, t in enumerate([*texts, *texts[:10]])]
    spark.createDataFrame(rows, COLUMNS).unionByName(odd_docs).write.parquet(f"{tmp_path}/documents.parquet")
    found = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).select("doc_id").distinct().collect()}
    assert found and not found & set(range(130, 140)) and not found & {1, 2, 3, 4}


def test_chunks_that_hold_the_mark_between_chunks_keep_their_ids():
    encode = packing.ChunkEncoder(tokenizer_file("word_bpe_49k.json"))
    texts = ["one | two", "x|y || z", "|", "", None, "plain words only"]
    expected = [encode.tokenizer.encode(t or "", add_special_tokens=False).ids + [packing.END_ID] for t in texts]
    assert [list(memoryview(x).cast("I")) for x in encode(texts)] == expected
