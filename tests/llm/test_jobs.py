"""Jobs and pipeline stages over tables that the tests make up."""

from __future__ import annotations

import zlib
from functools import partial

import corpus_pipeline
from quarry.llm import jobs, toxicity

SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG"


def test_labels_of_held_out_documents_change_no_score(spark, tmp_path, monkeypatch):
    texts = [f"{'vile rotten' if i % 4 == 0 else 'kind mild'} words {i % 7} and {i % 5}" for i in range(200)]
    spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in enumerate(texts)], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    # few enough to draw a sample, which must not depend on held-out labels either
    monkeypatch.setattr(jobs, "fit_toxicity", partial(toxicity.fit_toxicity, learn_from=30))
    found = []
    for flip in (False, True):
        held_out = [zlib.crc32(str(i).encode()) % 5 == 0 for i in range(200)]
        rows = [(i, int((i % 4 == 0) != (flip and held_out[i]))) for i in range(200)]
        root = f"{tmp_path}/{flip}"
        spark.read.parquet(f"{tmp_path}/documents.parquet").write.parquet(f"{root}/documents.parquet")
        spark.createDataFrame(rows, "doc_id LONG, toxic INT").repartition(1).write.parquet(f"{root}/labels.parquet")
        found.append({r["doc_id"]: r["score"] for r in jobs.toxicity_scores(spark, root).collect()})
    assert found[0] == found[1] and len(found[0]) == 200


def test_mixed_texts_start_with_their_first_word(spark):
    texts = {i: f"\n\t{i} " + " ".join(f"w{k}" for k in range(i % 9 + 1)) for i in range(60)}
    docs = spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t)) for i, t in texts.items()], SCHEMA)
    rows = corpus_pipeline.mixed_sources(spark, docs, "").collect()
    assert any(r["text"] != texts[r["doc_id"]] for r in rows)
    for r in rows:
        words = r["text"].split()
        assert words and words == texts[r["doc_id"]].split()[:len(words)]
        assert r["text"] in (texts[r["doc_id"]], " ".join(words)) and r["n_chars"] == len(r["text"])
