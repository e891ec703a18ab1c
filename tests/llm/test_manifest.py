"""The dataset manifest against trees built in plain Python.  All documents are made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from quarry.llm.manifest import folded_root, path_text, prove, record_digest, verify_texts, write_manifest

SCHEMA = "doc_id LONG, text STRING, lang STRING, source STRING, n_chars LONG, received STRING, way STRING, digest STRING"


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row: tuple, text: str | None) -> str:
    fields = (row[0], row[3], row[2], row[4], text)
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in fields))


def _tree(leaves: list[str]) -> tuple[str, list[str]]:
    """The root, and each leaf's proof: its siblings level by level."""
    nodes, proofs = [(x, [i]) for i, x in enumerate(leaves)], [""] * len(leaves)
    while len(nodes) > 1:
        runs = [nodes[k:k + 16] for k in range(0, len(nodes), 16)]
        for run in runs:
            for digest, below in run:
                for i in below:
                    proofs[i] += "".join(x for x, b in run if b is not below)
        nodes = [(_hash("".join(x for x, _ in run)), [i for _, b in run for i in b]) for run in runs]
    return nodes[0][0], proofs


def _documents(sizes: dict) -> list[tuple]:
    rows, n = [], 0
    for source, size in sizes.items():
        for _ in range(size):
            text = [None, "", "A ß", "x" * 50000][n] if n < 4 else f"Text {n}"
            rows.append((n * 7 % 5003, text, None if n % 5 == 0 else "en", source, None if n % 7 == 0 else n,
                         text and text.lower() if n % 3 == 0 else text, "w", "d"))
            n += 1
    return rows


@pytest.mark.parametrize("sizes", [
    {None: 17, "b": 300, "a": 1, "é": 16, "": 2}, {"only": 40}, {"only": 1}, {f"s{i}": 1 + i % 2 for i in range(18)}])
def test_every_proof_leads_to_the_root(spark, sizes):
    rows = sorted(_documents(sizes))
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _tree([_leaf(r, r[1]) for r in rows if r[3] == s]) for s in sources}
    root, above = _tree([trees[s][0] for s in sources])
    expected = {}
    for s, more in zip(sources, above):
        for r, proof in zip((r for r in rows if r[3] == s), trees[s][1]):
            expected[r[0]] = (_leaf(r, r[1]), trees[s][0], root, proof + more, _leaf(r, r[1]) == _leaf(r, r[5]))
    found = verify_texts(spark.createDataFrame(rows, SCHEMA).repartition(3)).withColumn("proof", path_text()).collect()
    assert {r["doc_id"]: (r["leaf"], r["subroot"], r["root"], r["proof"], r["verified"]) for r in found} == expected
    assert all(r["verified"] == (r["folded_root"] == root) for r in found) and len(found) == len(rows)


def test_single_requests_repeated_rows_and_empty_tables(spark, tmp_path):
    rows = [(i // 2 if i < 80 else None, f"text {i // 4}", "en", "a", 1, "x", "w", "d") for i in range(90)]
    docs = spark.createDataFrame(rows, SCHEMA).select("doc_id", "source", record_digest("doc_id", "text").alias("leaf"))
    manifest = write_manifest(docs, f"{tmp_path}/repeated")
    proved = prove(manifest, manifest.leaves.where("doc_id IN (0, 17) OR doc_id IS NULL"))
    assert [r[0] for r in proved.select(folded_root("leaf")).collect()] == [manifest.root] * 14
    nodes = manifest.nodes.agg(F.count("digest"), F.count_distinct("digest")).first()
    assert nodes[0] == nodes[1] == 7
    assert verify_texts(spark.createDataFrame([], SCHEMA)).count() == 0
