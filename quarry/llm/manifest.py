"""A Merkle manifest of a dataset: one digest for all documents, and a proof for each.

The documents of a source are the leaves of a tree of sixteen-way nodes, and the
roots of the sources are those of one more tree.  A node's digest is the hash of
its children's digests, and nodes are stored as digest-to-children records, so
equal parts of two datasets are equal records.

A leaf's way from the root is written in hexadecimal digits, one for each node.
To prove leaves, the manifest is walked from the root down along the digits that
the requests share; each step adds the children not taken to the proof.  Near the
root that is a handful of rows, however many documents are asked for.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ordering import ordered_prefix
from quarry.session import checkpoint_dir, scratch_path

DIGEST = 64  # characters of a digest
_PATH = "array<struct<left: string, right: string>>"


class Manifest(NamedTuple):
    """``leaves`` has a row for each document with its ``way`` from the root; ``nodes`` the records by depth."""

    leaves: DataFrame
    nodes: DataFrame
    root: str | None
    source_depth: int
    depth: int


def record_digest(*fields: str | Column) -> Column:
    """Digest of a record: each field as ``-`` if null, else its number of bytes, ``:`` and its value."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def _digits(place: Column, size: Column) -> Column:
    """The place (from 0) among ``size`` in as many hexadecimal digits as the tree has levels."""
    width = F.when(size > 1, F.length(F.hex(size - 1))).otherwise(0)
    return F.when(size > 1, F.lpad(F.lower(F.hex(place)), width, F.lit("0"))).otherwise("")


def write_manifest(leaves: DataFrame, path: str) -> Manifest:
    """Build the trees over ``leaves`` and write them below the new folder ``path``.

    ``leaves`` needs ``doc_id``, ``source`` and ``leaf``, the document's digest; other
    columns stay beside it.  Leaves ascend by ``doc_id`` (null first, then by digest)
    within a source, sources by their bytes, null first.  Repeated rows are leaves of
    their own.  Without leaves there is no root.
    """
    spark = leaves.sparkSession
    checkpoint_dir(spark)
    # a key that is never null and sorts as the source does
    branch = F.when(F.col("source").isNull(), "").otherwise(F.concat(F.lit("="), "source"))
    keyed = leaves.withColumn("_branch", branch).checkpoint()
    placed = ordered_prefix(keyed, ["_branch"], [F.asc_nulls_first("doc_id"), "leaf"], position="_place", group_size="_size")
    branches = ordered_prefix(keyed.select("_branch").distinct(), [], ["_branch"], position="_nth", group_size="_branches")
    branches = branches.select("_branch", _digits(F.col("_nth") - 1, F.col("_branches")).alias("_source_way"))
    placed.join(branches, "_branch").withColumn(
        "way", F.concat("_source_way", _digits(F.col("_place") - 1, F.col("_size")))).withColumn(
        "source_depth", F.length("_source_way")).select(*leaves.columns, "way", "source_depth").write.parquet(f"{path}/leaves")
    leaves = spark.read.schema(spark.read.parquet(f"{path}/leaves").schema).parquet(f"{path}/leaves")
    source_depth, depth = leaves.agg(F.max("source_depth"), F.max(F.length("way"))).first()

    level = None
    for d in range(depth or 0, 0, -1):
        ends = leaves.where(F.length("way") == d).select("way", F.col("leaf").alias("digest"))
        level = ends if level is None else ends.unionByName(level)
        runs = level.groupBy(F.substring("way", 1, d - 1).alias("way")).agg(
            F.array_sort(F.collect_list(F.struct("way", "digest")))["digest"].alias("children"))
        nodes = runs.withColumn("children", F.array_join("children", "")).withColumn(
            "digest", F.sha2("children", 256)).checkpoint()
        nodes.select("digest", "children").dropDuplicates(["digest"]).write.parquet(f"{path}/nodes/depth={d - 1}")
        level = nodes.select("way", "digest")
    top = (leaves.select(F.col("leaf").alias("digest")) if level is None else level).first()
    records = spark.createDataFrame([], "digest STRING, children STRING, depth INT")
    if level is not None:
        records = spark.read.schema(records.schema).parquet(f"{path}/nodes")
    return Manifest(leaves, records, top and top["digest"], source_depth or 0, depth or 0)


def _descend(spark: SparkSession, manifest: Manifest, requests: DataFrame) -> DataFrame:
    """The proofs of ``requests``: rows of the manifest's leaves."""
    runs = requests.where(F.length("way") > 0).select(F.expr("left(way, length(way) - 1)").alias("way")).distinct()
    steps = F.transform(F.sequence(F.lit(1), F.length("way")), lambda n: F.substring(F.col("way"), F.lit(1), n))
    wanted = runs.where(F.length("way") > 0).select(F.explode(steps).alias("way")).distinct().checkpoint()

    at_root = F.lit(manifest.root if manifest.source_depth == 0 else None).cast("string")
    here = spark.range(1).select(F.lit("").alias("_from"), F.lit(manifest.root).alias("digest"), at_root.alias("_top"),
                                 F.array().cast(_PATH).alias("_above"))
    # a dataset of one document has no nodes
    proofs = [requests.where(F.length("way") == 0).withColumns({"subroot": at_root, "path": F.array().cast(_PATH)})]
    for d in range(manifest.depth):
        here = here.join(manifest.nodes.where(F.col("depth") == d).drop("depth"), "digest").drop("digest")
        digit = F.conv(F.substring("way", d + 1, 1), 16, 10).cast("int")
        child = F.substring(F.col("children"), digit * DIGEST + 1, F.lit(DIGEST))
        others = F.struct(F.substring(F.col("children"), F.lit(1), digit * DIGEST).alias("left"),
                          F.substring(F.col("children"), digit * DIGEST + DIGEST + 1, F.length("children")).alias("right"))
        top = child if d + 1 == manifest.source_depth else F.col("_top")
        path = F.concat(F.array(others), "_above").cast(_PATH)

        def step(rows: DataFrame) -> DataFrame:
            return rows.where(F.length("way") == d + 1).withColumn("_from", F.substring("way", 1, d)).join(here, "_from")

        proofs.append(step(requests).withColumns({"subroot": top, "path": path}).select(*proofs[0].columns))
        here = step(wanted).select(F.col("way").alias("_from"), child.alias("digest"), top.alias("_top"),
                                   path.alias("_above")).checkpoint()
    return reduce(DataFrame.unionByName, proofs)


def prove(manifest: Manifest, requests: DataFrame | None = None) -> DataFrame:
    """Add ``subroot``, the root of the document's source, and ``path`` to rows of the manifest's leaves.

    ``path`` leads from the leaf to the root: for each node the digests left and right
    of the one on the way.  ``requests`` are the leaves asked for; by default, all.
    """
    requests = manifest.leaves if requests is None else requests
    return _descend(requests.sparkSession, manifest, requests)


def folded_root(leaf: str | Column, path: str | Column = "path") -> Column:
    """The root that a leaf and its path lead to."""
    leaf = F.col(leaf) if isinstance(leaf, str) else leaf
    return F.aggregate(path, leaf, lambda below, node: F.sha2(F.concat(node["left"], below, node["right"]), 256))


def path_text(path: str | Column = "path") -> Column:
    """All digests of a path, one after the other."""
    return F.array_join(F.transform(path, lambda node: F.concat(node["left"], node["right"])), "")


def verify_texts(docs: DataFrame, received: str = "received") -> DataFrame:
    """Check texts as received against a manifest of the documents.

    ``docs`` needs ``doc_id``, ``source``, ``lang``, ``n_chars``, ``text`` and the column
    ``received``, the text to check.  Returns ``doc_id``, ``leaf``, ``subroot``, ``root``,
    ``path``, ``folded_root`` (from the text received) and ``verified``.
    """
    spark = docs.sparkSession
    record = ["doc_id", "source", "lang", "n_chars"]
    leaves = docs.select("doc_id", "source", record_digest(*record, "text").alias("leaf"),
                         record_digest(*record, received).alias("received"))
    manifest = write_manifest(leaves, scratch_path(spark, "manifest"))
    root = F.lit(manifest.root).cast("string")
    proved = prove(manifest).withColumn("folded_root", folded_root("received"))
    return proved.select("doc_id", "leaf", "subroot", root.alias("root"), "path", "folded_root",
                         (F.col("folded_root") == root).alias("verified"))
