"""Near-duplicate documents: MinHash bands, sequential Bayesian verification, exact links.

Documents with equal shingle sets form a class, and only one of each class is
compared.  Classes that share bands of MinHash values, directly or through
others, form a cluster.  Inside a cluster the signatures of each pair are
compared a batch of values at a time, and the pair is dropped once the posterior
chance that it reaches the wanted similarity falls below ``MISS``.  What survives
is confirmed on the full shingle sets.

A cluster's texts travel to one task, which returns the groups it found, about
one row for each text: pairs are never listed.  A large cluster is cut into
blocks, and every block meets every other one.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.substrings import one_text_per_id
from quarry.llm.words import mix, ngram_hashes, slices, split_words
from quarry.session import checkpoint_dir, scratch_path

BANDS, ROWS = 25, 5
#: Chance to drop a pair that reaches the wanted similarity, at each batch.
MISS = 1e-6
#: Texts, and bytes of text, of one block; two blocks are compared at once.
BLOCK_TEXTS, BLOCK_BYTES = 1024, 8 << 20
#: Bytes of text that are compared in one call, on average.
TASK_BYTES = 4 << 20
#: Shingles whose occurrences are counted at once.
_COLUMNS = 4096
#: Links that one task joins.
LINKS = 250_000
_ROW_BITS = 12
_HASH_BITS = np.uint64(64 - _ROW_BITS)


def _small_slices(batch: pa.RecordBatch, text: str = "text") -> Iterator[pa.RecordBatch]:
    for rows in slices(batch, text):
        for a in range(0, rows.num_rows, 1 << _ROW_BITS):
            yield rows.slice(a, 1 << _ROW_BITS)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each text (the row in the high bits, then a 52-bit hash), sorted, and their number.

    Letters A-Z are lowered.  A text of fewer than ``size`` words has one shingle, all of it.
    """
    words = split_words(texts, lower=True)
    hashes, counts = words.hashes(), words.counts
    rows = np.repeat(np.arange(len(counts)), counts)
    grams = ngram_hashes(hashes, size)
    left = np.repeat(words.starts[1:], counts) - np.arange(len(hashes))
    fits = left[:len(grams)] >= size
    keys, owners = [grams[fits]], [rows[:len(grams)][fits]]
    for n in range(1, size):
        short = np.flatnonzero(counts == n)
        whole = np.full(len(short), n, np.uint64)
        for i in range(n):
            whole = mix(whole + hashes[words.starts[short] + i])
        keys.append(whole)
        owners.append(short)
    key, owner = np.concatenate(keys), np.concatenate(owners)
    found = np.unique((owner.astype(np.uint64) << _HASH_BITS) | (key >> np.uint64(_ROW_BITS)))
    return found, np.bincount((found >> _HASH_BITS).astype(np.int64), minlength=len(counts))


def _sketches(texts: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``n`` shingles, two sums that identify the set, and its MinHash ``signature``."""
    rng = np.random.default_rng(11)
    factors = rng.integers(1, 1 << 32, BANDS * ROWS, dtype=np.uint64).astype(np.uint32) | np.uint32(1)
    shifts = rng.integers(0, 1 << 32, BANDS * ROWS, dtype=np.uint64).astype(np.uint32)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in _small_slices(batch):
                found, counts = shingle_sets(rows.column("text"), size)
                plain = mix(found & np.uint64((1 << int(_HASH_BITS)) - 1))
                real = counts > 0
                starts = (np.cumsum(counts) - counts)[real]
                values = np.zeros((len(counts), BANDS * ROWS), np.uint16)
                sums = np.zeros((2, len(counts)), np.uint64)
                if len(starts):
                    sums[0, real] = np.add.reduceat(plain, starts)
                    sums[1, real] = np.add.reduceat(mix(plain + np.uint64(1)), starts)
                    low = plain.astype(np.uint32)
                    for i, (a, b) in enumerate(zip(factors, shifts)):
                        least = np.minimum.reduceat(low * a + b, starts)
                        values[real, i] = (least * np.uint32(0x9E3779B1)) >> np.uint32(16)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": rows.column("doc_id"), "n": pa.array(counts),
                    "set1": pa.array(sums[0].view(np.int64)), "set2": pa.array(sums[1].view(np.int64)),
                    "signature": pa.array([v.tobytes() for v in values], pa.binary())})

    return texts.mapInArrow(sketch, "doc_id LONG, n LONG, set1 LONG, set2 LONG, signature BINARY")


def _bands(classes: DataFrame) -> DataFrame:
    """``id`` and one ``key`` for each band of its signature."""
    def band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            values = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16)
            values = values.reshape(batch.num_rows, BANDS, ROWS).astype(np.uint64)
            keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), values.shape[:2]).copy()
            for i in range(ROWS):
                keys = mix(keys + np.uint64(0x9E3779B97F4A7C15)) + values[:, :, i]
            yield pa.RecordBatch.from_pydict({"id": pa.array(np.repeat(batch.column("id").to_numpy(), BANDS)),
                                              "key": pa.array(mix(keys).ravel().view(np.int64))})

    return classes.select("id", "signature").mapInArrow(band, "id LONG, key LONG")


def least_matches(values: int, similarity: float, miss: float = MISS) -> int:
    """Fewest equal values out of ``values`` for which the posterior chance of the similarity is ``miss`` or more.

    With a uniform prior that chance is P(Binomial(values + 1, similarity) <= matches).
    """
    total = 0.0
    for m in range(values + 1):
        total += comb(values + 1, m) * similarity**m * (1 - similarity)**(values + 1 - m)
        if total >= miss:
            return m
    return values


def _similar(left: np.ndarray, right: np.ndarray, batches: list[tuple[int, int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (row of ``left``, row of ``right``) of signatures that pass the test of every batch."""
    start, stop, least = batches[0]
    equal = np.zeros((len(left), len(right)), np.uint8)
    for v in range(start, stop):
        equal += left[:, v, None] == right[None, :, v]
    rows, cols = np.nonzero(equal >= least)
    found = []
    for at in range(0, len(rows), 1 << 18):
        i, j = rows[at:at + (1 << 18)], cols[at:at + (1 << 18)]
        same = equal[i, j].astype(np.int64)
        for start, stop, least in batches[1:]:
            same += (left[i, start:stop] == right[j, start:stop]).sum(1)
            alive = same >= least
            i, j, same = i[alive], j[alive], same[alive]
        found.append((i, j))
    return tuple(np.concatenate(x) for x in zip(*found)) if found else (rows, cols)


def _common(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Number of shingles that each set of ``left`` has in common with each set of ``right``."""
    sides = [(np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])) for sets in (left, right)]
    shared = np.intersect1d(sides[0][0], sides[1][0])
    places = []
    for keys, owners in sides:
        place = np.searchsorted(shared, keys)
        real = place < len(shared)
        real[real] = shared[place[real]] == keys[real]
        order = np.argsort(place[real], kind="stable")
        places.append((place[real][order], owners[real][order]))
    total = np.zeros((len(left), len(right)), np.float32)
    for at in range(0, len(shared), _COLUMNS):
        width = min(_COLUMNS, len(shared) - at)
        held = []
        for (place, owner), sets in zip(places, (left, right)):
            a, b = np.searchsorted(place, (at, at + width))
            has = np.zeros((len(sets), width), np.float32)
            has[owner[a:b], place[a:b] - at] = 1
            held.append(has)
        total += held[0] @ held[1].T
    return total.astype(np.int64)


def _first_reached(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``n`` nodes the smallest node that the links ``a``, ``b`` reach."""
    first = np.arange(n)
    while True:
        least = np.minimum(first[a], first[b])
        new = first.copy()
        np.minimum.at(new, a, least)
        np.minimum.at(new, b, least)
        new = new[new]
        if (new == first).all():
            return first
        first = new


def _linked(members: DataFrame, size: int, percent: int) -> DataFrame:
    """Links ``a``, ``b`` that connect what is linked within each pair of blocks.

    Two texts are linked if ``100 * common >= percent * union`` on their full
    shingle sets.  ``members`` has ``part`` (what one call compares), ``pair`` (of
    blocks), ``side`` (0 or 1; null if a block meets itself), ``id``, ``text`` and
    ``signature``.
    """
    batches = [(i, i + BANDS, least_matches(i + BANDS, percent / 100)) for i in range(0, BANDS * ROWS, BANDS)]

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("pair", "ascending"), ("side", "ascending"), ("id", "ascending")]).combine_chunks()
        ids, pairs = table["id"].to_numpy(), table["pair"].to_numpy()
        sides = table["side"].fill_null(-1).to_numpy()
        values = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint16).reshape(len(ids), -1)
        sets: list[np.ndarray] = []
        for batch in table.select(["text"]).to_batches():
            for rows in _small_slices(batch):
                found, counts = shingle_sets(rows.column("text"), size)
                sets += np.split(found & np.uint64((1 << int(_HASH_BITS)) - 1), np.cumsum(counts)[:-1])
        lengths = np.fromiter(map(len, sets), np.int64, len(sets))
        links = []
        bounds = np.append(np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])), len(ids))
        for lo, hi in zip(bounds[:-1], bounds[1:]):
            itself = sides[lo] < 0
            cut = lo if itself else lo + int(np.searchsorted(sides[lo:hi], 1))
            i, j = _similar(values[lo:hi if itself else cut], values[cut:hi], batches)
            i, j = i + lo, j + cut
            i, j = i[i < j], j[i < j]  # a block that meets itself lists each pair twice
            if not len(i):
                continue
            (left, i), (right, j) = (np.unique(x, return_inverse=True) for x in (i, j))
            common = _common([sets[x] for x in left], [sets[x] for x in right])[i, j]
            i, j = left[i], right[j]
            linked = 100 * common >= percent * (lengths[i] + lengths[j] - common)
            first = _first_reached(hi - lo, i[linked] - lo, j[linked] - lo)
            moved = np.flatnonzero(first != np.arange(hi - lo))
            links.append((ids[lo + first[moved]], ids[lo + moved]))
        a, b = (np.concatenate(x) for x in zip(*links)) if links else (np.zeros(0, np.int64),) * 2
        return pa.table({"a": a, "b": b})

    return members.groupBy("part").applyInArrow(compare, "a LONG, b LONG")


def _local_roots(links: DataFrame, step: int) -> DataFrame:
    """Union-find within each partition: every ``node`` and the node of lowest random rank it reaches there."""
    def rank(x: int) -> int:
        return ((x + step) * 0x9E3779B97F4A7C15 ^ (x >> 7) * 0xC4CEB9FE1A85EC53) >> 11 & ((1 << 52) - 1)

    def roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parent: dict[int, int] = {}

        def find(x: int) -> int:
            while (up := parent.setdefault(x, x)) != x:
                parent[x] = x = parent[up]
            return x

        for batch in batches:
            for x, y in zip(batch.column("a").to_pylist(), batch.column("b").to_pylist()):
                x, y = sorted((find(x), find(y)), key=lambda v: (rank(v), v))
                parent[y] = x
        found = [(x, find(x)) for x in list(parent)]
        found = [(x, r) for x, r in found if x != r]
        yield pa.RecordBatch.from_pydict({"node": pa.array([x for x, _ in found], pa.int64()),
                                          "root": pa.array([r for _, r in found], pa.int64()),
                                          "rank": pa.array([rank(r) for _, r in found], pa.int64())})

    return links.mapInArrow(roots, "node LONG, root LONG, rank LONG")


def merge_components(components: DataFrame, links: DataFrame) -> DataFrame:
    """Join the components (``id``, ``component``) that ``links`` (``a``, ``b``: ids) connect.

    Each step joins what is connected within a partition of the links and carries
    on with the links between partitions.  Ranks are drawn anew for each step, so
    chains across partitions shrink by a constant share.
    """
    for side in ("a", "b"):
        links = links.join(components.select(F.col("id").alias(side), F.col("component").alias(f"to_{side}")), side)
    links = links.select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).where("a <> b").distinct()
    step = 0
    while True:
        links = links.checkpoint()
        n = links.count()
        if not n:
            return components.checkpoint()
        found = _local_roots(links.repartition(n // LINKS + 1), step).checkpoint()
        moves = found.groupBy("node").agg(F.min(F.struct("rank", "root")).alias("to")).select("node", F.col("to.root").alias("to"))
        components = components.join(moves.withColumnRenamed("node", "component"), "component", "left").select(
            "id", F.coalesce("to", "component").alias("component"))
        links = found.join(moves, "node").select(F.col("to").alias("a"), F.col("root").alias("node"))
        links = links.join(moves, "node", "left").select("a", F.coalesce("to", "node").alias("b")).where("a <> b").distinct()
        step += 1


def _in_blocks(clusters: DataFrame, compared: DataFrame, bands: DataFrame, sizes: DataFrame) -> DataFrame:
    """Where each ``id`` is compared: the ``pair`` of blocks and its ``side`` there; with its ``bytes``.

    A cluster is compared as a whole, or band value by band value where its texts
    then meet fewer blocks, as in long chains of clusters.
    """
    n = F.count(F.lit(1))
    whole = clusters.join(compared, "id").groupBy("component").agg(
        (n * F.ceil(n / BLOCK_TEXTS) <= F.sum("meetings")).alias("whole"))
    clusters = clusters.join(whole, "component")
    units = clusters.where("whole").select("component", F.lit(0).cast("long").alias("key"), "id").unionByName(
        clusters.where("NOT whole").join(bands, "id").select("component", "key", "id")).join(sizes, "id")
    blocks = units.groupBy("component", "key").agg(F.least(n, F.greatest(
        F.ceil(n / BLOCK_TEXTS), F.ceil(F.sum("bytes") / BLOCK_BYTES))).alias("blocks"))
    own, other = F.pmod(F.xxhash64("id"), "blocks"), F.col("other")
    met = units.join(blocks, ["component", "key"]).withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    return met.select("id", "bytes", F.xxhash64("component", "key", F.least("own", other), F.greatest("own", other)).alias("pair"),
                      F.when(F.col("own") != other, (F.col("own") > other).cast("int")).alias("side"))


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Groups of documents linked by a shingle similarity of ``percent`` or more.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id``
    that links reach) and ``kept``, true for that document.  A text of fewer than
    ``shingle`` words is one shingle; null and empty texts are linked with nothing.
    Rows without ``doc_id`` are left out, and of several texts with one ``doc_id``
    the last in order counts.
    """
    spark = docs.sparkSession
    checkpoint_dir(spark)
    texts = one_text_per_id(docs)
    sketches = _sketches(texts, shingle).checkpoint()
    same_set = ["n", "set1", "set2"]
    classes = sketches.where("n > 0").groupBy(*same_set).agg(
        F.min("doc_id").alias("id"), F.max("signature").alias("signature")).checkpoint()

    bands = _bands(classes)
    shared = bands.groupBy("key").agg(F.count(F.lit(1)).alias("size"), F.min("id").alias("first")).where("size > 1")
    bands = bands.join(shared, "key").checkpoint()
    compared = bands.groupBy("id").agg(F.sum(F.ceil(F.col("size") / BLOCK_TEXTS)).alias("meetings")).checkpoint()
    path = scratch_path(spark, "compared-texts")
    texts.withColumnRenamed("doc_id", "id").join(compared.select("id"), "id").join(classes.select("id", "signature"), "id").select(
        "id", "text", "signature", F.octet_length("text").cast("long").alias("bytes")).write.parquet(path)
    compared_texts = spark.read.parquet(path)

    alone = compared.select("id", F.col("id").alias("component"))
    clusters = merge_components(alone, bands.select(F.col("first").alias("a"), F.col("id").alias("b")).where("a <> b").distinct())
    members = _in_blocks(clusters, compared, bands, compared_texts.select("id", "bytes")).checkpoint()
    parts = (members.agg(F.sum("bytes")).first()[0] or 0) // TASK_BYTES + 1
    members = members.drop("bytes").withColumn("part", F.pmod("pair", F.lit(parts))).join(compared_texts.drop("bytes"), "id")
    components = merge_components(alone, _linked(members, shingle, percent))

    smallest = components.groupBy("component").agg(F.min("id").alias("component_id"))
    groups = classes.drop("signature").join(components.join(smallest, "component").drop("component"), "id", "left")
    groups = groups.select(*same_set, F.coalesce("component_id", "id").alias("component_id"))
    found = sketches.drop("signature").join(groups, same_set, "left")
    component = F.coalesce("component_id", "doc_id")
    return found.select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"),
                        (F.col("doc_id") == component).alias("kept"))
