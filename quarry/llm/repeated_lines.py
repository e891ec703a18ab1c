"""Removal of lines that stand in many documents: banners, menus, footers.

Lines are compared by a hash of their normal form.  The documents of each hash
are counted over the whole table, the places of frequent lines are gathered for
each document, and its other lines are joined again in order.

Everything is a DataFrame plan.  A line that a third of all documents share is
one row of a small broadcast table, so no task gets all of its places.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.session import checkpoint_dir

SPACE = " \t\n\x0b\f\r"
#: A frequent line is common if one in so many documents counted for frequent lines has it; there are at most 4096 such lines.
COMMON = 4096

REPEATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS place
    FROM documents),
keyed AS (
    SELECT *, translate(trim(line, concat(' ', chr(9), chr(10), chr(11), chr(12), chr(13))),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
frequent AS (
    SELECT key FROM keyed WHERE key <> '' GROUP BY key HAVING count(DISTINCT doc_id) >= 10)
SELECT doc_id, count(*) AS n_lines, count(f.key) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE f.key IS NULL), '')) AS kept_sha256
FROM keyed LEFT JOIN frequent f USING (key)
GROUP BY doc_id
"""


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends, with A-Z in lower case."""
    return F.translate(F.btrim(line, F.lit(SPACE)), ascii_uppercase, ascii_lowercase)


def _hash(line: Column, min_chars: int) -> Column:
    """Two independent 64-bit hashes of a line's key; null for shorter keys."""
    key = line_key(line)
    return F.when(F.char_length(key) >= min_chars, F.struct(
        F.xxhash64(key).alias("a"), F.xxhash64(F.lit(1), key).alias("b")))


def drop_repeated_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1) -> DataFrame:
    """Take out every line whose key stands in at least ``min_docs`` documents.

    ``docs`` needs ``doc_id`` and ``text``.  Lines end at ``\\n``; keys of fewer than
    ``min_chars`` characters stay always.  Returns ``doc_id``, ``text`` (as it was, or
    the other lines joined), ``n_lines`` and ``n_dropped``.  A null or empty text is
    one empty line and stays as it is.  Every row counts as a document of its own,
    also where ``doc_id`` is null or repeated.
    """
    checkpoint_dir(docs.sparkSession)
    # rows that agree in id and text lose the same lines, so the two name a row well enough
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("_row"))
    lines = F.split(F.coalesce("text", F.lit("")), "\n", -1)
    hashed = texts.select("_row", "doc_id", F.transform(lines, lambda x: _hash(x, min_chars)).alias("lines")).checkpoint()

    counted = hashed.select(F.explode(F.array_distinct("lines")).alias("line")).where("line IS NOT NULL")
    counted = counted.groupBy("line").agg(F.count(F.lit(1)).alias("documents")).where(F.col("documents") >= min_docs)
    frequent = counted.checkpoint()
    total = frequent.agg(F.sum("documents")).first()[0] or 0
    is_common = F.col("documents") * COMMON >= total
    common = F.broadcast(frequent.where(is_common).select("line", F.lit(True).alias("common")))

    places = hashed.select("_row", "doc_id", F.posexplode("lines").alias("place", "line")).where("line IS NOT NULL")
    places = places.join(common, "line", "left")
    rest = places.where("common IS NULL").join(frequent.where(~is_common), "line", "left_semi")
    found = places.where("common").unionByName(rest).groupBy("_row", "doc_id").agg(F.collect_set("place").alias("_dropped"))

    same = texts["_row"].eqNullSafe(found["_row"]) & texts["doc_id"].eqNullSafe(found["doc_id"])
    joined = texts.join(found, same, "left").select(texts["doc_id"], "text", "_dropped")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_dropped"))
    split = joined.withColumns({"_lines": lines, "_kept": kept})
    rebuilt = F.array_join(F.transform("_kept", lambda i: F.get(F.col("_lines"), i)), "\n")
    return split.select("doc_id", F.when(F.col("_dropped").isNull(), F.col("text")).otherwise(rebuilt).alias("text"),
                        F.size("_lines").cast("long").alias("n_lines"),
                        F.coalesce(F.size("_dropped"), F.lit(0)).cast("long").alias("n_dropped"))
