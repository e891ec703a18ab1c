"""Table readers and writers.

Every reader returns a lazy DataFrame, so column pruning and filters of the
job reach the Parquet scan.  Readers of CSV and JSON take declared types and fail
on what does not fit them, at the latest when the rows are read.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

#: Timestamps in exports keep their microseconds.
TIMESTAMP = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def _strict(reader: DataFrameReader, schema: StructType | str) -> DataFrameReader:
    """A value that does not parse, or a header with other columns, fails the job that reads it."""
    return reader.schema(schema).option("mode", "FAILFAST").option("timestampNTZFormat", TIMESTAMP).option("encoding", "UTF-8")


def _without_empty_texts(df: DataFrame) -> DataFrame:
    return df.withColumns({f.name: F.nullif(F.col(f"`{f.name}`"), F.lit("")) for f in df.schema.fields if isinstance(f.dataType, StringType)})


def scan_csv(spark: SparkSession, path: str, schema: StructType | str, sep: str = ",") -> DataFrame:
    """A quoted UTF-8 CSV with a header and declared types.

    Quotes are doubled inside of quotes; line breaks, backslashes and edge spaces are part
    of a text.  An empty field, quoted or not, is null; words like ``NA`` are texts.
    """
    reader = _strict(spark.read, schema).options(header=True, sep=sep, quote='"', escape='"', multiLine=True, lineSep="\n",
                                                 enforceSchema=False)
    return _without_empty_texts(reader.csv(path))


def scan_csv_dated(spark: SparkSession, path: str, schema: StructType | str, sep: str = ";",
                   date_format: str = "dd.MM.yyyy") -> DataFrame:
    """As ``scan_csv``, for dates in ``date_format``."""
    reader = _strict(spark.read, schema).options(header=True, sep=sep, quote='"', escape='"', multiLine=True, lineSep="\n",
                                                 enforceSchema=False, dateFormat=date_format)
    return _without_empty_texts(reader.csv(path))


_INDEX_COLUMN = re.compile(r"^(_c\d+|Unnamed: \d+)$")


def scan_csv_drop_index(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """As ``scan_csv``, without leftover index columns."""
    df = scan_csv(spark, path, schema)
    return df.drop(*[c for c in df.columns if _INDEX_COLUMN.match(c)])


def scan_json_records(spark: SparkSession, path: str, schema: StructType | str, multiline: bool = True) -> DataFrame:
    """JSON arrays of objects (``multiline``) or JSON Lines, with declared types."""
    return _without_empty_texts(_strict(spark.read, schema).option("multiLine", multiline).json(path))


def sink_scores_csv(df: DataFrame, path: str, id_col: str = "lead_id",
                    score_col: str = "score") -> DataFrame:
    """Write ``(id, score)`` as CSV with a header and read it back.

    The folder is created by Spark.  The returned frame is the file as read
    back with an explicit schema, so a caller can check what was written.
    """
    out = df.select(F.col(id_col).cast("string").alias(id_col),
                    F.col(score_col).cast("double").alias(score_col))
    out.write.mode("overwrite").option("header", True).csv(path)
    return (df.sparkSession.read.option("header", True)
            .schema(f"{id_col} STRING, {score_col} DOUBLE").csv(path))
