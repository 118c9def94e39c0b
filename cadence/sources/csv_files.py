"""CSV folders in the exchange layout: header line, empty field for null,
timestamps as yyyy-MM-dd HH:mm:ss, RFC 4180 quoting (a quote inside a
quoted field is doubled).

Reads declare their schema, bind columns by the header (so swapped columns
fail instead of loading silently) and fail fast on malformed values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from cadence.schemas import CSV_TIMESTAMP_FORMAT, PLAYS_SCHEMA, SONGS_SCHEMA

_COMMON = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "timestampNTZFormat": CSV_TIMESTAMP_FORMAT,
    "timestampFormat": CSV_TIMESTAMP_FORMAT,
}

# On write, null is an empty field and an empty string a quoted empty field.
_WRITE = {"nullValue": "", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# On read, only an unquoted empty field is null: the parser reports it with
# this marker, which never occurs in text, while a quoted "" stays an empty string.
_READ = {"nullValue": "\u0000", "multiLine": "true", "ignoreLeadingWhiteSpace": "false",
         "ignoreTrailingWhiteSpace": "false"}


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Replace the folder at ``path`` with ``df`` as CSV part files, each with a header.

    Replacing means Spark removes what the folder held before: pass a
    folder that belongs to this output.

    Values are written exactly: surrounding spaces are kept and an empty
    string is written as a quoted empty field, so it reads back distinct
    from null. A frame without rows still writes a header-only file. With
    ``compression="gzip"`` the files are named .csv.gz; :func:`read_csv` reads
    them as it reads plain ones, since it takes each file whole either way.
    Compression is set to its fastest level, as it would else take most of the time.
    """
    (
        df.write.mode("overwrite")
        .option("compression", compression)
        .option("zlib.compress.level", "BEST_SPEED")
        .options(**_COMMON)
        .options(**_WRITE)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType, infer: bool = False) -> DataFrame:
    """Read a CSV folder written in the exchange layout.

    With a declared schema, columns are checked against the header and any
    value that does not parse fails the read. A folder may hold its files in
    subfolders such as ``batch=3``; their names add no column. ``infer=True``
    lets Spark infer types instead, as ad-hoc exploration does.
    """
    reader = spark.read.options(**_COMMON).options(**_READ)
    if infer:
        return reader.option("inferSchema", "true").csv(path)
    return (
        reader.schema(schema)
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .csv(path)
        .select(*schema.names)
    )


def read_logs(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """The play log from CSV: user_id, song_id, timestamp, duration_sec."""
    return read_csv(spark, path, PLAYS_SCHEMA, infer)


def read_songs(spark: SparkSession, path: str, infer: bool = False) -> DataFrame:
    """The catalog from CSV: song_id, title, artist, genre, mood."""
    return read_csv(spark, path, SONGS_SCHEMA, infer)
