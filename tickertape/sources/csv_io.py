"""CSV folders in the dialect of Python's ``csv`` module.

Writers produce a Spark output folder (one or more part files) with a header,
CRLF line ends, quotes doubled inside quoted fields and null written as an
empty field.  Empty text is written as ``""``, which readers of these folders tell from null.  Readers take every column as text and bind by header name; a
schema passed to the CSV reader would bind by position, so none is passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "lineSep": "\r\n",
    "emptyValue": '""',
    "nullValue": "",
    "encoding": "UTF-8",
    # Text is exact: Spark's writer would otherwise trim outer white space.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "quote": '"',
    "inferSchema": "false",
    "encoding": "UTF-8",
    "mode": "PERMISSIVE",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# For folders that :func:`write_csv` wrote.  In other files every empty field is null; here
# only an unquoted one is, for which this character stands while the file is read.
OWN_READ_OPTIONS = READ_OPTIONS | {"nullValue": "\0", "multiLine": "true"}


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Overwrite ``path`` with ``df`` as a CSV folder.

    ``single_file`` coalesces to one part file; use it only for outputs of a
    known small size such as a report of a few rows.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)


def read_text_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """A CSV file or folder with a header; every column is a string.

    Files are split across tasks line by line.  ``multi_line`` allows quoted
    fields that hold line breaks, at the cost of reading each file in one
    task.
    """
    reader = spark.read.options(**READ_OPTIONS)
    if multi_line:
        reader = reader.option("multiLine", "true")
    return reader.csv(path)
