"""CSV sinks and their read-back.

Per-part outputs are written as directories partitioned by the output file
name (the distributed form of "one CSV file per part"). Options keep the
published format: a header, ``"`` quoting with doubled quotes, ``\\n`` line
ends, values written untrimmed, NULL written as an empty field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "nullValue": "",
    "emptyValue": "",
    "encoding": "UTF-8",
}

READ_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}


def write_partitioned_csv(df: DataFrame, path: str, partition_cols: list[str],
                          columns: list[str], mode: str = "append") -> None:
    """Writes ``columns`` as CSV under ``path``, one directory per partition value.

    With ``mode="overwrite"`` only the partitions present in ``df`` are replaced
    (dynamic partition overwrite), which makes a batch write idempotent on its
    partition key. Rows are brought together by partition first, so that one
    value makes about one file; adaptive execution splits very large values.
    """
    (df.select(*partition_cols, *columns).hint("rebalance", *partition_cols)
     .write.mode(mode)
     .option("partitionOverwriteMode", "dynamic")
     .options(**WRITE_OPTIONS)
     .partitionBy(*partition_cols)
     .csv(path))


def read_partitioned_csv(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Reads back a directory written by :func:`write_partitioned_csv` as strings.

    Partition columns come back from the directory names; empty fields are NULL.
    """
    schema = StructType([StructField(c, StringType()) for c in columns])
    return (spark.read.options(**READ_OPTIONS)
            .option("basePath", path)
            .option("recursiveFileLookup", "false")
            .schema(schema).csv(path))


def format_csv_line(values: list, options: dict | None = None):
    """A CSV line (minimal quoting, doubled quotes) of the given columns."""
    opts = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false",
            "ignoreTrailingWhiteSpace": "false", "nullValue": "", "emptyValue": ""}
    opts.update(options or {})
    fields = [v.alias(f"c{i}") for i, v in enumerate(values)]
    return F.to_csv(F.struct(*fields), opts)
