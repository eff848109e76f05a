"""CSV in and out, faithful to quoted multi-line text.

The writer quotes every text field, doubles inner quotes and keeps outer
spaces; the typed reader parses records that span lines. A multi-line CSV file
cannot be split, so the writer leaves one file per task and the reader gets one
partition per file: writing with many tasks keeps reading parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "quoteAll": "false",
    "escapeQuotes": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "nanValue": "NaN",
}

# The writer leaves NULL as an unquoted empty field and the empty string as
# "". The reader's null marker is a lone NUL character, which unquoted empty
# fields map to, so a quoted "" stays an empty string instead of turning NULL.
READ_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "emptyValue": "",
    "nanValue": "NaN",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as header CSV with quoted text and doubled inner quotes."""
    df.write.mode(mode).options(**WRITE_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str | None = None,
             multiline: bool = True, infer: bool = False,
             na_tokens: list[str] | None = None) -> DataFrame:
    """Read header CSV.

    * ``schema`` types the columns directly; without it every field is text,
      or, with ``infer``, Spark infers the types in an extra pass.
    * ``multiline`` lets a quoted field span lines; without it every physical
      line is a record, as a plain line-based reader sees the file.
    * ``na_tokens`` reads every field as text, turns fields equal to a token
      into NULL, then converts to ``schema`` with ``try_cast``, so a malformed
      number becomes NULL instead of failing the read.
    """
    if na_tokens is not None:
        from pyspark.sql import functions as F

        text = read_csv(spark, path, None, multiline)
        mapped = text.select(*[F.when(~F.col(c).isin(*na_tokens), F.col(c)).alias(c) for c in text.columns])
        if schema is None:
            return mapped
        target = schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
        return mapped.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) for f in target.fields])
    reader = spark.read.options(**READ_OPTIONS).option("multiLine", str(multiline).lower())
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", str(infer).lower())
    if not multiline:
        reader = reader.option("mode", "PERMISSIVE")
    return reader.csv(path)
