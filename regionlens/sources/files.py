"""Flat files exchanged with people: report CSVs, flight JSON, household counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from regionlens import schemas

CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSXXX",
    "lineSep": "\n",
    # Text is exported exactly: no trimming of leading or trailing spaces.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def export_csv(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Write a report as CSV with a header line.

    Fields holding commas, quotes or line breaks are quoted with doubled inner
    quotes, NULL is an empty field and an empty string is ``""``.  With
    ``single_file`` the rows keep their order in one file (for small, ranked
    reports).  Lists and other nested values are written as JSON text.
    """
    nested = [f.name for f in df.schema.fields if isinstance(f.dataType, (ArrayType, MapType, StructType))]
    df = df.withColumns({name: F.to_json(f"`{name}`") for name in nested})
    out = df.coalesce(1) if single_file else df
    out.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


# A quoted empty field is read as this marker, then turned back into ''.
# (Spark would otherwise read it as NULL, like an unquoted empty field.)
_EMPTY_MARKER = "\u0000regionlens-empty\u0000"


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV written by ``export_csv`` with the report's schema; bad lines fail.

    An empty field is NULL and a quoted empty field ``""`` is the empty string.
    """
    frame = (
        spark.read.schema(schema).options(**CSV_OPTIONS)
        .option("emptyValue", _EMPTY_MARKER)
        .option("mode", "FAILFAST")
        .option("multiLine", "true")
        .csv(path)
    )
    columns = []
    for field in schema.fields:
        column = F.col(field.name)
        if isinstance(field.dataType, StringType):
            column = F.when(column == F.lit(_EMPTY_MARKER), F.lit("")).otherwise(column).alias(field.name)
        columns.append(column)
    return frame.select(*columns)


def load_households(spark: SparkSession, path: str) -> DataFrame:
    """TV households per TV region from a CSV with a header; a count that is
    not a whole number fails the load.  Region text is kept as written."""
    return (
        spark.read.schema(schemas.HOUSEHOLDS)
        .options(**CSV_OPTIONS)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def import_flights_json(spark: SparkSession, path: str) -> DataFrame:
    """Flights from exported JSON, one row per object, with the flights schema.

    A file may hold one JSON array of objects (as users export it) or one
    object per line (as ``export_flights_json`` writes).  Dates are yyyy-MM-dd
    text; a malformed object fails the import.  Repeated objects stay repeated.
    """
    options = {"mode": "FAILFAST", "dateFormat": "yyyy-MM-dd"}
    text = F.btrim("value", F.lit(" \t\r\n\ufeff"))
    as_array = F.from_json(text, ArrayType(schemas.FLIGHTS), options)
    lines = F.filter(F.split(text, "\\r?\\n"), lambda line: F.trim(line) != "")
    as_lines = F.transform(lines, lambda line: F.from_json(line, schemas.FLIGHTS, options))
    records = F.when(text.startswith("["), as_array).otherwise(as_lines)
    files = spark.read.text(path, wholetext=True)
    return files.select(F.explode(records).alias("f")).select("f.*")


def export_flights_json(flights: DataFrame, path: str) -> None:
    """Write flights as JSON Lines with every column, NULL day counts as null."""
    flights.write.mode("errorifexists").option("dateFormat", "yyyy-MM-dd").option(
        "ignoreNullFields", "false"
    ).json(path)
