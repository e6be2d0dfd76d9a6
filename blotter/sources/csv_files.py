"""Reading incident CSV files from storage.

Two readers:

- ``read_incident_csv``: Spark's CSV source for files that share one header
  layout. Every field is read as text using the header (a fixed schema would
  bind by position and silently misread a file with another column order),
  missing-value tokens become null, columns are selected by name and then
  typed. Files stay splittable, so a large file is read by many tasks.
- ``read_csv_extract_files``: files whose headers may differ. Lines
  are numbered within their file and typed with its own header by
  ``sources.extracts``; lines that cannot be typed come back with a reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.sources import extracts


def read_raw_csv(spark: SparkSession, path: str, multiline: bool = False, strict: bool = True) -> DataFrame:
    """All columns of the CSV files as text, named by the header. Quoted
    fields may hold commas and doubled quotes; ``multiline`` allows line
    breaks inside quotes but makes each file one task.

    Fields that a row lacks are null. With ``strict``, a row with more fields than the
    header fails the query; otherwise the surplus is dropped."""
    reader = (
        spark.read.option("header", "true")
        .option("escape", '"')
        .option("multiLine", "true" if multiline else "false")
        .option("enforceSchema", "false")
        .option("mode", "PERMISSIVE")
    )
    raw = reader.csv(path)
    if not strict:
        return raw
    # Spark keeps the text of rows with another number of fields; one more column tells which have too many.
    names = raw.columns
    kept = reader.schema(T.StructType([*raw.schema.fields, T.StructField("_corrupt_record", T.StringType())])).csv(path)
    fields = F.from_csv("_corrupt_record", ", ".join(f"f{k} string" for k in range(len(names) + 1)), {"escape": '"', "nullValue": "\u0001"})
    surplus = F.col("_corrupt_record").isNotNull() & fields[f"f{len(names)}"].isNotNull()
    failure = F.raise_error(F.concat(F.lit("row with too many fields: "), F.col("_corrupt_record"))).cast("boolean")
    return kept.filter(F.when(surplus, failure).otherwise(F.lit(True))).select(*(f"`{name}`" for name in names))


def missing_header_columns(raw: DataFrame, required=extracts.REQUIRED_HEADER) -> list[str]:
    """Required header names absent from the files (no job runs)."""
    return [c for c in required if c not in raw.columns]


def type_incident_columns(raw: DataFrame, strict: bool = True) -> DataFrame:
    """Select the known columns by header name and type them; absent
    optional columns are null. Missing-value tokens become null. With
    ``strict``, a malformed value fails the query; otherwise it becomes
    null."""
    cols = []
    for header, name, kind in extracts.EXTRACT_COLUMNS:
        if header in raw.columns:
            v = F.col(f"`{header}`")
            v = F.when(~v.isin(*extracts.NULL_TOKENS), v)
        else:
            v = F.lit(None).cast("string")
        typed = extracts.typed_value(v, kind)
        if strict and kind != "string":
            typed = F.when(v.isNull() | typed.isNotNull(), typed).otherwise(
                F.raise_error(F.concat(F.lit(f"malformed {header}: "), v))
            )
        cols.append(typed.alias(name))
    return raw.select(*cols)


def read_incident_csv(spark: SparkSession, path: str, strict: bool = True) -> DataFrame:
    """Typed incident rows of CSV files sharing one header layout; raises when
    a required column is missing from the header."""
    raw = read_raw_csv(spark, path, strict=strict)
    missing = missing_header_columns(raw)
    if missing:
        raise ValueError(f"CSV header lacks required columns: {missing}")
    return type_incident_columns(raw, strict)


def text_lines(files: DataFrame) -> DataFrame:
    """Lines of a text source as ``(file_name, block, line)``; ``block`` is
    where the part of the file that a task read begins. The source must be
    told that only a line feed ends a line."""
    return files.select(F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("block"), F.col("value").alias("line"))


def numbered_lines(lines: DataFrame) -> DataFrame:
    """``(file_name, line_number, line)`` of the lines that ``text_lines`` gives.

    A task reads a part of a file in order, so a line's number is its place in
    its part plus the lines of the parts before. A large file stays spread over
    many tasks, and only the counts of its parts are brought together.
    """
    placed = lines.withColumn("_place", F.monotonically_increasing_id())
    parts = placed.groupBy("file_name", "block").agg(F.min("_place").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("file_name", "block", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return placed.join(parts, ["file_name", "block"]).select(
        "file_name", (F.col("_before") + F.col("_place") - F.col("_first") + 1).alias("line_number"), "line"
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files under ``path`` as ``(file_name, line_number, line)``."""
    files = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").format("text").load(path)
    return numbered_lines(text_lines(files))


def read_csv_extract_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Typed rows and quarantined lines of CSV files whose headers may differ;
    each file binds its columns by its own header."""
    parsed = extracts.parse_extract_lines(read_lines(spark, path))
    return extracts.typed_extract_rows(parsed), extracts.quarantined_extract_lines(parsed)
