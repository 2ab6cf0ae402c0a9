"""Delimited text files: CSV and TSV with a header, one or many files.

Reading with ``infer_schema=False`` (the default) keeps every column as
text, which is the safe way to load raw files whose fields may be dirty;
typing is then done explicitly (see ``plans.exams.typed_exam_rows``).
Schema inference costs an extra pass over the data and is opt-in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lectern.sources.tables import write_table


def read_delimited(
    spark: SparkSession,
    paths: str | Sequence[str],
    sep: str = ",",
    header: bool = True,
    infer_schema: bool = False,
    schema: str | None = None,
    multiline: bool = False,
    glob: str | None = None,
    null_marker: str | None = None,
) -> DataFrame:
    """Read one or more delimited files (each with its own header) as one table.

    Quoted fields may hold the separator, and quotes written twice; with ``multiline`` they may also
    hold line breaks.  ``glob`` keeps only matching file names.
    """
    reader = spark.read.option("header", header).option("sep", sep).option("escape", '"')
    if multiline:  # line breaks inside quotes stay as they are
        reader = reader.option("multiLine", True).option("lineSep", "\n")
    if schema is not None:
        reader = reader.schema(schema)
    elif infer_schema:
        reader = reader.option("inferSchema", True)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if null_marker is not None:
        reader = reader.option("nullValue", null_marker).option("emptyValue", "")
    return reader.csv(list(paths) if not isinstance(paths, str) else paths)


def read_csv(spark: SparkSession, paths: str | Sequence[str], infer_schema: bool = False, **options) -> DataFrame:
    """Comma-separated files with a header row."""
    return read_delimited(spark, paths, ",", True, infer_schema, **options)


def read_tsv(spark: SparkSession, paths: str | Sequence[str], **options) -> DataFrame:
    """Tab-separated labelled text with a header; quoted fields may span lines."""
    options.setdefault("multiline", True)
    return read_delimited(spark, paths, "\t", True, **options)


def write_csv(df: DataFrame, path: str, sep: str = ",", null_marker: str | None = None) -> str:
    """Write ``df`` as delimited part files with a header in each.

    Values are written exactly (no trimming).  With ``null_marker``, NULL is
    written as that text so it stays apart from the empty string.
    """
    writer = df.write
    if null_marker is not None:
        writer = writer.option("nullValue", null_marker).option("emptyValue", '""')
    (
        writer.mode("errorifexists")
        .option("header", True)
        .option("sep", sep)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return path


# Types in order of preference, and how their values are written.
VALUE_PATTERNS = {
    "boolean": r"(?i)^(?:true|false)\z",
    "int": r"^[+-]?[0-9]+\z",
    "bigint": r"^[+-]?[0-9]+\z",
    "double": r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z",
    "date": r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
}


def load_typed(raw: DataFrame, path: str) -> DataFrame:
    """Write an all-text table with each column in the first type that fits all its values.

    Returns position, column_name, data_type and filled_values (the values
    that aren't empty) per column.  A column without values stays text.
    """
    checks = []
    for i, name in enumerate(raw.columns):
        value = F.nullif(F.col(f"`{name}`"), F.lit(""))
        checks.append(F.count(value).alias(f"filled{i}"))
        checks += [F.count_if(value.rlike(pattern) & value.try_cast(kind).isNotNull()).alias(f"{kind}{i}") for kind, pattern in VALUE_PATTERNS.items()]
    found = raw.agg(*checks).first()
    types = []
    for i, name in enumerate(raw.columns):
        filled = found[f"filled{i}"]
        fitting = [kind for kind in VALUE_PATTERNS if filled and found[f"{kind}{i}"] == filled]
        types.append((i, name, fitting[0] if fitting else "string", filled))
    write_table(raw.select(*[F.nullif(F.col(f"`{name}`"), F.lit("")).cast(kind).alias(name) for _, name, kind, _ in types]), path)
    return raw.sparkSession.createDataFrame(types, "position int, column_name string, data_type string, filled_values long")
