"""Delimited text: typed scans, line splitting, tagged record files, CSV output."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# White space removed from the two ends of a raw line: space, tab, CR, LF.
LINE_EDGE_BLANKS = r"^[ \t\r\n]+|[ \t\r\n]+$"

# Writer and reader options under which text comes back unchanged: blanks,
# quotes, backslashes and line breaks included; empty text becomes null.  A file
# whose fields may hold line breaks is read by one task, so files are kept small.
UNCHANGED_TEXT = {"escape": '"', "emptyValue": "", "ignoreLeadingWhiteSpace": "false",
                  "ignoreTrailingWhiteSpace": "false", "multiLine": "true", "lineSep": "\n",
                  "maxRecordsPerFile": "200000"}


def read_delimited(spark: SparkSession, path: str, schema: T.StructType, sep: str = ",",
                   header: bool = True, options: Mapping[str, str] | None = None) -> DataFrame:
    """Typed scan of delimited text; a value that does not fit its type is null."""
    return (spark.read.schema(schema).options(**(options or {}))
            .option("sep", sep).option("header", str(header).lower())
            .option("mode", "PERMISSIVE").csv(path))


def read_csv_inferred(spark: SparkSession, path: str, columns: Sequence[str] | None = None,
                      multiline: bool = False) -> DataFrame:
    """CSV with a header and inferred types, optionally keeping some columns.

    Inference reads the data an extra time; prefer :func:`read_delimited`
    with a declared schema for production inputs.
    """
    df = (spark.read.options(**UNCHANGED_TEXT).option("header", "true").option("inferSchema", "true")
          .option("multiLine", str(multiline).lower()).csv(path))
    return df.select(*columns) if columns else df


def typed_or_bad(texts: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Split records of text into typed ones and bad ones.

    ``texts`` has the columns of ``schema``, all as text.  A record is bad if
    one of its fields holds text that is no value of the field's type; it
    keeps all its fields as they were.  A null field is null in any type.
    """
    fields = {f.name: F.col(_quoted(f.name)) for f in schema}
    typed = {f.name: fields[f.name].try_cast(f.dataType) for f in schema}
    bad = reduce(or_, [fields[name].isNotNull() & typed[name].isNull() for name in fields], F.lit(False))
    return texts.filter(~bad).select(*[typed[name].alias(name) for name in fields]), texts.filter(bad)


def strip_line(col: Column | str) -> Column:
    """Remove blanks, tabs, CR and LF from both ends (not from inside)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(c, LINE_EDGE_BLANKS, "")


def split_fields(col: Column | str, sep: str = ",") -> Column:
    """Split a stripped line at every separator, keeping empty fields.

    No quoting is understood; an empty line gives one empty field.
    """
    return F.split(strip_line(col), _regex_literal(sep), -1)


def read_split_lines(spark: SparkSession, path: str, sep: str = ",") -> DataFrame:
    """One array of fields per text line (no quoting)."""
    return spark.read.text(path).select(split_fields("value", sep).alias("fields"))


def _regex_literal(sep: str) -> str:
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch for ch in sep)


def csv_field(col: Column | str, dtype: T.DataType | None = None) -> Column:
    """Render one value as unquoted delimited text; null becomes empty.

    Floats are written in the shortest form that reads back as the same
    float, with at least one digit after the point.
    """
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(dtype, (T.FloatType, T.DoubleType)):
        text = c.cast("string")
        text = F.when(text.rlike(r"^-?[0-9]+$"), F.concat(text, F.lit(".0"))).otherwise(text)
    else:
        text = c.cast("string")
    return F.coalesce(text, F.lit(""))


def to_tagged_lines(df: DataFrame, tag_col: str = "type") -> DataFrame:
    """Render rows as comma-joined lines in column order, tag first.

    Output columns: ``tag`` (the tag value) and ``line``.
    """
    fields = [csv_field(f.name, f.dataType) for f in df.schema.fields]
    return df.select(F.col(tag_col).alias("tag"), F.concat_ws(",", *fields).alias("line"))


def parse_tagged_lines(lines: DataFrame, tag: str, schema: T.StructType,
                       line_col: str = "line") -> DataFrame:
    """Keep the lines whose first field is ``tag`` and type the remaining fields.

    Fields are read positionally into ``schema``; an empty field, or one that
    is not a valid value of its type, becomes null.
    """
    fields = F.split(F.col(line_col), ",", -1)
    routed = lines.select(fields.alias("_f")).filter(F.col("_f")[0] == F.lit(tag))
    cols = []
    for i, field in enumerate(schema.fields, start=1):
        raw = F.get(F.col("_f"), i)
        raw = F.when(raw == F.lit(""), F.lit(None)).otherwise(raw)
        if isinstance(field.dataType, T.StringType):
            cols.append(raw.alias(field.name))
        else:
            cols.append(raw.try_cast(field.dataType).alias(field.name))
    return routed.select(*cols)


def read_tagged_records(spark: SparkSession, path: str,
                        schemas: Mapping[str, T.StructType]) -> dict[str, DataFrame]:
    """Route each line of a mixed text file to a typed table by its first field.

    Lines with other tags are ignored.  The file is scanned once per tag, so
    each table keeps its own column pruning and filter.
    """
    lines = spark.read.text(path).withColumnRenamed("value", "line")
    return {tag: parse_tagged_lines(lines, tag, schema) for tag, schema in schemas.items()}


def write_delimited(df: DataFrame, path: str, header: bool = False, sep: str = ",",
                    options: Mapping[str, str] | None = None) -> None:
    """Store a result as delimited text, replacing earlier output at ``path``."""
    (df.write.mode("overwrite").options(**(options or {})).option("header", str(header).lower())
       .option("sep", sep).csv(path))


# What the non-empty fields of a column must look like for each kind, most
# specific first, and the type as which they must be readable.
FIELD_KINDS = (
    ("integer", r"\A-?[0-9]+\z", "bigint"),
    ("number", r"\A-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z", "double"),
    ("boolean", r"\A(true|false)\z", "boolean"),
    ("date", r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z", "date"),
    ("timestamp", r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z",
     "timestamp_ntz"),
)


def profile_fields(table: DataFrame) -> DataFrame:
    """``(position, column_name, kind, filled, distinct_values)`` for each column of text.

    ``kind`` is the first of ``FIELD_KINDS`` that fits every non-empty field,
    else ``text``.  Fields are counted per value first, so each distinct
    value is examined once and a frequent one crosses the shuffle as a count.
    """
    spark = table.sparkSession
    cells = table.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("position"), F.col(_quoted(c)).alias("value"))
        for i, c in enumerate(table.columns)])).alias("cell")).select("cell.*")
    values = (cells.filter(F.col("value") != "").groupBy("position", "value")
                   .agg(F.count(F.lit(1)).alias("n")))
    value = F.col("value")
    fits = [F.bool_and(value.rlike(pattern) & value.try_cast(dtype).isNotNull()).alias(kind)
            for kind, pattern, dtype in FIELD_KINDS]
    stats = values.groupBy("position").agg(
        F.sum("n").alias("filled"), F.count(F.lit(1)).alias("distinct_values"), *fits)
    kind = F.coalesce(*[F.when(F.col(k), F.lit(k)) for k, _, _ in FIELD_KINDS], F.lit("text"))
    names = spark.createDataFrame(list(enumerate(table.columns)), "position int, column_name string")
    return names.join(stats, "position", "left").select(
        "position", "column_name", kind.alias("kind"), F.coalesce("filled", F.lit(0)).alias("filled"),
        F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"))


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
