"""Key/value text: one ``JSON key <TAB> JSON value`` record per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def json_text(col: Column | str, dtype: T.DataType) -> Column:
    """JSON text of a value of any type; scalars go through ``variant``."""
    c = F.col(col) if isinstance(col, str) else col
    if isinstance(dtype, (T.StructType, T.ArrayType, T.MapType)):
        return F.to_json(c)
    return F.to_json(c.cast("variant"))


def write_key_values(df: DataFrame, key: str | Column, value: str | Column, path: str,
                     key_type: T.DataType | None = None,
                     value_type: T.DataType | None = None) -> None:
    """Store ``key<TAB>value`` lines of JSON text, replacing earlier output."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(value) if isinstance(value, str) else value
    kt = key_type or df.select(k).schema.fields[0].dataType
    vt = value_type or df.select(v).schema.fields[0].dataType
    lines = df.select(F.concat_ws("\t", json_text(k, kt), json_text(v, vt)).alias("value"))
    lines.write.mode("overwrite").text(path)


def read_key_values(spark: SparkSession, path: str, key_type: T.DataType | str,
                    value_type: T.DataType | str) -> DataFrame:
    """Read every part file of saved key/value text, skipping blank lines.

    Columns: ``key`` and ``value`` decoded to the given types.
    """
    lines = spark.read.text(path).filter(F.trim(F.col("value")) != F.lit(""))
    parts = F.split(F.col("value"), "\t", 2)
    raw = lines.select(parts[0].alias("k"), parts[1].alias("v"))
    return raw.select(_decode(F.col("k"), key_type).alias("key"),
                      _decode(F.col("v"), value_type).alias("value"))


def _decode(text: Column, dtype: T.DataType | str) -> Column:
    if isinstance(dtype, str):
        dtype = T._parse_datatype_string(dtype)
    if isinstance(dtype, (T.StructType, T.ArrayType, T.MapType)):
        return F.from_json(text, dtype)
    if isinstance(dtype, T.StringType):
        return F.get_json_object(text, "$")
    return F.get_json_object(text, "$").cast(dtype)
