"""Readers and writers: round trips with quotes, nulls and non-ASCII text."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import types as T

from skein.sources import delimited


def _folder(scratch: str, name: str) -> str:
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex}")


SCHEMA = T.StructType([T.StructField("id", T.LongType()), T.StructField("name", T.StringType()),
                       T.StructField("price", T.DoubleType())])

# Made-up names with a comma, quotes, Cyrillic and a null.
ROWS = [(1, "Иван, Петров", 10.5), (2, 'a "quoted" word', None), (3, None, 150.0),
        (4, "plain", 0.0)]


def test_delimited_round_trip(spark, scratch):
    path = _folder(scratch, "csv")
    df = spark.createDataFrame(ROWS, SCHEMA)
    delimited.write_delimited(df, path, header=True)
    back = delimited.read_delimited(spark, path, SCHEMA, header=True)
    assert sorted(tuple(r) for r in back.collect()) == sorted(ROWS)
    # Writing again replaces the earlier output.
    delimited.write_delimited(df.limit(1), path, header=True)
    assert delimited.read_delimited(spark, path, SCHEMA, header=True).count() == 1


def test_bad_value_reads_as_null(spark, scratch):
    path = _folder(scratch, "bad")
    os.makedirs(path)
    with open(os.path.join(path, "part.csv"), "w", encoding="utf-8") as f:
        f.write("id,name,price\n1,x,12.5\ntwo,y,abc\n")
    rows = sorted(delimited.read_delimited(spark, path, SCHEMA).collect(), key=lambda r: r.name)
    assert [tuple(r) for r in rows] == [(1, "x", 12.5), (None, "y", None)]


def test_inferred_csv_with_column_subset(spark, scratch):
    path = _folder(scratch, "inferred")
    os.makedirs(path)
    with open(os.path.join(path, "part.csv"), "w", encoding="utf-8") as f:
        f.write('id,text,score\n1,"Привет, ""мир""",0.5\n2,hello,1.25\n')
    df = delimited.read_csv_inferred(spark, path, ["id", "text"])
    assert [f.dataType for f in df.schema.fields] == [T.IntegerType(), T.StringType()]
    assert sorted(tuple(r) for r in df.collect()) == [(1, 'Привет, "мир"'), (2, "hello")]


def test_split_lines_keep_empty_fields(spark, scratch):
    path = _folder(scratch, "lines")
    os.makedirs(path)
    with open(os.path.join(path, "part.txt"), "w", encoding="utf-8") as f:
        f.write(" a,b ,\r\n\n молоко\n")
    got = sorted(r.fields for r in delimited.read_split_lines(spark, path).collect())
    assert got == sorted([["a", "b ", ""], [""], ["молоко"]])


def test_tagged_records_route_by_first_field(spark, scratch):
    path = _folder(scratch, "tagged")
    os.makedirs(path)
    with open(os.path.join(path, "part.txt"), "w", encoding="utf-8") as f:
        f.write("order,1,10,3,2023-10-19,7\nproduct,10,Widget,1.5\norder,2,,x,,8\n")
    schema = T.StructType([T.StructField("order_id", T.LongType()),
                           T.StructField("product_id", T.LongType()),
                           T.StructField("quantity", T.IntegerType()),
                           T.StructField("order_date", T.StringType()),
                           T.StructField("customer_id", T.LongType())])
    tables = delimited.read_tagged_records(spark, path, {"order": schema})
    assert sorted(tuple(r) for r in tables["order"].collect()) == [
        (1, 10, 3, "2023-10-19", 7), (2, None, None, None, 8)]


# Made-up names with every character that delimited text has a use for.
ODD_NAMES = ["Ann\nLee", "Tea\r\nset", "\r", "\n", "a\rb", 'say "no"', '"', "back\\", "\\n", "\\\"", "a,b", " c ", ",", "#x",
             "-", "x\n\",\\\rx", None]


def test_a_final_line_break_makes_a_field_text(spark):
    table = spark.createDataFrame([("12\n", "2020-01-01\n", "7")], "a string, b string, c string")
    assert [r.kind for r in delimited.profile_fields(table).orderBy("position").collect()] == ["text", "text", "integer"]
