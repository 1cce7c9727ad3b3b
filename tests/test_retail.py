"""Retail reports: each job against its SQL statement, on the small and odd data."""

from __future__ import annotations

import os
import pytest
from oracle import check_against_sql

from skein.plans import retail

CASES = [
    (retail.customers_name_contains, retail.CUSTOMERS_NAME_CONTAINS_SQL),
    (retail.customers_name_prefix, retail.CUSTOMERS_NAME_PREFIX_SQL),
    (retail.customers_name_pattern, retail.CUSTOMERS_NAME_PATTERN_SQL),
    (retail.orders_after_date, retail.ORDERS_AFTER_DATE_SQL),
    (retail.products_price_above, retail.PRODUCTS_PRICE_ABOVE_SQL),
    (retail.order_product_join, retail.ORDER_PRODUCT_JOIN_SQL),
    (retail.product_quantity_totals, retail.PRODUCT_QUANTITY_TOTALS_SQL),
    (retail.retail_text_report, retail.RETAIL_TEXT_REPORT_SQL),
    (retail.customer_spend_report, retail.CUSTOMER_SPEND_REPORT_SQL),
    (retail.product_id_totals, retail.PRODUCT_ID_TOTALS_SQL),
    (retail.retail_tagged_union, retail.RETAIL_TAGGED_UNION_SQL),
    (retail.retail_tagged_split, retail.RETAIL_TAGGED_SPLIT_SQL),
    (retail.retail_warehouse_load, retail.RETAIL_WAREHOUSE_LOAD_SQL),
    (retail.retail_orders_append, retail.RETAIL_ORDERS_APPEND_SQL),
    (retail.retail_query_suite, retail.RETAIL_QUERY_SUITE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_small(spark, sf_small, job, sql):
    check_against_sql(job(spark, sf_small), sf_small, sql)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_odd(spark, odd_dir, job, sql):
    check_against_sql(job(spark, odd_dir), odd_dir, sql)


def test_pattern_law(spark, sf_medium):
    """Whole-name matches of the two patterns equal containment and prefix."""
    rows = retail.customers_name_pattern(spark, sf_medium).collect()
    contains = {r.customer_id for r in retail.customers_name_contains(spark, sf_medium).collect()}
    prefix = {r.customer_id for r in retail.customers_name_prefix(spark, sf_medium).collect()}
    assert {r.customer_id for r in rows if r.pattern == ".*Johnson.*"} == contains
    assert {r.customer_id for r in rows if r.pattern == "J.*"} == prefix


def test_hand_built_answers(spark, tmp_path):
    """A hand-built example: boundary day, malformed dates, shared name and price."""
    from pyspark.sql import functions as F

    from skein.operators import relational as rel
    from skein.operators.retail import product_id_totals, product_totals
    orders = spark.createDataFrame(
        [("order", 1, 10, 5, "2023-10-18", 1), ("order", 2, 10, 7, "2023-10-19", 1),
         ("order", 3, 11, 0, "2023-02-30", 2), ("order", 4, 12, 3, "19.10.2023", 2),
         ("order", 5, None, 4, "2023-1-5", 3), ("order", 6, 99, 1, "2024-1-5", 3),
         ("order", 7, 13, None, None, 3)],
        "type string, order_id bigint, product_id bigint, quantity int, order_date string, "
        "customer_id bigint")
    products = spark.createDataFrame(
        [("product", 10, "A", 120.0), ("product", 12, "A", 120.0), ("product", 11, "B", 150.0),
         ("product", 13, "C", 99.5), ("product", 13, "C", 101.0),
         ("type", None, "product_name", None)],
        "type string, product_id bigint, product_name string, product_price float")
    after = {r.order_id for r in rel.filter_after(orders, "order_date", "2023-10-18").collect()}
    assert after == {2, 6}
    totals = {(r.product_name, r.product_price): r.total_quantity
              for r in product_totals(orders, products).collect()}
    assert totals == {("A", 120.0): 15, ("B", 150.0): 0, ("C", 99.5): None, ("C", 101.0): None}
    by_id = {r.product_id: (r.product_name, r.product_price, r.total)
             for r in product_id_totals(orders, products).collect()}
    assert by_id == {10: ("A", 120.0, 12.0), 12: ("A", 120.0, 3.0)}
    above = rel.filter_greater(products, "product_price", 150).count()
    assert above == 0
    assert orders.filter(F.col("order_id") == 1).count() == 1


def test_whole_name_patterns_span_line_breaks(spark):
    # Made-up names, one with an embedded line break.
    df = spark.createDataFrame([(1, "J\nSmith"), (2, "Ann\nJohnson"), (3, "Bob")],
                               "customer_id bigint, customer_name string")
    from skein.operators import relational as rel
    assert [r.customer_id for r in rel.filter_matches(df, "customer_name", "J.*").collect()] == [1]
    assert [r.customer_id for r in
            rel.filter_matches(df, "customer_name", ".*Johnson.*").collect()] == [2]


def test_dropping_a_text_table_leaves_its_files(spark, sf_small):
    before = retail.customer_spend_report(spark, sf_small).count()
    path = spark.sql("DESCRIBE FORMATTED retail_text.retail_orders").filter("col_name = 'Location'").first()[1]
    spark.sql("DROP TABLE retail_text.retail_orders")
    assert spark.read.option("header", "true").csv(path).count() > 0
    assert retail.customer_spend_report(spark, sf_small).count() == before


def test_text_reports_keep_line_breaks(spark, scratch):
    """Made-up records whose names hold line breaks, as delivered texts may."""
    folder = os.path.join(scratch, "broken-lines")
    tables = {
        "retail_products": ([("product", 1, "Tea\nset", 2.5), ("product", 2, "Cup\r", 1.0)],
                            "type string, product_id long, product_name string, product_price float"),
        "retail_customers": ([("customer", 7, "Ann\nLee", None)],
                             "type string, customer_id long, customer_name string, customer_email string"),
        "retail_orders": ([("order", 1, 1, 2, "2023-01-01", 7), ("order", 2, 2, 1, "2023-01-02", 7)],
                          "type string, order_id long, product_id long, quantity int, order_date string, "
                          "customer_id long"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    assert sorted(tuple(r) for r in retail.retail_text_report(spark, folder).collect()) == [
        ("Cup\r", 1.0, 1), ("Tea\nset", 2.5, 2)]
    assert [tuple(r) for r in retail.customer_spend_report(spark, folder).collect()] == [(7, "Ann\nLee", 2, 3, 6.0)]


def test_import_sets_bad_product_files_apart(spark, scratch):
    """Made-up delivery with a header, another record type, a broken price and a line break."""
    folder = os.path.join(scratch, "product-files")
    os.makedirs(folder)
    with open(os.path.join(folder, "part.csv"), "w", encoding="utf-8", newline="") as file:
        file.write('type,product_id,product_name,product_price\nproduct,1,"Tea\nset",2.5\nproduct,2,Cup,unknown\n'
                   "customer,3,Ann,x\nproduct,4,,\n")
    store = os.path.join(scratch, "products")
    for _ in range(2):
        table, bad = retail.import_products(spark, folder, store)
        assert sorted(table.collect()) == [(1, "Tea\nset", 2.5), (4, None, None)]
        assert [tuple(r) for r in bad.collect()] == [("2", "Cup", "unknown")]
