"""Retail jobs over the product, customer and order tables.

Each public job takes ``(spark, data_dir)``, reads the raw tables from
``data_dir`` and returns a DataFrame.  The ``*_SQL`` constants state the same
answers in SQL over views named after the tables; the tests compare both.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.operators import relational as rel
from skein.operators.retail import product_id_totals as _id_totals
from skein.operators.retail import customer_spend, product_totals
from skein.session import job_folder
from skein.sources import delimited, warehouse
from skein.sources.tables import (RETAIL_ORDERS_SCHEMA, RETAIL_PRODUCTS_SCHEMA, read_table,
                                  table_path)

# The report constants: the customer surname, the name prefix, the two
# whole-name patterns, the order cut-off day and the price bound.
NAME_TEXT = "Johnson"
NAME_PREFIX = "J"
NAME_PATTERNS = (".*Johnson.*", "J.*")
ORDER_CUTOFF = _dt.date(2023, 10, 18)
PRICE_BOUND = 150

# Record tags of the three tables, as stored in their ``type`` column.
TABLE_TAGS = {"retail_products": "product", "retail_customers": "customer",
              "retail_orders": "order"}

ORDER_COLUMNS = ["order_id", "product_id", "quantity", "order_date", "customer_id"]
CUSTOMER_COLUMNS = ["customer_id", "customer_name", "customer_email"]


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


# -- filters --------------------------------------------------------------

def customers_name_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose stored name contains the surname (case-sensitive)."""
    (customers,) = _tables(spark, data_dir, "retail_customers")
    return rel.filter_contains(customers, "customer_name", NAME_TEXT).select(*CUSTOMER_COLUMNS)


CUSTOMERS_NAME_CONTAINS_SQL = """
SELECT customer_id, customer_name, customer_email
FROM retail_customers WHERE contains(customer_name, 'Johnson')
"""


def customers_name_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose stored name begins with a capital J (no trimming)."""
    (customers,) = _tables(spark, data_dir, "retail_customers")
    return rel.filter_prefix(customers, "customer_name", NAME_PREFIX).select(*CUSTOMER_COLUMNS)


CUSTOMERS_NAME_PREFIX_SQL = """
SELECT customer_id, customer_name, customer_email
FROM retail_customers WHERE starts_with(customer_name, 'J')
"""


def customers_name_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers whose whole name matches each pattern, one row per match."""
    (customers,) = _tables(spark, data_dir, "retail_customers")
    parts = [rel.filter_matches(customers, "customer_name", p)
               .select(F.lit(p).alias("pattern"), "customer_id", "customer_name")
             for p in NAME_PATTERNS]
    return rel.union_tagged(parts)


CUSTOMERS_NAME_PATTERN_SQL = """
SELECT '.*Johnson.*' AS pattern, customer_id, customer_name FROM retail_customers
WHERE regexp_full_match(customer_name, '(?s).*Johnson.*')
UNION ALL
SELECT 'J.*' AS pattern, customer_id, customer_name FROM retail_customers
WHERE regexp_full_match(customer_name, '(?s)J.*')
"""


def orders_after_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose date text names a real day after the cut-off."""
    (orders,) = _tables(spark, data_dir, "retail_orders")
    return rel.filter_after(orders, "order_date", ORDER_CUTOFF).select(*ORDER_COLUMNS)


ORDERS_AFTER_DATE_SQL = """
SELECT order_id, product_id, quantity, order_date, customer_id FROM retail_orders
WHERE regexp_full_match(order_date, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
  AND try_strptime(order_date, '%Y-%m-%d') > TIMESTAMP '2023-10-18 23:59:59'
"""


def products_price_above(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product rows priced strictly above the bound."""
    (products,) = _tables(spark, data_dir, "retail_products")
    return (rel.filter_greater(products, "product_price", PRICE_BOUND)
               .select("product_id", "product_name", "product_price"))


PRODUCTS_PRICE_ABOVE_SQL = """
SELECT product_id, product_name, product_price FROM retail_products WHERE product_price > 150
"""


# -- joins and totals -----------------------------------------------------

def order_product_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order paired with each product record of its product id."""
    orders, products = _tables(spark, data_dir, "retail_orders", "retail_products")
    return rel.inner_join(orders.select(*ORDER_COLUMNS),
                          products.select("product_id", "product_name", "product_price"),
                          "product_id").select(*ORDER_COLUMNS, "product_name", "product_price")


ORDER_PRODUCT_JOIN_SQL = """
SELECT o.order_id, o.product_id, o.quantity, o.order_date, o.customer_id,
       p.product_name, p.product_price
FROM retail_orders o JOIN retail_products p ON o.product_id = p.product_id
"""


def product_quantity_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship report: total quantity ordered per product name and price."""
    orders, products = _tables(spark, data_dir, "retail_orders", "retail_products")
    return product_totals(orders, products)


PRODUCT_QUANTITY_TOTALS_SQL = """
SELECT p.product_name, p.product_price, CAST(SUM(o.quantity) AS BIGINT) AS total_quantity
FROM retail_orders o JOIN retail_products p ON o.product_id = p.product_id
GROUP BY p.product_name, p.product_price
"""


def retail_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flagship report from comma-separated text files, stored as text and read back.

    Products and orders are first stored as text with a header line in every
    file; the report reads those files only, by their declared schemas.
    """
    folder = job_folder(spark, "retail_text_report", data_dir)
    text = {}
    for name in ("retail_products", "retail_orders"):
        table, path = read_table(spark, data_dir, name), f"{folder}/{name}"
        delimited.write_delimited(table, path, header=True, options=delimited.UNCHANGED_TEXT)
        text[name] = delimited.read_delimited(spark, path, table.schema, options=delimited.UNCHANGED_TEXT)
    report = product_totals(text["retail_orders"], text["retail_products"])
    stored = f"{folder}/report"
    delimited.write_delimited(report, stored, options=delimited.UNCHANGED_TEXT)
    return delimited.read_delimited(spark, stored, report.schema, header=False,
                                    options=delimited.UNCHANGED_TEXT)


RETAIL_TEXT_REPORT_SQL = """
SELECT NULLIF(p.product_name, '') AS product_name, p.product_price,
       CAST(SUM(o.quantity) AS BIGINT) AS total_quantity
FROM retail_orders o JOIN retail_products p ON o.product_id = p.product_id
GROUP BY NULLIF(p.product_name, ''), p.product_price
"""


def customer_spend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each customer ordered and spent, from comma-separated folders read as SQL tables.

    The three tables are stored as text with a header line in every file and
    registered as external tables of the database ``retail_text``.
    """
    folder = job_folder(spark, "customer_spend_report", data_dir)
    text = {}
    for name, tag in TABLE_TAGS.items():
        table, path = read_table(spark, data_dir, name), f"{folder}/{name}"
        delimited.write_delimited(table, path, header=True, options=delimited.UNCHANGED_TEXT)
        warehouse.register_external_table(spark, name, path, "csv", "retail_text", table.schema,
                                          {**delimited.UNCHANGED_TEXT, "header": "true"})
        text[name] = spark.table(f"retail_text.{name}").filter(F.col("type") == tag)
    return customer_spend(text["retail_orders"], text["retail_products"], text["retail_customers"])


CUSTOMER_SPEND_REPORT_SQL = """
WITH o AS (
  SELECT DISTINCT * FROM retail_orders WHERE type = 'order'
), p AS (
  SELECT product_id, max(product_price) AS price FROM retail_products
  WHERE type = 'product' GROUP BY product_id
), c AS (
  SELECT customer_id, max(nullif(customer_name, '')) AS customer_name FROM retail_customers
  WHERE type = 'customer' GROUP BY customer_id
)
SELECT o.customer_id, any_value(c.customer_name) AS customer_name,
       count(DISTINCT o.order_id) AS orders, CAST(sum(o.quantity) AS BIGINT) AS quantity,
       sum(o.quantity * CAST(p.price AS DOUBLE)) AS spent
FROM o LEFT JOIN p ON o.product_id = p.product_id LEFT JOIN c ON o.customer_id = c.customer_id
GROUP BY o.customer_id
"""


def product_id_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total quantity per product id with its greatest product record."""
    orders, products = _tables(spark, data_dir, "retail_orders", "retail_products")
    return _id_totals(orders, products)


PRODUCT_ID_TOTALS_SQL = """
WITH t AS (
  SELECT product_id, SUM(quantity) AS total FROM retail_orders
  WHERE product_id IS NOT NULL GROUP BY product_id
  HAVING SUM(quantity) IS NOT NULL AND SUM(quantity) <> 0
), p AS (
  SELECT product_id, product_name, product_price,
         row_number() OVER (PARTITION BY product_id
           ORDER BY product_price DESC NULLS LAST, product_name DESC NULLS LAST) AS rn
  FROM retail_products WHERE product_id IS NOT NULL
)
SELECT t.product_id, p.product_name, p.product_price, round_even(CAST(t.total AS DOUBLE), 1) AS total
FROM t JOIN p ON t.product_id = p.product_id AND p.rn = 1
"""


# -- tagged record files --------------------------------------------------

def tagged_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the three tables as comma-joined lines, tag first.

    Only rows whose ``type`` equals the table's tag are kept, so stored
    header lines are dropped; repeated rows stay.
    """
    parts = []
    for name, tag in TABLE_TAGS.items():
        (df,) = _tables(spark, data_dir, name)
        parts.append(delimited.to_tagged_lines(df.filter(F.col("type") == F.lit(tag))))
    return rel.union_tagged(parts)


def retail_tagged_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products, customers and orders as one set of tagged delimited lines."""
    return tagged_lines(spark, data_dir)


RETAIL_TAGGED_UNION_SQL = """
SELECT type AS tag, concat_ws(',', type, coalesce(CAST(product_id AS VARCHAR), ''),
       coalesce(product_name, ''), coalesce(CAST(product_price AS VARCHAR), '')) AS line
FROM retail_products WHERE type = 'product'
UNION ALL
SELECT type, concat_ws(',', type, coalesce(CAST(customer_id AS VARCHAR), ''),
       coalesce(customer_name, ''), coalesce(customer_email, ''))
FROM retail_customers WHERE type = 'customer'
UNION ALL
SELECT type, concat_ws(',', type, coalesce(CAST(order_id AS VARCHAR), ''),
       coalesce(CAST(product_id AS VARCHAR), ''), coalesce(CAST(quantity AS VARCHAR), ''),
       coalesce(order_date, ''), coalesce(CAST(customer_id AS VARCHAR), ''))
FROM retail_orders WHERE type = 'order'
"""


def retail_tagged_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tagged lines as one text file set, read it back and keep the orders.

    This is the mixed-file layout a line-at-a-time job receives: every line
    is routed by its first field and only order lines are typed.
    """
    folder = job_folder(spark, "retail_tagged_split", data_dir)
    path = f"{folder}/mixed"
    tagged_lines(spark, data_dir).select("line").write.mode("overwrite").text(path)
    order_schema = RETAIL_ORDERS_SCHEMA.fields[1:]
    tables = delimited.read_tagged_records(spark, path, {"order": T.StructType(order_schema)})
    return tables["order"]


# An empty field reads back as null, so an empty date text comes back null.
RETAIL_TAGGED_SPLIT_SQL = """
SELECT order_id, product_id, quantity, nullif(order_date, '') AS order_date, customer_id
FROM retail_orders WHERE type = 'order'
"""


# -- warehouse jobs -------------------------------------------------------

def warehouse_root(spark: SparkSession, data_dir: str) -> str:
    return f"{job_folder(spark, 'retail_warehouse', data_dir)}/tables"


def load_retail_warehouse(spark: SparkSession, data_dir: str, root: str,
                          mode: str = "overwrite", register: bool = True) -> DataFrame:
    """Load the three raw tables into ``root`` and register them for SQL unless told not to."""
    tables = {name: (read_table(spark, data_dir, name), tag) for name, tag in TABLE_TAGS.items()}
    return warehouse.load_warehouse(tables, root, mode=mode, register=register)


def retail_warehouse_load(spark: SparkSession, data_dir: str, mode: str = "overwrite") -> DataFrame:
    """Load the raw tables into the warehouse; one row of counts per table."""
    return load_retail_warehouse(spark, data_dir, warehouse_root(spark, data_dir), mode)


RETAIL_WAREHOUSE_LOAD_SQL = """
SELECT 'retail_products' AS table_name, COUNT(*) AS rows_in,
       COUNT(*) FILTER (WHERE type = 'product') AS rows_loaded FROM retail_products
UNION ALL
SELECT 'retail_customers', COUNT(*), COUNT(*) FILTER (WHERE type = 'customer') FROM retail_customers
UNION ALL
SELECT 'retail_orders', COUNT(*), COUNT(*) FILTER (WHERE type = 'order') FROM retail_orders
"""


def append_orders(batch: DataFrame, table_location: str, batch_id: str) -> DataFrame:
    """Append the order rows of a raw batch to the orders table, exactly once.

    Rows whose ``type`` is not ``order`` are skipped; repeated rows in the
    batch are kept.  Returns the committed table.
    """
    rows = batch.filter(F.col("type") == F.lit("order")).select(*ORDER_COLUMNS)
    warehouse.append_batch(rows, table_location, batch_id)
    return warehouse.read_committed(batch.sparkSession, table_location,
                                    T.StructType(RETAIL_ORDERS_SCHEMA.fields[1:]))


def take_in_orders(spark: SparkSession, folder: str, location: str, replace: bool = False) -> int:
    """Add order files that have arrived in ``folder`` to the table ``warehouse.retail_orders``.

    Each file is added once, however often the job runs; ``replace`` starts
    the table anew with the files that are there.  Rows whose ``type`` is not
    ``order`` are skipped.  Returns the number of rows added.
    """
    def orders(paths: list[str]) -> DataFrame:
        return (spark.read.schema(RETAIL_ORDERS_SCHEMA).parquet(*paths)
                .filter(F.col("type") == F.lit("order")).select(*ORDER_COLUMNS))

    added = warehouse.append_new_files(spark, folder, orders, location, replace)
    warehouse.register_committed(spark, "retail_orders", location, T.StructType(RETAIL_ORDERS_SCHEMA.fields[1:]))
    return added


def retail_orders_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the raw order files to the warehouse orders table, each file once."""
    location = f"{job_folder(spark, 'retail_orders_append', data_dir)}/order_files"
    take_in_orders(spark, table_path(data_dir, "retail_orders"), location)
    return spark.table("warehouse.retail_orders")


RETAIL_ORDERS_APPEND_SQL = """
SELECT order_id, product_id, quantity, order_date, customer_id
FROM retail_orders WHERE type = 'order'
"""


def import_products(spark: SparkSession, folder: str, store: str) -> tuple[DataFrame, DataFrame]:
    """Import headed comma-separated product files into a typed table, replacing the last import.

    Names may hold line breaks, quotes and commas.  Returns the table and the
    quarantine, where records whose id or price can't be read keep their text.
    Records of another ``type`` are ignored.
    """
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in RETAIL_PRODUCTS_SCHEMA])
    records = (delimited.read_delimited(spark, folder, as_text, options=delimited.UNCHANGED_TEXT)
               .filter(F.col("type") == F.lit("product")).drop("type"))
    parts = delimited.typed_or_bad(records, T.StructType(RETAIL_PRODUCTS_SCHEMA.fields[1:]))
    for rows, name in zip(parts, ("products", "quarantine")):
        rows.write.mode("overwrite").parquet(f"{store}/{name}")
    return spark.read.parquet(f"{store}/products"), spark.read.parquet(f"{store}/quarantine")


def retail_query_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the warehouse, run the five reports over it, store each as CSV.

    Returns one row per report with the number of rows written, counted
    while writing.
    """
    folder = job_folder(spark, "retail_query_suite", data_dir)
    root = f"{folder}/warehouse"
    load_retail_warehouse(spark, data_dir, root, register=False)
    customers = spark.read.parquet(f"{root}/retail_customers")
    orders = spark.read.parquet(f"{root}/retail_orders")
    products = spark.read.parquet(f"{root}/retail_products")
    reports = {
        "q1": rel.filter_contains(customers, "customer_name", NAME_TEXT).select(*CUSTOMER_COLUMNS),
        "q2": rel.filter_prefix(customers, "customer_name", NAME_PREFIX).select(*CUSTOMER_COLUMNS),
        "q3": rel.filter_after(orders, "order_date", ORDER_CUTOFF).select(*ORDER_COLUMNS),
        "q4": rel.filter_greater(products, "product_price", PRICE_BOUND)
                 .select("product_id", "product_name", "product_price"),
        "q5": product_totals(orders, products),
    }
    def store(name: str, report: DataFrame) -> tuple[str, int]:
        seen = Observation(f"report_{name}")
        delimited.write_delimited(report.observe(seen, F.count(F.lit(1)).alias("n")),
                                  f"{folder}/results/{name}", header=False)
        return name, int(seen.get["n"])

    # The five reports are independent, so they are written as concurrent jobs.
    with ThreadPoolExecutor(max_workers=len(reports)) as pool:
        counts = list(pool.map(lambda item: store(*item), reports.items()))
    schema = T.StructType([T.StructField("query", T.StringType()),
                           T.StructField("rows", T.LongType())])
    return spark.createDataFrame(counts, schema)


RETAIL_QUERY_SUITE_SQL = f"""
SELECT 'q1' AS query, COUNT(*) AS rows FROM ({CUSTOMERS_NAME_CONTAINS_SQL})
UNION ALL SELECT 'q2', COUNT(*) FROM ({CUSTOMERS_NAME_PREFIX_SQL})
UNION ALL SELECT 'q3', COUNT(*) FROM ({ORDERS_AFTER_DATE_SQL})
UNION ALL SELECT 'q4', COUNT(*) FROM ({PRODUCTS_PRICE_ABOVE_SQL})
UNION ALL SELECT 'q5', COUNT(*) FROM ({PRODUCT_QUANTITY_TOTALS_SQL})
"""
