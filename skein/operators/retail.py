"""Retail reports over order facts and a product dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.operators.relational import lookup_join


def product_totals(orders: DataFrame, products: DataFrame, key: str = "product_id",
                   measure: str = "quantity",
                   group: tuple[str, ...] = ("product_name", "product_price"),
                   name: str = "total_quantity") -> DataFrame:
    """Sum of ``measure`` over every (order, product) pair, grouped by ``group``.

    Orders are summed per key before the join, so only one row per key
    crosses the join and a popular product costs one row, not millions.  This
    equals grouping the joined pairs: each product row adds its key's total,
    a product listed twice adds it twice, and a group whose quantities are
    all null stays null.
    """
    per_key = (orders.filter(F.col(key).isNotNull())
                     .groupBy(key).agg(F.sum(measure).alias("_key_total")))
    pairs = per_key.join(products.select(key, *group), key, "inner")
    return pairs.groupBy(*group).agg(F.sum("_key_total").cast("long").alias(name))


def product_id_totals(orders: DataFrame, products: DataFrame, key: str = "product_id",
                      measure: str = "quantity") -> DataFrame:
    """Total ``measure`` per key with the greatest product record attached.

    Ids whose total is zero or null and ids without a product row are
    dropped.  Among several records of one id the greatest by
    (product_price, product_name) is kept, nulls ranking lowest.  The total
    is returned as a double rounded half-to-even to one decimal.
    """
    totals = (orders.filter(F.col(key).isNotNull())
                    .groupBy(key).agg(F.sum(measure).alias("_total"))
                    .filter(F.col("_total").isNotNull() & (F.col("_total") != 0)))
    best = (products.filter(F.col(key).isNotNull())
                    .groupBy(key)
                    .agg(F.max(F.struct("product_price", "product_name")).alias("_best")))
    return (totals.join(best, key, "inner")
                  .select(key,
                          F.col("_best.product_name").alias("product_name"),
                          F.col("_best.product_price").alias("product_price"),
                          F.bround(F.col("_total").cast("double"), 1).alias("total")))


def customer_spend(orders: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """``(customer_id, customer_name, orders, quantity, spent)`` for every customer with an order.

    Repeated order rows count once.  A product costs the highest price among
    its records; orders without a known price or quantity add nothing to
    ``spent``, and a sum over nothing is null.  Unknown customers have no name.
    """
    prices = (products.filter(F.col("product_id").isNotNull()).groupBy("product_id")
                      .agg(F.max("product_price").cast("double").alias("price")))
    names = customers.groupBy("customer_id").agg(F.max("customer_name").alias("customer_name"))
    priced = lookup_join(orders.distinct(), prices, ["product_id"], "left")
    totals = priced.groupBy("customer_id").agg(
        F.count_distinct("order_id").alias("orders"), F.sum("quantity").alias("quantity"),
        F.sum(F.col("quantity") * F.col("price")).alias("spent"))
    return (totals.join(names, "customer_id", "left")
                  .select("customer_id", "customer_name", "orders", "quantity", "spent"))
