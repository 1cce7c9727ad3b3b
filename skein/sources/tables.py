"""The raw input tables and their declared schemas.

Every job reads its inputs with a declared schema rather than inferring one:
inference costs an extra pass over the data and silently changes types when
a file changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# The 31 columns of the exported social posts, in export order.
POSTS_SCHEMA = T.StructType([
    T.StructField("tweetid", T.LongType()),
    T.StructField("userid", T.StringType()),
    T.StructField("user_display_name", T.StringType()),
    T.StructField("user_screen_name", T.StringType()),
    T.StructField("user_reported_location", T.StringType()),
    T.StructField("user_profile_description", T.StringType()),
    T.StructField("user_profile_url", T.StringType()),
    T.StructField("follower_count", T.IntegerType()),
    T.StructField("following_count", T.IntegerType()),
    T.StructField("account_creation_date", T.DateType()),
    T.StructField("account_language", T.StringType()),
    T.StructField("tweet_language", T.StringType()),
    T.StructField("tweet_text", T.StringType()),
    T.StructField("tweet_time", T.TimestampNTZType()),
    T.StructField("tweet_client_name", T.StringType()),
    T.StructField("in_reply_to_tweetid", T.StringType()),
    T.StructField("in_reply_to_userid", T.StringType()),
    T.StructField("quoted_tweet_tweetid", T.StringType()),
    T.StructField("is_retweet", T.BooleanType()),
    T.StructField("retweet_userid", T.StringType()),
    T.StructField("retweet_tweetid", T.StringType()),
    T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()),
    T.StructField("quote_count", T.IntegerType()),
    T.StructField("reply_count", T.IntegerType()),
    T.StructField("like_count", T.IntegerType()),
    T.StructField("retweet_count", T.IntegerType()),
    T.StructField("hashtags", T.StringType()),
    T.StructField("urls", T.StringType()),
    T.StructField("user_mentions", T.StringType()),
    T.StructField("poll_choices", T.StringType()),
])

BASKET_LINES_SCHEMA = T.StructType([
    T.StructField("basket_id", T.LongType()),
    T.StructField("line", T.StringType()),
])

RETAIL_PRODUCTS_SCHEMA = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_price", T.FloatType()),
])

RETAIL_CUSTOMERS_SCHEMA = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("customer_email", T.StringType()),
])

RETAIL_ORDERS_SCHEMA = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("order_id", T.LongType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("customer_id", T.LongType()),
])

SPAM_MESSAGES_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("class", T.StringType()),
    T.StructField("text", T.StringType()),
])

# The eight clinical features, in table order, and the outcome column.
HEALTH_FEATURES = ["Pregnancies", "Glucose", "BloodPressure", "SkinThickness",
                   "Insulin", "BMI", "DiabetesPedigreeFunction", "Age"]
HEALTH_LABEL = "Outcome"

HEALTH_RECORDS_SCHEMA = T.StructType(
    [T.StructField("record_id", T.LongType())]
    + [T.StructField(c, T.DoubleType() if c in ("BMI", "DiabetesPedigreeFunction")
                     else T.IntegerType()) for c in HEALTH_FEATURES]
    + [T.StructField(HEALTH_LABEL, T.IntegerType())]
)

ROUTE_EDGES_SCHEMA = T.StructType([
    T.StructField("a", T.LongType()),
    T.StructField("b", T.LongType()),
    T.StructField("weight", T.LongType()),
])

ROUTE_PLANS_SCHEMA = T.StructType([
    T.StructField("group_id", T.LongType()),
    T.StructField("route_id", T.LongType()),
    T.StructField("stops", T.ArrayType(T.LongType())),
])

SENTENCE_VECTORS_SCHEMA = T.StructType([
    T.StructField("vec_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
    T.StructField("label", T.IntegerType()),
])

SEARCH_QUERIES_SCHEMA = T.StructType([
    T.StructField("query_id", T.LongType()),
    T.StructField("text", T.StringType()),
    T.StructField("embedding", T.ArrayType(T.FloatType())),
])

SCHEMAS: dict[str, T.StructType] = {
    "posts": POSTS_SCHEMA,
    "basket_lines": BASKET_LINES_SCHEMA,
    "retail_products": RETAIL_PRODUCTS_SCHEMA,
    "retail_customers": RETAIL_CUSTOMERS_SCHEMA,
    "retail_orders": RETAIL_ORDERS_SCHEMA,
    "spam_messages": SPAM_MESSAGES_SCHEMA,
    "health_records": HEALTH_RECORDS_SCHEMA,
    "route_edges": ROUTE_EDGES_SCHEMA,
    "route_plans": ROUTE_PLANS_SCHEMA,
    "sentence_vectors": SENTENCE_VECTORS_SCHEMA,
    "search_queries": SEARCH_QUERIES_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of one input table: a Parquet file or folder named after it."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))
