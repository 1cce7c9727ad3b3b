"""Diabetes-outcome modelling jobs over the health records.

Rows are the records with every feature and the outcome present; zeros are
values, not missing.  Features are standardized over all such rows before
any split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skein.operators import learning as ops
from skein.session import job_folder
from skein.sources import delimited
from skein.sources.tables import HEALTH_FEATURES, HEALTH_LABEL, read_table

TEST_SIZE = 0.3
SPLIT_SEED = 0
DROP_FEATURES = 2
ALPHA = 1e-3
TOL = 1e-4
COMPARE_TOL = 1.5e-4
MAX_STEPS = 100_000
THRESHOLD = 0.5
COLUMNS = HEALTH_FEATURES + [HEALTH_LABEL]


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health records with no null among the features and the outcome."""
    return ops.complete_rows(read_table(spark, data_dir, "health_records"), COLUMNS)


def scaled_records(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = records(spark, data_dir)
    return ops.standardize(rows, HEALTH_FEATURES).select("record_id", *HEALTH_FEATURES,
                                                         HEALTH_LABEL)


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight features at zero mean and unit population deviation."""
    return scaled_records(spark, data_dir)


def random_holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded split of the records: 30 percent test, the rest train."""
    rows = records(spark, data_dir).select("record_id")
    return ops.random_split(rows, "record_id", TEST_SIZE, SPLIT_SEED)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every two of the eight features and the outcome."""
    return ops.correlation_matrix(records(spark, data_dir), COLUMNS)


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The features kept after dropping the two least correlated with the outcome."""
    corr = ops.correlation_matrix(records(spark, data_dir), COLUMNS)
    return ops.select_features(corr, HEALTH_FEATURES, HEALTH_LABEL, DROP_FEATURES)


def fitted_model(spark: SparkSession, data_dir: str) -> ops.LogisticModel:
    return ops.fit_logistic(scaled_records(spark, data_dir), HEALTH_FEATURES, HEALTH_LABEL,
                            ALPHA, TOL, MAX_STEPS)


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coefficients of the logistic model fitted by gradient descent on all rows."""
    model = fitted_model(spark, data_dir)
    schema = T.StructType([T.StructField("term", T.StringType()),
                           T.StructField("coefficient", T.DoubleType())])
    return spark.createDataFrame(model.terms(), schema)


def _predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    model = fitted_model(spark, data_dir)
    return ops.predict_logistic(model, scaled_records(spark, data_dir), THRESHOLD)


def predict_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability and predicted outcome of every record."""
    return _predictions(spark, data_dir).select("record_id", "probability", "prediction")


def logistic_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of records whose predicted outcome equals the recorded one."""
    return ops.accuracy(_predictions(spark, data_dir), "prediction", HEALTH_LABEL)


def compare_feature_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale, split, fit and score on all eight features and on the reduced six.

    Scaling uses all rows before the split; both sets share one split and
    are scored on the held-out rows.
    """
    rows = records(spark, data_dir)
    scaled = ops.standardize(rows, HEALTH_FEATURES)
    split = ops.random_split(scaled, "record_id", TEST_SIZE, SPLIT_SEED).persist()
    try:
        corr = ops.correlation_matrix(rows, COLUMNS)
        kept = [r.feature for r in ops.select_features(corr, HEALTH_FEATURES, HEALTH_LABEL,
                                                       DROP_FEATURES).collect() if r.kept]
        reduced = [f for f in HEALTH_FEATURES if f in kept]
        train = split.filter(F.col("split") == "train")
        test = split.filter(F.col("split") == "test")
        counts = split.groupBy("split").count().collect()
        sizes = {r["split"]: r["count"] for r in counts}
        results = []
        for name, feats in (("all", HEALTH_FEATURES), ("reduced", reduced)):
            model = ops.fit_logistic(train, feats, HEALTH_LABEL, ALPHA, COMPARE_TOL, MAX_STEPS)
            acc = ops.accuracy(ops.predict_logistic(model, test, THRESHOLD), "prediction",
                               HEALTH_LABEL).first()["accuracy"]
            results.append((name, len(feats), sizes.get("train", 0), sizes.get("test", 0), acc))
    finally:
        split.unpersist()
    schema = T.StructType([T.StructField("feature_set", T.StringType()),
                           T.StructField("n_features", T.IntegerType()),
                           T.StructField("train_rows", T.LongType()),
                           T.StructField("test_rows", T.LongType()),
                           T.StructField("accuracy", T.DoubleType())])
    return spark.createDataFrame(results, schema)


# -- SQL statements ---------------------------------------------------------

_COMPLETE = " AND ".join(f"{c} IS NOT NULL" for c in COLUMNS)
_ROWS_CTE = f"r AS (SELECT * FROM health_records WHERE {_COMPLETE})"

_STATS = ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in HEALTH_FEATURES)
_SCALED = ", ".join(f"CASE WHEN s_{c} = 0 THEN 0.0 ELSE ({c} - m_{c}) / s_{c} END AS {c}"
                    for c in HEALTH_FEATURES)

STANDARDIZE_FEATURES_SQL = f"""
WITH {_ROWS_CTE}, s AS (SELECT {_STATS} FROM r)
SELECT record_id, {_SCALED}, Outcome FROM r, s
"""


def _corr(a: str, b: str) -> str:
    return (f"CASE WHEN stddev_pop({a}) = 0 OR stddev_pop({b}) = 0 THEN NULL "
            f"ELSE covar_pop({a}, {b}) / (stddev_pop({a}) * stddev_pop({b})) END")


CORRELATION_MATRIX_SQL = f"WITH {_ROWS_CTE}\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS a, '{b}' AS b, {_corr(a, b)} AS r FROM r" for a in COLUMNS for b in COLUMNS)

SELECT_FEATURES_SQL = f"WITH {_ROWS_CTE}, c AS (\n" + "\nUNION ALL\n".join(
    f"SELECT '{a}' AS feature, {_corr(a, 'Outcome')} AS r FROM r" for a in HEALTH_FEATURES) + """
)
SELECT feature, r,
       row_number() OVER (ORDER BY abs(r) ASC NULLS FIRST, feature) > 2 AS kept
FROM c
"""


# In these features zero means that nothing was measured.
ZERO_IS_MISSING = [f for f in HEALTH_FEATURES if f != "Pregnancies"]


def health_csv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each measurement of people with and without diabetes side by side, from comma-separated text.

    The records are stored as text with a header line; their types are found
    from the text alone.
    """
    path = job_folder(spark, "health_csv_summary", data_dir) + "/records"
    delimited.write_delimited(read_table(spark, data_dir, "health_records"), path, header=True,
                              options=delimited.UNCHANGED_TEXT)
    records = delimited.read_csv_inferred(spark, path, [*HEALTH_FEATURES, HEALTH_LABEL])
    return ops.compare_groups(records, HEALTH_FEATURES, HEALTH_LABEL, ZERO_IS_MISSING)


HEALTH_CSV_SUMMARY_SQL = """
WITH cells AS (
  UNPIVOT (SELECT Outcome, CAST(COLUMNS(* EXCLUDE (record_id, Outcome)) AS DOUBLE) FROM health_records)
  ON COLUMNS(* EXCLUDE Outcome) INTO NAME feature VALUE v
), groups AS (
  SELECT Outcome, count(*) AS records FROM health_records GROUP BY Outcome
), known AS (
  SELECT feature, Outcome, count(*) AS n, avg(v) AS mean, median(v) AS median, stddev_pop(v) AS deviation
  FROM cells WHERE NOT isnan(v) AND (v <> 0 OR feature = 'Pregnancies') GROUP BY feature, Outcome
), features AS (
  SELECT unnest(['Pregnancies', 'Glucose', 'BloodPressure', 'SkinThickness', 'Insulin', 'BMI',
                 'DiabetesPedigreeFunction', 'Age']) AS feature
)
SELECT f.feature, g.Outcome AS outcome, g.records, g.records - coalesce(n, 0) AS missing, mean, median, deviation
FROM features f CROSS JOIN groups g LEFT JOIN known k ON k.feature = f.feature AND k.Outcome = g.Outcome
"""
