"""Who earns over 50K: a logistic regression on the census, stored for later rows.

Rows form groups by their weight (``fnlwgt``), and each group has a model
learned from all the others. So no prediction rests on the row itself or on a
copy of it, and its accuracy on known salaries is that on unseen people.
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkwright.plans.census import HIGH, LOW
from sparkwright.session import checkpoint_root, path_exists
from sparkwright.sources.tables import read_table

GROUPS = 5
TEXTS = ["workclass", "education", "marital_status", "occupation", "relationship", "race", "sex", "native_country"]
NUMBERS = ["age", "fnlwgt", "education_num", "capital_gain", "capital_loss", "hours_per_week"]
#: Steps in which numbers are also seen as classes, since income does not rise evenly with them.
STEPS = {"age": 5, "hours_per_week": 10, "education_num": 1}


def _group():
    return F.pmod(F.coalesce("fnlwgt", F.lit(0)), F.lit(GROUPS))


def _features(people: DataFrame) -> DataFrame:
    """``people`` with a vector of their properties; missing ones are a class of their own."""
    classes = {f"__{c}": F.coalesce(c, F.lit("missing")) for c in TEXTS}
    classes |= {f"__{c}_step": F.coalesce(F.floor(F.col(c) / step).cast("string"), F.lit("missing")) for c, step in STEPS.items()}
    # Gains and losses range from nothing to very much.
    numbers = {f"__{c}": F.signum(c) * F.log1p(F.abs(F.coalesce(F.col(c), F.lit(0)).cast("double"))) for c in NUMBERS}
    ready = people.withColumns(classes | numbers)
    hasher = FeatureHasher(inputCols=[*classes, *numbers], outputCol="__features", numFeatures=1 << 12)
    return hasher.transform(ready).drop(*classes, *numbers)


def learn(people: DataFrame, path: str) -> None:
    """Learn a model for each group from the other groups' known salaries and store it under ``path``, a new folder.

    A group without any known salary outside it gets no model.
    """
    known = (_features(people.where(F.col("salary").isin(HIGH, LOW)))
             .select(_group().alias("group"), "__features", (F.col("salary") == HIGH).cast("double").alias("high")).persist())
    learner = LogisticRegression(featuresCol="__features", labelCol="high", regParam=1e-3, maxIter=50)

    def fit(group: int) -> None:
        learner.fit(known.where(F.col("group") != group)).save(f"{path}/{group}")

    try:
        present = {r[0] for r in known.select("group").distinct().collect()}
        with ThreadPoolExecutor(GROUPS) as pool:
            list(pool.map(fit, [g for g in range(GROUPS) if present - {g}]))
    finally:
        known.unpersist()


def predict(people: DataFrame, path: str) -> DataFrame:
    """``people`` with ``predicted``, by the models stored under ``path``; the lower class where there is none."""
    spark, featured = people.sparkSession, _features(people)

    def of_group(group: int) -> DataFrame:
        rows = featured.where(_group() == group)
        if not path_exists(spark, f"{path}/{group}"):
            return rows.select(*people.columns, F.lit(LOW).alias("predicted"))
        model = LogisticRegressionModel.load(f"{path}/{group}").setPredictionCol("__high")
        return model.transform(rows).select(*people.columns, F.when(F.col("__high") == 1, HIGH).otherwise(LOW).alias("predicted"))

    return reduce(DataFrame.unionByName, map(of_group, range(GROUPS)))


def income_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Learn from the census and predict the salary class of all its rows."""
    people, path = read_table(spark, base_dir, "census"), f"{checkpoint_root(spark)}/sparkwright/income_model/{uuid.uuid4().hex}"
    learn(people, path)
    return predict(people, path)
