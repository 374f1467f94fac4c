"""Which facts about a sale day tell its demand, by how much a model loses without them."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from demandlab.operators.ranking import global_row_number

FEATURES = ("price", "lag_price", "lag_demand", "days_since_prev", "day_of_week", "month", "category")
_NUMBERS = FEATURES[:-1]
MISSING = -1.0  # below every real value of the numeric features, so a tree can split it off


def feature_rows(days: DataFrame) -> DataFrame:
    """Priced days with the model's features; missing values become values of their own."""
    return days.where(F.col("price").isNotNull() & ~F.isnan("price")).select(
        "product_id", "sale_date", F.col("demand").cast("double").alias("demand"),
        *[F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(None)), F.lit(MISSING)).alias(c) for c in _NUMBERS],
        F.coalesce("category", F.lit("")).alias("category"))


def fit_demand_model(rows: DataFrame, num_trees: int = 40, max_depth: int = 8, min_rows: int = 10,
                     seed: int = 7) -> PipelineModel:
    """One random forest of daily demand for all products; each leaf averages ``min_rows`` days or more."""
    categories = rows.select("category").distinct().count()
    return Pipeline(stages=[
        StringIndexer(inputCol="category", outputCol="_category", handleInvalid="keep"),
        VectorAssembler(inputCols=[*_NUMBERS, "_category"], outputCol="_features"),
        RandomForestRegressor(featuresCol="_features", labelCol="demand", predictionCol="_predicted", numTrees=num_trees,
                              maxDepth=max_depth, minInstancesPerNode=min_rows,
                              maxBins=max(64, categories + 1), seed=seed),
    ]).fit(rows)


def _rmse(error: Column) -> Column:
    return F.sqrt(F.avg(error * error))


def shuffled_errors(model: PipelineModel, test: DataFrame) -> DataFrame:
    """``feature, rmse, importance``: the model's error on ``test``, and its rise with each feature's values shuffled.

    The rows are numbered in a pseudorandom order and each takes the value of
    the next, the last that of the first.  So every value stays in use once,
    and no task has to hold a whole column.
    """
    order = [F.xxhash64("product_id", "sale_date"), F.col("product_id"), F.col("sale_date")]
    numbered = global_row_number(test, order, "_n", "_rows")
    donors = numbered.select((F.col("_n") % F.col("_rows") + 1).alias("_n"), F.struct(*FEATURES).alias("_other"))
    versions = F.array(*[
        F.struct(F.lit(k).alias("_shuffled"), *[F.col(f"_other.{c}" if c == f else c).alias(c) for c in FEATURES])
        for k, f in enumerate([None, *FEATURES])])
    scored = model.transform(numbered.join(donors, "_n").select("demand", F.inline(versions)))
    error = F.col("_predicted") - F.col("demand")
    errors = scored.agg(*[_rmse(F.when(F.col("_shuffled") == k, error)).alias(f"_{k}") for k in range(len(FEATURES) + 1)])
    return errors.select(F.inline(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col("_0").alias("rmse"), (F.col(f"_{k}") - F.col("_0")).alias("importance"))
        for k, f in enumerate(FEATURES, 1)])))


def baseline_error(train: DataFrame, test: DataFrame) -> DataFrame:
    """``n_test, baseline_rmse``: the error of predicting each product's mean demand in ``train``, or that of all rows."""
    means = train.groupBy("product_id").agg(F.avg("demand").alias("_mean"))
    guess = F.coalesce("_mean", F.col("_all"))
    return (test.join(means, "product_id", "left").withColumn("_all", train.agg(F.avg("demand")).scalar())
            .agg(F.count(F.lit(1)).alias("n_test"), _rmse(guess - F.col("demand")).alias("baseline_rmse")))
