"""What drives daily demand, measured on weeks that the model has not seen."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlab.operators import categories, demand, drivers, profile
from demandlab.operators.demand import as_date
from demandlab.plans.inputs import product_list, sales_lines
from demandlab.session import ensure_checkpoint_dir

FIRST_TEST_DAY = dt.date(2018, 9, 1)


def demand_drivers(spark: SparkSession, tables: str, first_test_day=FIRST_TEST_DAY) -> DataFrame:
    """How much price, season, category and past sales each matter to daily demand.

    One model for all products learns from the days before ``first_test_day``.
    ``importance`` is by how much its error on the later days rises when a
    feature's values are shuffled among them; ``baseline_rmse`` is the error of
    predicting each product's earlier mean.
    """
    sold = sales_lines(spark, tables).where(F.col("purchase_ts").isNotNull())
    days = profile.demand_lag_features(demand.daily_demand(sold))
    ensure_checkpoint_dir(spark)
    # One row per product and day, read by the training passes and by both errors.
    rows = drivers.feature_rows(categories.with_category(days, product_list(spark, tables))).checkpoint(eager=True)
    later = F.col("sale_date") >= F.lit(as_date(first_test_day))
    train, test = rows.where(~later), rows.where(later)
    errors = drivers.shuffled_errors(drivers.fit_demand_model(train), test)
    # The baseline is a single row.
    return errors.crossJoin(F.broadcast(drivers.baseline_error(train, test))).select(
        "feature", "n_test", "baseline_rmse", "rmse", "importance")
