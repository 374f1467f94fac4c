"""Judging price campaigns by the fitted elasticities."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandlab.operators import campaigns
from demandlab.operators.demand import as_date, cutoff_timestamp
from demandlab.plans import sql_common as sql
from demandlab.plans.fitting import fits_at
from demandlab.plans.inputs import sales_lines

DEFAULT_MONTH = dt.date(2018, 9, 1)


def discount_campaign(spark: SparkSession, tables: str, month=DEFAULT_MONTH, discount_pct: float = 10.0,
                      fee_rate: float = 0.10) -> DataFrame:
    """Each seller's sales and fee in ``month``, and what they had been with all prices cut by ``discount_pct``.

    Elasticities are those known when the month began.
    """
    first = as_date(month).replace(day=1)
    following = (first + dt.timedelta(days=31)).replace(day=1)
    lines = sales_lines(spark, tables, following)
    sold = lines.where((F.col("purchase_ts") >= cutoff_timestamp(first)) & (F.col("purchase_ts") < cutoff_timestamp(following)))
    return campaigns.discounted_sales(sold, fits_at(sales_lines(spark, tables, first), first), discount_pct, fee_rate)


# Reference SQL (DuckDB, tables as views under their names) for the query above, at its defaults.
DISCOUNT_CAMPAIGN_SQL = f"""
WITH f AS ({sql.fits(f"SELECT * FROM ({sql.features('2018-09-01')})", 'product_id')}),
s AS (
  SELECT l.seller_id, CASE WHEN NOT isnan(l.price) THEN l.price END AS price,
         CASE WHEN f.fit_status = 'ok' THEN 1 + greatest(-10 * f.elasticity, -100) / 100 ELSE 1 END AS factor
  FROM ({sql.LINES}) l LEFT JOIN f ON l.product_id = f.product_id
  WHERE l.purchase_ts >= TIMESTAMP '2018-09-01' AND l.purchase_ts < TIMESTAMP '2018-10-01'
)
SELECT seller_id, count(*) AS units, coalesce(sum(price), 0) AS gmv, 0.1 * coalesce(sum(price), 0) AS fee,
       sum(factor) AS new_units, coalesce(sum(price * 0.9 * factor), 0) AS new_gmv,
       0.1 * coalesce(sum(price * 0.9 * factor), 0) AS new_fee
FROM s GROUP BY seller_id"""
