"""Daily demand series and their profiles, read from the order extracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from demandlab.operators import baskets, demand, profile, weekly_moments
from demandlab.plans import sql_common as sql
from demandlab.plans.inputs import (
    DEFAULT_LEGACY_TRAIN_DATE, DEFAULT_TRAIN_DATE, DEFAULT_WEEKS, daily_at, landing_items, legacy_lines,
    sales_lines, tracked_products,
)
from demandlab.session import ensure_checkpoint_dir


def order_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every conformed order line with its order's purchase time."""
    return sales_lines(spark, tables)


def sales_as_of(spark: SparkSession, tables: str, train_date=DEFAULT_TRAIN_DATE) -> DataFrame:
    """Sales visible at ``train_date`` (purchases up to its midnight)."""
    return demand.sales_as_of(sales_lines(spark, tables, train_date), train_date)


def daily_demand(spark: SparkSession, tables: str, train_date=DEFAULT_TRAIN_DATE) -> DataFrame:
    """Per product and sale day up to ``train_date``: highest price and units sold."""
    return daily_at(spark, tables, train_date)


def demand_for_products(spark: SparkSession, tables: str, train_date=DEFAULT_TRAIN_DATE) -> DataFrame:
    """Daily demand of the products on the tracked-products list (exact ids; an empty list keeps all)."""
    return demand.for_products(daily_at(spark, tables, train_date), tracked_products(spark, tables))


def log_features(spark: SparkSession, tables: str, train_date=DEFAULT_TRAIN_DATE) -> DataFrame:
    """Daily demand with ``x = ln(1 + price)`` and ``y = ln(1 + demand)``."""
    return demand.log_features(daily_at(spark, tables, train_date))


def eligible_products(spark: SparkSession, tables: str, train_date=DEFAULT_TRAIN_DATE,
                      min_days: int = 50) -> DataFrame:
    """Products with at least ``min_days`` selling days by ``train_date``."""
    return demand.eligible_products(daily_at(spark, tables, train_date), min_days)


def keep_eligible(spark: SparkSession, tables: str, train_date=DEFAULT_TRAIN_DATE,
                  min_days: int = 50) -> DataFrame:
    """Daily demand of the eligible products only."""
    return demand.keep_eligible(daily_at(spark, tables, train_date), min_days)


def ordered_series(spark: SparkSession, tables: str, train_date=DEFAULT_TRAIN_DATE) -> DataFrame:
    """Daily demand sorted by product, then day."""
    return demand.ordered_series(daily_at(spark, tables, train_date))


def demand_snapshots(spark: SparkSession, tables: str, start=DEFAULT_TRAIN_DATE,
                     weeks: int = DEFAULT_WEEKS) -> DataFrame:
    """The daily series as each weekly cutoff saw it."""
    cutoffs = demand.weekly_cutoffs(start, weeks)
    return demand.demand_snapshots(sales_lines(spark, tables, max(cutoffs)), cutoffs)


def last_sale(spark: SparkSession, tables: str, start=DEFAULT_TRAIN_DATE,
              weeks: int = DEFAULT_WEEKS) -> DataFrame:
    """Last sale date per product at each weekly cutoff."""
    cutoffs = demand.weekly_cutoffs(start, weeks)
    return demand.last_sale(sales_lines(spark, tables, max(cutoffs)), cutoffs)


def legacy_daily_demand(spark: SparkSession, tables: str, train_date=DEFAULT_LEGACY_TRAIN_DATE) -> DataFrame:
    """Daily demand from the legacy extract, same shape as the current one."""
    return demand.daily_demand_at(legacy_lines(spark, tables, train_date), train_date)


def describe_demand(spark: SparkSession, tables: str, train_date=DEFAULT_TRAIN_DATE) -> DataFrame:
    """Summary statistics of daily price and demand per product, exact quartiles."""
    return profile.describe_demand(daily_at(spark, tables, train_date))


def weekly_demand_profile(spark: SparkSession, tables: str, start="2018-01-01", weeks: int = 44) -> DataFrame:
    """Summary statistics of daily price and demand per product as they stood at every weekly cutoff."""
    cutoffs = demand.weekly_cutoffs(start, weeks)
    return weekly_moments.profile_at_cutoffs(demand.daily_parts(sales_lines(spark, tables, max(cutoffs)), max(cutoffs)), cutoffs)


def approx_describe_demand(spark: SparkSession, tables: str, train_date=DEFAULT_TRAIN_DATE,
                           accuracy: int = 10000) -> DataFrame:
    """Summary statistics of daily price and demand per product, sketched quartiles.

    Each quartile is an observed value whose rank is within ``count / accuracy``
    of the exact one, from a sketch of bounded size per group.
    """
    return profile.describe_demand(daily_at(spark, tables, train_date), approx=True, accuracy=accuracy)


def log_histogram(spark: SparkSession, tables: str, train_date=DEFAULT_TRAIN_DATE, bins: int = 10) -> DataFrame:
    """Ten-bin histograms of log price and log demand per product."""
    return profile.log_histogram(demand.log_features(daily_at(spark, tables, train_date)), bins=bins)


def top_products(spark: SparkSession, tables: str, train_date=DEFAULT_TRAIN_DATE, n: int = 3) -> DataFrame:
    """The ``n`` best sellers by units up to ``train_date``."""
    return profile.top_products(daily_at(spark, tables, train_date), n)


def top_share_products(spark: SparkSession, tables: str, train_date=DEFAULT_TRAIN_DATE) -> DataFrame:
    """Products in the top 10% and 20% of sellers by units."""
    return profile.top_share_products(daily_at(spark, tables, train_date))


def demand_lag_features(spark: SparkSession, tables: str, train_date=DEFAULT_TRAIN_DATE) -> DataFrame:
    """Previous-sale-day lags, differences, gaps and calendar fields per product and day."""
    return profile.demand_lag_features(daily_at(spark, tables, train_date))


def marketplace_fee_revenue(spark: SparkSession, tables: str, fee_rate: float = 0.10) -> DataFrame:
    """Units, GMV and fee per seller and month over all history."""
    return profile.marketplace_fee_revenue(sales_lines(spark, tables), fee_rate)



def promotion_days(spark: SparkSession, tables: str, train_date=DEFAULT_TRAIN_DATE, lookback_days: int = 28,
                   min_discount: float = 0.10) -> DataFrame:
    """Daily demand up to ``train_date`` with each day's reference price, discount and promotion flag."""
    return profile.promotion_days(daily_at(spark, tables, train_date), lookback_days, min_discount)


def promotion_uplift(spark: SparkSession, tables: str, train_date=DEFAULT_TRAIN_DATE) -> DataFrame:
    """Per product: mean daily units on promotion days against regular priced days, up to ``train_date``."""
    return profile.promotion_uplift(promotion_days(spark, tables, train_date))


def products_bought_together(spark: SparkSession, tables: str) -> DataFrame:
    """Pairs of products found in the same orders, with lift: above 1 they meet more often than by chance.

    The distinct products of each order are checkpointed, since pairs, single
    products and the number of orders are all counted from them.
    """
    ensure_checkpoint_dir(spark)
    held = landing_items(spark, tables).select("order_id", "product_id").distinct()
    return baskets.bought_together(held.checkpoint(eager=True))


# Reference SQL (DuckDB, tables as views under their names) for the queries above, at their defaults.
ORDER_LINES_SQL = sql.LINES
SALES_AS_OF_SQL = sql.sales("2018-01-01")
DAILY_DEMAND_SQL = sql.daily("2018-01-01")
DEMAND_FOR_PRODUCTS_SQL = f"""
SELECT * FROM ({sql.daily('2018-01-01')}) d
WHERE NOT EXISTS (SELECT 1 FROM tracked_products)
   OR d.product_id IN (SELECT product_id FROM tracked_products)"""
LOG_FEATURES_SQL = sql.features("2018-01-01")
ELIGIBLE_PRODUCTS_SQL = f"""
SELECT product_id, count(*) AS n_days FROM ({sql.daily('2018-01-01')}) GROUP BY 1 HAVING count(*) >= 50"""
KEEP_ELIGIBLE_SQL = f"""
SELECT * FROM ({sql.daily('2018-01-01')})
WHERE product_id IN (SELECT product_id FROM ({ELIGIBLE_PRODUCTS_SQL}))"""
ORDERED_SERIES_SQL = f"SELECT * FROM ({sql.daily('2018-01-01')}) ORDER BY product_id, sale_date"
DEMAND_SNAPSHOTS_SQL = sql.snapshots(["2018-01-01", "2018-01-08", "2018-01-15"])
LAST_SALE_SQL = f"""
SELECT product_id, train_date, max(sale_date) AS last_sale_date FROM ({DEMAND_SNAPSHOTS_SQL}) GROUP BY 1, 2"""
LEGACY_DAILY_DEMAND_SQL = sql.daily("2016-06-01", f"""
SELECT i.idpedido AS order_id, i.idproduto AS product_id, i.vlpreco AS price,
       {sql.wallclock('p.dtpedido')} AS purchase_ts
FROM item_pedido i LEFT JOIN pedido p ON i.idpedido = p.idpedido""")
DESCRIBE_DEMAND_SQL = f"""
WITH d AS ({sql.daily('2018-01-01')}),
long AS (
  SELECT product_id, 'price' AS variable, price AS value FROM d
  UNION ALL SELECT product_id, 'demand', CAST(demand AS DOUBLE) FROM d
)
SELECT product_id, variable, count(*) AS count, avg(value) AS mean,
       CASE WHEN count(*) > 1 THEN stddev_samp(value) END AS std, min(value) AS min,
       quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50,
       quantile_cont(value, 0.75) AS p75, max(value) AS max
FROM long WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2"""
LOG_HISTOGRAM_SQL = f"""
WITH f AS ({sql.features('2018-01-01')}),
long AS (
  SELECT product_id, 'x' AS variable, x AS value FROM f
  UNION ALL SELECT product_id, 'y', y FROM f
),
v AS (SELECT * FROM long WHERE value IS NOT NULL AND NOT isnan(value)),
r AS (
  SELECT product_id, variable,
         CASE WHEN min(value) = max(value) THEN min(value) - 0.5 ELSE min(value) END AS lo,
         CASE WHEN min(value) = max(value) THEN max(value) + 0.5 ELSE max(value) END AS hi
  FROM v GROUP BY 1, 2
),
b AS (
  SELECT v.product_id, v.variable,
         1 + (SELECT count(*) FROM range(1, 10) e(j) WHERE value >= lo + j * ((hi - lo) / 10)) AS bin
  FROM v JOIN r USING (product_id, variable)
)
SELECT r.product_id, r.variable, CAST(g.bin AS INTEGER) AS bin,
       r.lo + (g.bin - 1) * ((r.hi - r.lo) / 10) AS lower, r.lo + g.bin * ((r.hi - r.lo) / 10) AS upper,
       (SELECT count(*) FROM b WHERE b.product_id = r.product_id AND b.variable = r.variable
                                  AND b.bin = g.bin) AS count
FROM r CROSS JOIN range(1, 11) g(bin)"""
TOP_PRODUCTS_SQL = f"""
SELECT product_id, CAST(sum(demand) AS BIGINT) AS units,
       CAST(row_number() OVER (ORDER BY sum(demand) DESC, product_id) AS INTEGER) AS rank
FROM ({sql.daily('2018-01-01')}) GROUP BY 1 ORDER BY rank LIMIT 3"""
TOP_SHARE_PRODUCTS_SQL = f"""
WITH u AS (SELECT product_id, CAST(sum(demand) AS BIGINT) AS units FROM ({sql.daily('2018-01-01')}) GROUP BY 1),
r AS (SELECT *, row_number() OVER (ORDER BY units DESC, product_id) AS rank, count(*) OVER () AS n FROM u)
SELECT product_id, units, CAST(rank AS BIGINT) AS rank,
       CASE WHEN rank <= ceil(0.1 * n) THEN 'top10' ELSE 'top20' END AS tier
FROM r WHERE rank <= ceil(0.2 * n)"""
DEMAND_LAG_FEATURES_SQL = f"""
WITH d AS ({sql.daily('2018-01-01')}),
l AS (
  SELECT *, lag(sale_date) OVER w AS prev_sale_date, lag(price) OVER w AS lag_price,
         lag(demand) OVER w AS lag_demand
  FROM d WINDOW w AS (PARTITION BY product_id ORDER BY sale_date)
)
SELECT product_id, sale_date, price, demand, prev_sale_date, lag_price, lag_demand,
       price - lag_price AS price_diff, demand - lag_demand AS demand_diff,
       CAST(sale_date - prev_sale_date AS INTEGER) AS days_since_prev,
       CAST(isodow(sale_date) AS INTEGER) AS day_of_week, CAST(month(sale_date) AS INTEGER) AS month
FROM l"""
MARKETPLACE_FEE_REVENUE_SQL = f"""
SELECT seller_id, CAST(date_trunc('month', purchase_ts) AS DATE) AS month, count(*) AS units,
       coalesce(sum(CASE WHEN price IS NOT NULL AND NOT isnan(price) THEN price END), 0.0) AS gmv,
       0.1 * coalesce(sum(CASE WHEN price IS NOT NULL AND NOT isnan(price) THEN price END), 0.0) AS fee
FROM ({sql.LINES}) WHERE purchase_ts IS NOT NULL GROUP BY 1, 2"""
PROMOTION_DAYS_SQL = f"""
WITH d AS ({sql.daily('2018-01-01')}),
r AS (
  SELECT product_id, sale_date, price, demand,
         quantile_cont(CASE WHEN price IS NOT NULL AND NOT isnan(price) THEN price END, 0.5) OVER (
           PARTITION BY product_id ORDER BY sale_date
           RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING) AS reference_price
  FROM d
)
SELECT *, CASE WHEN price IS NOT NULL AND NOT isnan(price) AND reference_price > 0
               THEN 1 - price / reference_price END AS discount,
       coalesce(CASE WHEN price IS NOT NULL AND NOT isnan(price) AND reference_price > 0
                     THEN 1 - price / reference_price END >= 0.1, false) AS is_promotion
FROM r"""
PROMOTION_UPLIFT_SQL = f"""
WITH p AS ({PROMOTION_DAYS_SQL}),
k AS (SELECT *, reference_price IS NOT NULL AND discount IS NOT NULL AND is_promotion AS promo,
             reference_price IS NOT NULL AND discount IS NOT NULL AND NOT is_promotion AS regular FROM p)
SELECT product_id, count(CASE WHEN promo THEN 1 END) AS promotion_days,
       count(CASE WHEN regular THEN 1 END) AS regular_days,
       avg(CASE WHEN promo THEN demand END) AS promotion_mean_demand,
       avg(CASE WHEN regular THEN demand END) AS regular_mean_demand,
       avg(CASE WHEN promo THEN demand END) / avg(CASE WHEN regular THEN demand END) AS uplift
FROM k GROUP BY product_id"""
PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM oltp_prod_order_item),
n AS (SELECT product_id, count(*) AS n FROM b GROUP BY 1),
p AS (SELECT l.product_id AS product_a, r.product_id AS product_b, count(*) AS n_together
      FROM b l JOIN b r ON l.order_id = r.order_id AND l.product_id < r.product_id GROUP BY 1, 2)
SELECT product_a, product_b, n_together, a.n AS n_a, c.n AS n_b,
       n_together * (SELECT count(DISTINCT order_id) FROM b)::DOUBLE / (a.n * c.n) AS lift
FROM p JOIN n a ON a.product_id = product_a JOIN n c ON c.product_id = product_b"""
# Quartiles are the smallest values with at least that share of the values up to them.
WEEKLY_DEMAND_PROFILE_SQL = f"""
WITH c AS (SELECT CAST(unnest(generate_series(DATE '2018-01-01', DATE '2018-10-29', INTERVAL 7 DAY)) AS DATE) AS train_date),
d AS (
  SELECT train_date, product_id, CAST(purchase_ts AS DATE) AS sale_date, max(price) AS price, count(*) AS demand
  FROM ({sql.LINES}) JOIN c ON purchase_ts <= CAST(train_date AS TIMESTAMP) GROUP BY 1, 2, 3
), long AS (
  SELECT train_date, product_id, 'price' AS variable, price AS value FROM d
  UNION ALL SELECT train_date, product_id, 'demand', CAST(demand AS DOUBLE) FROM d
)
SELECT train_date, product_id, variable, count(*) AS count, avg(value) AS mean,
       CASE WHEN count(*) > 1 THEN stddev_samp(value) END AS std, min(value) AS min,
       quantile_disc(value, 0.25) AS p25, quantile_disc(value, 0.5) AS p50, quantile_disc(value, 0.75) AS p75, max(value) AS max
FROM long WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY 1, 2, 3"""
