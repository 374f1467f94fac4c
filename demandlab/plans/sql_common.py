"""Shared fragments of the reference SQL that restates the jobs for DuckDB.

The jobs themselves never run this SQL.  Each job module keeps, beside its
code, constants in plain SQL that say what some of its queries return over
tables registered as views under their names; the test suite runs both and
compares them.  These fragments spell out the conformance rules once.
"""

from __future__ import annotations

WALLCLOCK_RE = r"\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2})?"
DECIMAL_RE = r" *[+-]?(\d+(\.\d*)?|\.\d+) *"
NAN_RE = r" *NaN *"


def wallclock(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match({col}, '{WALLCLOCK_RE}') "
            f"THEN TRY_CAST(replace({col}, 'T', ' ') AS TIMESTAMP) END)")


def decimal(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match({col}, '{DECIMAL_RE}') THEN TRY_CAST(trim({col}) AS DOUBLE) "
            f"WHEN regexp_full_match({col}, '{NAN_RE}') THEN CAST('NaN' AS DOUBLE) END)")


def log1p(col: str) -> str:
    return f"(CASE WHEN {col} > -1 THEN ln(1 + {col}) END)"


TRUSTED_ORDERS = f"""
SELECT order_id, customer_id, upper(trim(order_status, ' ')) AS order_status,
       {wallclock('order_approved_at')} AS order_approved_at,
       {wallclock('order_delivered_carrier_date')} AS order_delivered_carrier_date,
       {wallclock('order_delivered_customer_date')} AS order_delivered_customer_date,
       {wallclock('order_estimated_delivery_date')} AS order_estimated_delivery_date,
       {wallclock('order_purchase_timestamp')} AS order_purchase_timestamp
FROM oltp_prod_order"""

TRUSTED_ITEMS = f"""
SELECT order_id, order_item_id, product_id, seller_id,
       {decimal('price')} AS price, {decimal('freight_value')} AS freight_value,
       {wallclock('shipping_limit_date')} AS shipping_limit_date
FROM oltp_prod_order_item"""

LINES = f"""
SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, i.price,
       o.order_purchase_timestamp AS purchase_ts
FROM ({TRUSTED_ITEMS}) i LEFT JOIN ({TRUSTED_ORDERS}) o ON i.order_id = o.order_id"""


def sales(cutoff: str, lines: str = LINES) -> str:
    return f"SELECT * FROM ({lines}) WHERE purchase_ts <= TIMESTAMP '{cutoff} 00:00:00'"


def daily(cutoff: str, lines: str = LINES) -> str:
    return (f"SELECT product_id, CAST(purchase_ts AS DATE) AS sale_date, max(price) AS price, "
            f"count(*) AS demand FROM ({sales(cutoff, lines)}) GROUP BY 1, 2")


def features(cutoff: str) -> str:
    return f"SELECT *, {log1p('price')} AS x, ln(1 + demand) AS y FROM ({daily(cutoff)})"


def snapshots(cutoffs: list[str]) -> str:
    parts = " UNION ALL ".join(
        f"SELECT DATE '{c}' AS train_date, * FROM ({daily(c)})" for c in cutoffs)
    return f"SELECT * FROM ({parts})"


def t_pvalue(t: str, v: str) -> str:
    """Two-sided Student-t tail probability from the finite series for integer ``v``."""
    th = f"atan(abs({t}) / sqrt({v}))"
    series = (f"coalesce(list_sum([exp(lgamma((j + 1) / 2.0) - lgamma(j / 2.0 + 1)) * pow(cos({th}), j) "
              f"for j in range(CAST({v} AS BIGINT) % 2, CAST({v} AS BIGINT) - 1, 2)]), 0)")
    return (f"(1 - (CASE WHEN CAST({v} AS BIGINT) % 2 = 1 THEN 2 * {th} / pi() ELSE 0 END) "
            f"- sin({th}) / sqrt(pi()) * {series})")


def fits(points: str, keys: str) -> str:
    """Moments, fit and status per group of ``keys`` over a points relation with x, y."""
    return f"""
WITH p AS (
  SELECT {keys}, CASE WHEN isfinite(x) AND isfinite(y) THEN x END AS x,
         CASE WHEN isfinite(x) AND isfinite(y) THEN y END AS y
  FROM ({points})
), mu AS (
  SELECT {keys}, count(x) AS n_obs, avg(x) AS mean_x, avg(y) AS mean_y,
         min(x) AS min_x, max(x) AS max_x, min(y) AS min_y, max(y) AS max_y
  FROM p GROUP BY {keys}
), m AS (
  SELECT mu.*, sum((p.x - mu.mean_x) * (p.x - mu.mean_x)) AS sxx, sum((p.y - mu.mean_y) * (p.y - mu.mean_y)) AS syy,
         sum((p.x - mu.mean_x) * (p.y - mu.mean_y)) AS sxy
  FROM mu JOIN p USING ({keys}) GROUP BY ALL
), s AS (
  SELECT *, CASE WHEN sxx > 0 THEN greatest(syy - sxy * sxy / sxx, 0) END AS sse0 FROM m
), f AS (
  SELECT *, CASE WHEN n_obs < 2 THEN 'too_few_points'
                 WHEN max_x - min_x <= 1e-9 THEN 'constant_price'
                 WHEN min_y = max_y THEN 'constant_demand'
                 WHEN n_obs = 2 OR sse0 <= 1e-12 * syy THEN 'exact_fit'
                 ELSE 'ok' END AS fit_status
  FROM s
)
SELECT *,
       CASE WHEN fit_status = 'constant_demand' THEN 0.0
            WHEN fit_status IN ('ok', 'exact_fit') THEN sxy / sxx END AS elasticity,
       CASE WHEN fit_status = 'constant_demand' THEN mean_y
            WHEN fit_status IN ('ok', 'exact_fit') THEN mean_y - sxy / sxx * mean_x END AS intercept,
       CASE WHEN fit_status IN ('ok', 'exact_fit') THEN sse0 END AS sse
FROM f"""


def quality(fit_sql: str) -> str:
    """R² and the F-test p-value (plus the rest of the quality columns) over ``fits`` output."""
    return f"""
SELECT *,
  CASE WHEN fit_status = 'ok' THEN 1 - sse / syy WHEN fit_status = 'exact_fit' THEN 1.0 END AS r2,
  CASE WHEN fit_status = 'ok' THEN 1 - (sse / syy) * (n_obs - 1) / (n_obs - 2) END AS adj_r2,
  CASE WHEN fit_status = 'ok' THEN elasticity * elasticity * sxx / (sse / (n_obs - 2)) END AS f_stat,
  CASE WHEN fit_status = 'ok' THEN {t_pvalue('sqrt(elasticity * elasticity * sxx / (sse / (n_obs - 2)))', 'n_obs - 2')} END AS f_pvalue,
  CASE WHEN fit_status = 'ok' THEN -n_obs / 2.0 * (ln(2 * pi() * sse / n_obs) + 1) END AS log_likelihood
FROM ({fit_sql})"""


MODELS = """
SELECT run_id,
       CASE WHEN regexp_full_match(params_train_date, '\\d{4}-\\d{2}-\\d{2}')
            THEN TRY_CAST(params_train_date AS DATE) END AS train_date,
       params_product_id AS product_id, metrics_vlpreco AS elasticity, metrics_const AS intercept,
       CAST(start_time AS TIMESTAMP) AS logged_at, status
FROM model_runs WHERE experiment_id = '1'"""

FINISHED_MODELS = f"""
SELECT run_id, train_date, product_id, elasticity, intercept, logged_at FROM ({MODELS})
WHERE status = 'FINISHED' AND train_date IS NOT NULL AND product_id IS NOT NULL
  AND elasticity IS NOT NULL AND intercept IS NOT NULL"""

SELECTED_DATES = "(DATE '2018-01-01', DATE '2018-01-08', DATE '2018-01-15')"

NEWEST_PER_CELL = f"""
SELECT product_id, train_date, arg_max(run_id, (logged_at, run_id)) AS run_id,
       arg_max(elasticity, (logged_at, run_id)) AS elasticity,
       arg_max(intercept, (logged_at, run_id)) AS intercept
FROM ({FINISHED_MODELS}) GROUP BY product_id, train_date"""


def residual_stats(points: str, keys: str = "product_id, train_date") -> str:
    """Durbin-Watson, skew, kurtosis, Jarque-Bera, omnibus and condition number per ``ok`` fit."""
    using = keys
    return f"""
WITH f AS ({fits(points, keys)}),
r AS (
  SELECT p.*, p.y - (f.intercept + f.elasticity * p.x) AS e, f.n_obs, f.mean_x, f.sxx
  FROM ({points}) p JOIN f USING ({using})
  WHERE f.fit_status = 'ok' AND isfinite(p.x) AND isfinite(p.y)
),
l AS (SELECT *, e - lag(e) OVER (PARTITION BY {keys} ORDER BY sale_date) AS step FROM r),
m AS (
  SELECT {keys}, any_value(n_obs) AS n, any_value(mean_x) AS mx, any_value(sxx) AS sxx,
         sum(step * step) AS dw_num, sum(e * e) AS ss, avg(e) AS me
  FROM l GROUP BY {keys}
),
c AS (
  SELECT m.*, avg(power(l.e - m.me, 2)) AS m2, avg(power(l.e - m.me, 3)) AS m3, avg(power(l.e - m.me, 4)) AS m4
  FROM l JOIN m USING ({using}) GROUP BY ALL
),
s AS (SELECT *, m3 / power(m2, 1.5) AS sk, m4 / (m2 * m2) AS ku FROM c),
o AS (
  SELECT *,
    3.0 * (n * n + 27 * n - 70) * (n + 1) * (n + 3) / ((n - 2.0) * (n + 5) * (n + 7) * (n + 9)) AS b,
    (ku - 3.0 * (n - 1) / (n + 1)) / sqrt(24.0 * n * (n - 2) * (n - 3) / ((n + 1.0) * (n + 1) * (n + 3) * (n + 5))) AS u,
    6.0 * (n * n - 5 * n + 2) / ((n + 7.0) * (n + 9)) * sqrt(6.0 * (n + 3) * (n + 5) / (n * (n - 2.0) * (n - 3))) AS g
  FROM s
),
z AS (
  SELECT *, sqrt(2 * (b - 1)) - 1 AS w2, 6 + 8 / g * (2 / g + sqrt(1 + 4 / (g * g))) AS h FROM o
),
k AS (
  SELECT *,
    CASE WHEN n >= 8 THEN
      power(asinh(sk * sqrt((n + 1.0) * (n + 3) / (6.0 * (n - 2))) * sqrt((w2 - 1) / 2)) / sqrt(ln(w2) / 2), 2)
      + power((1 - 2 / (9 * h) - cbrt((1 - 2 / h) / (1 + u * sqrt(2 / (h - 4))))) / sqrt(2 / (9 * h)), 2)
    END AS omni,
    n / 6.0 * (sk * sk + (ku - 3) * (ku - 3) / 4) AS jb,
    n + sxx + n * mx * mx AS tr, n * sxx AS det
  FROM z
)
SELECT {keys}, dw_num / ss AS durbin_watson, sk AS skew, ku AS kurtosis, jb AS jarque_bera,
       exp(-jb / 2) AS jb_pvalue, omni AS omnibus, exp(-omni / 2) AS omnibus_pvalue,
       (tr + sqrt(tr * tr - 4 * det)) / 2 / sqrt(det) AS condition_number
FROM k"""


def t_quantile(alpha: str, v: str) -> str:
    """Two-sided Student-t critical value: 61 bisection steps on [0, 1000] over ``t_pvalue``."""
    mid = "((acc.lo + acc.hi) / 2)"
    p = t_pvalue(mid, v)
    bracket = (f"list_reduce(list_transform(range(61), lambda i: {{'lo': 0.0, 'hi': 1000.0}}), "
               f"lambda acc, x: CASE WHEN {p} > {alpha} THEN {{'lo': {mid}, 'hi': acc.hi}} "
               f"ELSE {{'lo': acc.lo, 'hi': {mid}}} END)")
    return f"(({bracket}).lo + ({bracket}).hi) / 2"


def ok_fits_with_interval(points: str, keys: str = "product_id, train_date") -> str:
    """``ok`` fits with s² and the 95% critical value ``tc``."""
    return f"""
SELECT *, sse / (n_obs - 2) AS s2, {t_quantile('0.05', 'n_obs - 2')} AS tc
FROM ({fits(points, keys)}) WHERE fit_status = 'ok'"""
