"""Per-group least squares of log demand on log price, with inference and diagnostics.

Every product (and cutoff) is fitted in one distributed aggregation: the
group means come from a window, and the aggregate that follows on the same
partitioning collects the count, centred sums of squares and cross products
and the extremes of each group.  All coefficients and test statistics are
column arithmetic on that one row per group.  Residual diagnostics attach the
group fit to each point with windows instead of joining.  No group is ever
pulled into one task as a list, and no Python code runs per row.

Groups that cannot be fitted are labelled by ``fit_status``, first match wins:

* ``too_few_points``  - fewer than two usable points; no coefficients.
* ``constant_price``  - all log prices lie within 1e-9, so they differ by rounding at most; no coefficients.
* ``constant_demand`` - every point has the same log demand; slope 0, intercept the mean.
* ``exact_fit``       - two points, or residual sum of squares <= 1e-12 of the total.
* ``ok``              - everything computed.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlab.functions.tdist import t_quantile, t_two_sided_pvalue

EXACT_FIT_TOLERANCE = 1e-12
# Log prices closer than this differ only by rounding.
SAME_LOG_PRICE = 1e-9


def finite(c: Column) -> Column:
    """True for numbers, false for NaN and the infinities, null for null."""
    # NaN sorts above +inf in Spark, so this rejects NaN, both infinities and null.
    return F.abs(c) < F.lit(float("inf"))


def usable(points: DataFrame) -> DataFrame:
    """Points whose x and y are finite: the ones every fit uses."""
    return points.where(finite(F.col("x")) & finite(F.col("y")))


def _centred(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Usable x and y with their deviations from the group means (first pass of a two-pass sum).

    Summing deviations from the exact group mean keeps the centred sums
    accurate even when prices differ only in their last digits, where
    one-pass updates leave rounding noise of the size of the residual sum.
    """
    w = Window.partitionBy(*keys)
    ok = finite(F.col("x")) & finite(F.col("y"))
    x = F.when(ok, F.col("x"))
    y = F.when(ok, F.col("y"))
    return points.select(
        "*", x.alias("_x"), y.alias("_y"), F.coalesce(ok, F.lit(False)).alias("_usable"),
        (x - F.avg(x).over(w)).alias("_dx"), (y - F.avg(y).over(w)).alias("_dy"))


def _moment_aggregates(over=None) -> dict[str, Column]:
    def agg(c: Column) -> Column:
        return c.over(over) if over is not None else c

    return {
        "n_obs": agg(F.count("_x")),
        "mean_x": agg(F.avg("_x")),
        "mean_y": agg(F.avg("_y")),
        "sxx": agg(F.sum(F.col("_dx") * F.col("_dx"))),
        "syy": agg(F.sum(F.col("_dy") * F.col("_dy"))),
        "sxy": agg(F.sum(F.col("_dx") * F.col("_dy"))),
        "min_x": agg(F.min("_x")),
        "max_x": agg(F.max("_x")),
        "min_y": agg(F.min("_y")),
        "max_y": agg(F.max("_y")),
    }


def fit_moments(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per group of ``keys`` with at least one input row.

    Columns: ``n_obs``, ``mean_x``, ``mean_y``, centred ``sxx``, ``syy``,
    ``sxy`` and the minimum and maximum of ``x`` and ``y``, all over the
    usable points only; a group whose points are all unusable has ``n_obs`` 0.
    The group mean comes from a window and the sums from the aggregate that
    follows on the same partitioning, so the two passes share one shuffle.
    """
    c = _centred(points, keys)
    return c.groupBy(*keys).agg(*[v.alias(k) for k, v in _moment_aggregates().items()])


def with_fit(moments: DataFrame) -> DataFrame:
    """Adds ``elasticity``, ``intercept``, ``sse`` and ``fit_status`` to ``fit_moments`` rows."""
    n = F.col("n_obs")
    slope = F.try_divide(F.col("sxy"), F.col("sxx"))
    sse = F.greatest(F.col("syy") - F.col("sxy") * slope, F.lit(0.0))
    status = (F.when(n < 2, "too_few_points")
              .when(F.col("max_x") - F.col("min_x") <= SAME_LOG_PRICE, "constant_price")
              .when(F.col("min_y") == F.col("max_y"), "constant_demand")
              .when((n == 2) | (sse <= EXACT_FIT_TOLERANCE * F.col("syy")), "exact_fit")
              .otherwise("ok"))
    fitted = status.isin("ok", "exact_fit")
    return (moments
            .withColumn("fit_status", status)
            .withColumn("elasticity",
                        F.when(F.col("fit_status") == "constant_demand", F.lit(0.0))
                        .when(F.col("fit_status").isin("ok", "exact_fit"), slope))
            .withColumn("intercept",
                        F.when(F.col("fit_status") == "constant_demand", F.col("mean_y"))
                        .when(F.col("fit_status").isin("ok", "exact_fit"),
                              F.col("mean_y") - slope * F.col("mean_x")))
            .withColumn("sse", F.when(fitted, sse)))


def fit_groups(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Moments and fit per group: the common input of every statistic below."""
    return with_fit(fit_moments(points, keys))


def with_group_fit(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Every point with its group's moments and fit, from windows over ``keys``.

    The same numbers as ``fit_groups``, attached to each point without a
    join: when ``points`` are already partitioned by a subset of ``keys``
    (daily series partitioned by product), no shuffle is needed at all.
    Adds ``_usable`` marking the points the fit uses.
    """
    w = Window.partitionBy(*keys)
    c = _centred(points, keys)
    return with_fit(c.withColumns(_moment_aggregates(w))).drop("_x", "_y", "_dx", "_dy")


def _ok() -> Column:
    return F.col("fit_status") == "ok"


def _dof() -> Column:
    return F.col("n_obs") - 2


def _s2() -> Column:
    return F.try_divide(F.col("sse"), _dof().cast("double"))


# Degrees of freedom tabulated up front: three years of daily points (a fit has at most one
# point per sale day).  Larger values are computed in place for the rows that need them.
T_TABLE_MAX_DOF = 1100


_T_TABLES: dict[tuple[int, float, int], tuple[object, DataFrame]] = {}


def t_critical_table(spark, alpha: float = 0.05, max_dof: int = T_TABLE_MAX_DOF,
                     out: str = "t_crit") -> DataFrame:
    """Two-sided Student-t critical values at ``alpha`` for 1..``max_dof`` degrees of freedom.

    Built from a range, independent of the data, so using it never re-runs
    the pipeline that produced the fits.  The table is cached once per
    session and ``alpha``, so later jobs of the same application reuse it.
    """
    key = (id(spark), float(alpha), int(max_dof))
    hit = _T_TABLES.get(key)
    if hit is None or hit[0] is not spark:
        table = (spark.range(1, max_dof + 1).select(F.col("id").alias("_dof"))
                 .withColumn("_t", t_quantile(F.lit(float(alpha)), F.col("_dof")))
                 .cache())
        hit = (spark, table)
        _T_TABLES[key] = hit
    return hit[1].withColumnRenamed("_t", out)


def with_t_critical(fits: DataFrame, alpha: float = 0.05, out: str = "t_crit") -> DataFrame:
    """Adds the two-sided Student-t critical value at ``alpha`` for ``n_obs - 2`` degrees of freedom.

    Values come from a broadcast table of ``T_TABLE_MAX_DOF`` rows computed
    once per query, so rows sharing a degree of freedom never meet in one
    task; beyond the table the value is computed in place.
    """
    table = F.broadcast(t_critical_table(fits.sparkSession, alpha, out=f"_{out}"))
    return (fits.withColumn("_dof", _dof())
            .join(table, "_dof", "left")
            .withColumn(out, F.coalesce(F.col(f"_{out}"),
                                        F.when(F.col("_dof") > 0, t_quantile(F.lit(float(alpha)), F.col("_dof")))))
            .drop("_dof", f"_{out}"))


def fit_quality(fits: DataFrame) -> DataFrame:
    """R², adjusted R², F and its p-value, log-likelihood, AIC and BIC.

    All computed for ``ok`` fits; ``exact_fit`` gets R² = 1 and nulls; others all nulls.
    """
    n = F.col("n_obs").cast("double")
    v = _dof().cast("double")
    r2 = 1.0 - F.try_divide(F.col("sse"), F.col("syy"))
    f_stat = F.try_divide(F.col("elasticity") ** 2 * F.col("sxx"), _s2())
    loglik = -n / 2.0 * (F.log(2.0 * math.pi * F.try_divide(F.col("sse"), n)) + 1.0)

    def ok(c: Column) -> Column:
        return F.when(_ok(), c)

    return fits.withColumns({
        "r2": F.when(_ok(), r2).when(F.col("fit_status") == "exact_fit", F.lit(1.0)),
        "adj_r2": ok(1.0 - F.try_divide((1.0 - r2) * (n - 1.0), v)),
        "f_stat": ok(f_stat),
        "f_pvalue": ok(t_two_sided_pvalue(F.sqrt(f_stat), v)),
        "log_likelihood": ok(loglik),
        "aic": ok(4.0 - 2.0 * loglik),
        "bic": ok(2.0 * F.log(n) - 2.0 * loglik),
    })


def coefficient_table(fits: DataFrame, keys: Sequence[str], alpha: float = 0.05) -> DataFrame:
    """Two rows per fit, terms ``const`` and ``price``: estimate, std_err, t, p_value and the interval.

    Inference columns are null unless the fit is ``ok``.
    """
    n = F.col("n_obs").cast("double")
    v = _dof().cast("double")
    s2 = _s2()
    se_price = F.sqrt(F.try_divide(s2, F.col("sxx")))
    se_const = F.sqrt(s2 * (1.0 / n + F.try_divide(F.col("mean_x") ** 2, F.col("sxx"))))
    q = F.col("t_crit")

    def term(name: str, est: Column, se: Column) -> Column:
        se = F.when(_ok(), se)
        t = F.try_divide(est, se)
        return F.struct(
            F.lit(name).alias("term"),
            est.alias("estimate"),
            se.alias("std_err"),
            t.alias("t"),
            F.when(_ok(), t_two_sided_pvalue(t, v)).alias("p_value"),
            F.when(_ok(), est - q * se).alias("ci_lower"),
            F.when(_ok(), est + q * se).alias("ci_upper"),
        )

    with_q = with_t_critical(fits, alpha)
    return with_q.select(*keys, F.inline(F.array(
        term("const", F.col("intercept"), se_const),
        term("price", F.col("elasticity"), se_price),
    )))


def _ok_residuals(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Usable points of ``ok`` groups with their group fit, ``fitted`` and ``residual``."""
    pf = with_group_fit(points, keys).where(_ok() & F.col("_usable"))
    return (pf.withColumn("fitted", F.col("intercept") + F.col("elasticity") * F.col("x"))
            .withColumn("residual", F.col("y") - F.col("fitted")))


def _residual_aggregates(residual: Column, step: Column) -> list[Column]:
    return [
        F.sum(step ** 2).alias("_dw_num"),
        F.sum(residual ** 2).alias("_ss"),
        F.skewness(residual).alias("skew"),
        (F.kurtosis(residual) + 3.0).alias("kurtosis"),
    ]


def _residual_statistics() -> dict[str, Column]:
    """Durbin-Watson, skew, kurtosis, Jarque-Bera, omnibus and condition number from the aggregates."""
    n = F.col("n_obs").cast("double")
    s, k = F.col("skew"), F.col("kurtosis")
    jb = n / 6.0 * (s ** 2 + (k - 3.0) ** 2 / 4.0)

    # D'Agostino-Pearson K² from the skewness and kurtosis z-scores (D'Agostino, Belanger & D'Agostino 1990).
    b = 3.0 * (n ** 2 + 27.0 * n - 70.0) * (n + 1.0) * (n + 3.0) / (
        (n - 2.0) * (n + 5.0) * (n + 7.0) * (n + 9.0))
    w2 = F.sqrt(2.0 * (b - 1.0)) - 1.0
    z1 = F.asinh(s * F.sqrt((n + 1.0) * (n + 3.0) / (6.0 * (n - 2.0))) * F.sqrt((w2 - 1.0) / 2.0)) / F.sqrt(
        F.log(w2) / 2.0)
    u = (k - 3.0 * (n - 1.0) / (n + 1.0)) / F.sqrt(
        24.0 * n * (n - 2.0) * (n - 3.0) / ((n + 1.0) ** 2 * (n + 3.0) * (n + 5.0)))
    g = 6.0 * (n ** 2 - 5.0 * n + 2.0) / ((n + 7.0) * (n + 9.0)) * F.sqrt(
        6.0 * (n + 3.0) * (n + 5.0) / (n * (n - 2.0) * (n - 3.0)))
    h = 6.0 + 8.0 / g * (2.0 / g + F.sqrt(1.0 + 4.0 / g ** 2))
    z2 = (1.0 - 2.0 / (9.0 * h) - F.cbrt((1.0 - 2.0 / h) / (1.0 + u * F.sqrt(2.0 / (h - 4.0))))) / F.sqrt(
        2.0 / (9.0 * h))
    omnibus = F.when(n >= 8, z1 ** 2 + z2 ** 2)

    tr = n + F.col("sxx") + n * F.col("mean_x") ** 2
    det = n * F.col("sxx")
    lam = (tr + F.sqrt(tr ** 2 - 4.0 * det)) / 2.0
    return {
        "durbin_watson": F.try_divide(F.col("_dw_num"), F.col("_ss")),
        "skew": s,
        "kurtosis": k,
        "jarque_bera": jb,
        "jb_pvalue": F.exp(-jb / 2.0),
        "omnibus": omnibus,
        "omnibus_pvalue": F.exp(-omnibus / 2.0),
        "condition_number": lam / F.sqrt(det),
    }


def residual_tests(points: DataFrame, keys: Sequence[str], order_by: str = "sale_date") -> DataFrame:
    """Durbin-Watson, skew, kurtosis, Jarque-Bera, omnibus and condition number per ``ok`` fit.

    Durbin-Watson reads residuals in ``order_by`` order within each group;
    skew and kurtosis use population central moments of the residuals.
    Fits come from windows over the points, so nothing is joined back.
    """
    r = _ok_residuals(points, keys)
    step = F.col("residual") - F.lag("residual").over(Window.partitionBy(*keys).orderBy(order_by))
    r = r.withColumn("_step", step)
    agg = r.groupBy(*keys).agg(
        F.first("n_obs").alias("n_obs"), F.first("mean_x").alias("mean_x"), F.first("sxx").alias("sxx"),
        *_residual_aggregates(F.col("residual"), F.col("_step")))
    return agg.select(*keys, *[c.alias(name) for name, c in _residual_statistics().items()])


def fit_diagnostics(points: DataFrame, keys: Sequence[str], order_by: str = "sale_date") -> DataFrame:
    """One row per group: the fit, its moments and the residual aggregates, in a single pass.

    Groups of every status appear; residual columns are null unless ``ok``.
    Feed the result to ``fit_quality`` and ``diagnostic_statistics``.
    """
    pf = with_group_fit(points, keys)
    use = _ok() & F.col("_usable")
    resid = F.when(use, F.col("y") - (F.col("intercept") + F.col("elasticity") * F.col("x")))
    pf = pf.withColumn("residual", resid)
    lagged = Window.partitionBy(*keys, "_usable").orderBy(order_by)
    pf = pf.withColumn("_step", F.col("residual") - F.lag("residual").over(lagged))
    group_cols = ["n_obs", "mean_x", "mean_y", "sxx", "syy", "sxy", "min_x", "max_x", "min_y", "max_y",
                  "fit_status", "elasticity", "intercept", "sse"]
    return pf.groupBy(*keys).agg(*[F.first(c).alias(c) for c in group_cols],
                                 *_residual_aggregates(F.col("residual"), F.col("_step")))


def diagnostic_statistics(diag: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``fit_diagnostics`` rows with the residual statistics, null unless the fit is ``ok``."""
    stats = _residual_statistics()
    base = [c for c in diag.columns if c not in keys and c not in ("_dw_num", "_ss", *stats)]
    return diag.select(*keys, *base, *[F.when(_ok(), c).alias(name) for name, c in stats.items()])


def residual_table(points: DataFrame, keys: Sequence[str], alpha: float = 0.05) -> DataFrame:
    """Per usable point of each ``ok`` fit: fitted value, residual, prediction interval,
    partial-regression and component-plus-residual."""
    r = with_t_critical(_ok_residuals(points, keys), alpha)
    n = F.col("n_obs").cast("double")
    half = F.col("t_crit") * F.sqrt(_s2() * (1.0 + 1.0 / n + (F.col("x") - F.col("mean_x")) ** 2 / F.col("sxx")))
    return r.select(
        *keys, "sale_date", "x", "y", "fitted", "residual",
        (F.col("fitted") - half).alias("pi_lower"),
        (F.col("fitted") + half).alias("pi_upper"),
        (F.col("x") - F.col("mean_x")).alias("partial_x"),
        (F.col("y") - F.col("mean_y")).alias("partial_y"),
        (F.col("elasticity") * F.col("x") + F.col("residual")).alias("ccpr"),
    )


def fitted_curve(fits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The fitted line at each group's lowest and highest usable log price, as (price + 1, demand + 1)."""
    has = fits.where(F.col("elasticity").isNotNull() & F.col("intercept").isNotNull())

    def end(name: str, x: Column) -> Column:
        return F.struct(
            F.lit(name).alias("point"),
            F.exp(x).alias("price_plus_one"),
            F.exp(F.col("intercept") + F.col("elasticity") * x).alias("demand_plus_one"),
        )

    return has.select(*keys, F.inline(F.array(end("low", F.col("min_x")), end("high", F.col("max_x")))))


def linear_elasticity(daily: DataFrame, keys: Sequence[str] = ("product_id",)) -> DataFrame:
    """Slope of demand on price (not logged) times mean price over mean demand, per group."""
    d = daily.where(F.col("price").isNotNull() & ~F.isnan("price"))
    demand = F.col("demand").cast("double")
    n = F.count(F.lit(1))
    return linear_fit(d.groupBy(*keys).agg(
        n.alias("n_obs"),
        F.avg("price").alias("mean_p"), F.avg(demand).alias("mean_q"),
        (F.covar_pop("price", "price") * n).alias("spp"), (F.covar_pop("price", demand) * n).alias("spq"),
        F.min("price").alias("min_p"), F.max("price").alias("max_p"),
        F.min("demand").alias("min_q"), F.max("demand").alias("max_q"),
    ), keys)


def linear_fit(m: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``linear_elasticity`` from the moments of price ``p`` and demand ``q``."""
    slope = (F.when((F.col("n_obs") < 2) | (F.col("min_p") == F.col("max_p")), F.lit(None).cast("double"))
             .when(F.col("min_q") == F.col("max_q"), F.lit(0.0))
             .otherwise(F.try_divide("spq", "spp")))
    return m.select(
        *keys, "n_obs", F.col("mean_p").alias("mean_price"), F.col("mean_q").alias("mean_demand"),
        slope.alias("slope"), (slope * F.col("mean_p") / F.col("mean_q")).alias("elasticity"),
    )


def weekend(day: str) -> Column:
    """1 on Saturdays and Sundays, else 0."""
    return F.when(F.dayofweek(day).isin(1, 7), 1.0).otherwise(0.0)


def _two_regressor_moments(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Centred second moments of (x, w, y) per group over usable points, w = weekend flag."""
    d = usable(points).withColumn("w", weekend("sale_date"))
    n = F.count(F.lit(1))

    def s(a: str, b: str) -> Column:
        return F.covar_pop(a, b) * n

    return d.groupBy(*keys).agg(
        n.alias("n_obs"),
        F.avg("x").alias("mean_x"), F.avg("w").alias("mean_w"), F.avg("y").alias("mean_y"),
        s("x", "x").alias("sxx"), s("w", "w").alias("sww"), s("x", "w").alias("sxw"),
        s("x", "y").alias("sxy"), s("w", "y").alias("swy"),
        F.min("x").alias("min_x"), F.max("x").alias("max_x"),
        F.min("w").alias("min_w"), F.max("w").alias("max_w"),
        # x constant within both weekend and weekday points means x is a function of w.
        F.min(F.when(F.col("w") == 1.0, F.col("x"))).alias("min_x_we"),
        F.max(F.when(F.col("w") == 1.0, F.col("x"))).alias("max_x_we"),
        F.min(F.when(F.col("w") == 0.0, F.col("x"))).alias("min_x_wd"),
        F.max(F.when(F.col("w") == 0.0, F.col("x"))).alias("max_x_wd"),
    )


def exog_elasticity(points: DataFrame, keys: Sequence[str] = ("product_id",)) -> DataFrame:
    """Least squares of y on an intercept, x and a weekend flag w, per group.

    ``singular`` (all coefficients null) when fewer than four points or when
    the three columns are exactly linearly dependent.
    """
    m = _two_regressor_moments(points, keys).withColumn("_fit", exog_coefficients())
    return m.select(*keys, "n_obs", "_fit.*",
                    F.when(F.col("_fit.elasticity").isNull(), "singular").otherwise("ok").alias("status"))


def ridge_elasticity(points: DataFrame, keys: Sequence[str] = ("product_id",), lam: float = 1.0) -> DataFrame:
    """Ridge regression of y on x and the weekend flag with an unpenalized intercept, per group.

    Minimizes ``sum((y - b0 - bx x - bw w)^2) + lam (bx^2 + bw^2)`` on the
    raw regressors; centring removes the intercept, leaving a 2x2 system.
    """
    m = _two_regressor_moments(points, keys).withColumn("_fit", ridge_coefficients(lam))
    return m.select(*keys, "n_obs", "_fit.*")


def exog_coefficients() -> Column:
    """The coefficients of ``exog_elasticity`` from the moments of x, w and y; null where singular."""
    singular = ((F.col("n_obs") < 4)
                | (F.col("min_x") == F.col("max_x"))
                | (F.col("min_w") == F.col("max_w"))
                | ((F.col("min_x_we") == F.col("max_x_we")) & (F.col("min_x_wd") == F.col("max_x_wd"))))
    return _coefficients(0.0, ~singular)


def ridge_coefficients(lam: float = 1.0) -> Column:
    """The coefficients of ``ridge_elasticity`` from the moments of x, w and y; null below two points."""
    if lam <= 0:
        raise ValueError("lam must be positive")
    return _coefficients(float(lam), F.col("n_obs") >= 2)


def _coefficients(lam: float, defined: Column) -> Column:
    """Solves the centred 2x2 system of x and w, with ``lam`` added to its diagonal."""
    a11 = F.col("sxx") + lam
    a22 = F.col("sww") + lam
    a12 = F.col("sxw")
    det = a11 * a22 - a12 ** 2
    bx = F.try_divide(F.col("sxy") * a22 - F.col("swy") * a12, det)
    bw = F.try_divide(F.col("swy") * a11 - F.col("sxy") * a12, det)
    b0 = F.col("mean_y") - bx * F.col("mean_x") - bw * F.col("mean_w")
    return F.struct(F.when(defined, b0).alias("intercept"), F.when(defined, bx).alias("elasticity"),
                    F.when(defined, bw).alias("weekend_effect"))
