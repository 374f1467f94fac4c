"""Least-squares moments of every product at many cutoffs, from one pass over its daily series.

A cutoff sees all whole days before it and, of the cutoff day itself, only the
midnight purchases.  So the days between two cutoffs are summed once, the sums
run on from cutoff to cutoff, and the midnight purchases join their own cutoff
only.  The work follows the number of days plus the number of cutoffs, not
their product.

Sums are taken over distances from the product's first usable day.  They are
exactly 0 for a constant series and keep full precision for prices that lie
close together far from 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from demandlab.operators.demand import DateLike, as_date, log_features
from demandlab.operators.regression import finite, weekend

# Values a sketch holds before it starts to thin them out; a product has one value a day.
SKETCH_SIZE = 2000


def points_between_cutoffs(parts: DataFrame, cutoffs: Sequence[DateLike]) -> DataFrame:
    """The points of ``daily_parts`` with the first cutoff that sees them.

    ``first_seen`` is that cutoff's position in the sorted list.  Points with
    ``midnight_only`` count at that cutoff alone; all others stay.
    """
    dates = F.array(*[F.lit(d) for d in sorted({as_date(d) for d in cutoffs})])
    whole_day = F.struct(F.size(F.filter(dates, lambda d: d <= F.col("sale_date"))).alias("first_seen"),
                         "price", "demand", F.lit(False).alias("midnight_only"))
    midnight = F.struct((F.array_position(dates, F.col("sale_date")) - 1).cast("int").alias("first_seen"),
                        F.col("midnight_price").alias("price"), F.col("midnight_demand").alias("demand"),
                        F.lit(True).alias("midnight_only"))
    return (parts.select("product_id", "sale_date", F.inline(F.array(whole_day, midnight)))
            .where((F.col("first_seen") >= 0) & (F.col("first_seen") < F.size(dates)) & (F.col("demand") > 0)))


def moments_at_cutoffs(points: DataFrame, cutoffs: Sequence[DateLike], variables: dict[str, Column],
                       usable: Column, extremes: dict[str, Column] | None = None,
                       quantiles: Sequence[float] = ()) -> DataFrame:
    """One row per product and cutoff that sees any of its points.

    ``points`` come from ``points_between_cutoffs``.  Over the ``usable`` ones:
    ``n_obs``; for each of ``variables`` (one-letter names) ``mean_a``, and for
    each pair the centred sum ``sab``; for each of ``variables`` and
    ``extremes`` ``min_a`` and ``max_a``.  Without usable points ``n_obs`` is 0
    and the rest null.  With ``quantiles`` also ``quantiles_a``, observed
    values near those ranks, from sketches that are merged from cutoff to
    cutoff; they are exact up to ``SKETCH_SIZE`` points and off by far less
    than 1% of the ranks beyond.
    """
    dates = sorted({as_date(d) for d in cutoffs})
    names = list(variables)
    pairs = list(combinations_with_replacement(names, 2))
    ranged = variables | (extremes or {})
    ok = F.coalesce(usable, F.lit(False))
    product = Window.partitionBy("product_id")
    first_day = F.min(F.when(ok, F.struct("sale_date", "midnight_only", *[c.alias(a) for a, c in variables.items()])))
    centred = points.withColumn("_first", first_day.over(product)).select(
        "product_id", "first_seen", "midnight_only", ok.cast("bigint").alias("_n"),
        *[F.when(ok, c - F.col(f"_first.{a}")).alias(f"_d{a}") for a, c in variables.items()],
        *[F.when(ok, c).alias(f"_v{a}") for a, c in ranged.items()],
        *[F.col(f"_first.{a}").alias(f"_o{a}") for a in names])

    sums = {"n": F.col("_n")} | {a: F.col(f"_d{a}") for a in names} | {
        a + b: F.col(f"_d{a}") * F.col(f"_d{b}") for a, b in pairs}
    stays = ~F.col("midnight_only")
    totals = [F.coalesce(F.sum(F.when(side, c)), F.lit(0)).alias(f"{label}_{k}")
              for label, side in (("day", stays), ("midnight", ~stays)) for k, c in sums.items()]
    ranges = [f(F.when(side, F.col(f"_v{a}"))).alias(f"{label}_{end}_{a}")
              for label, side in (("day", stays), ("midnight", ~stays))
              for end, f in (("min", F.min), ("max", F.max)) for a in ranged]
    sketched = names if quantiles else []
    sketches = [F.when(F.count(F.when(side, F.col(f"_v{a}"))) > 0, F.kll_sketch_agg_double(
        F.when(side, F.col(f"_v{a}")), F.lit(SKETCH_SIZE))).alias(f"{label}_sketch_{a}")
        for label, side in (("day", stays), ("midnight", ~stays)) for a in sketched]
    steps = centred.groupBy("product_id", "first_seen").agg(
        *totals, *ranges, *sketches, *[F.first(f"_o{a}").alias(f"origin_{a}") for a in names])

    so_far = product.orderBy("first_seen").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.lead("first_seen", 1, len(dates)).over(product.orderBy("first_seen"))
    running = steps.withColumns(
        {f"day_{k}": F.sum(f"day_{k}").over(so_far) for k in sums}
        | {f"day_min_{a}": F.min(f"day_min_{a}").over(so_far) for a in ranged}
        | {f"day_max_{a}": F.max(f"day_max_{a}").over(so_far) for a in ranged}
        | {f"day_sketch_{a}": F.when(F.count(f"day_sketch_{a}").over(so_far) > 0, F.kll_merge_agg_double(
            f"day_sketch_{a}", SKETCH_SIZE).over(so_far)) for a in sketched}
        | {"_until": until})
    seen = running.withColumn("_at", F.explode(F.sequence("first_seen", F.col("_until") - 1)))

    own = F.col("_at") == F.col("first_seen")
    seen = seen.select(
        "product_id", F.element_at(F.array(*[F.lit(d) for d in dates]), F.col("_at") + 1).alias("train_date"),
        *[(F.col(f"day_{k}") + F.when(own, F.col(f"midnight_{k}")).otherwise(0)).alias(f"_{k}") for k in sums],
        *[F.least(f"day_min_{a}", F.when(own, F.col(f"midnight_min_{a}"))).alias(f"min_{a}") for a in ranged],
        *[F.greatest(f"day_max_{a}", F.when(own, F.col(f"midnight_max_{a}"))).alias(f"max_{a}") for a in ranged],
        *[_both(F.col(f"day_sketch_{a}"), F.when(own, F.col(f"midnight_sketch_{a}"))).alias(f"_sketch_{a}") for a in sketched],
        *[f"origin_{a}" for a in names])
    n = F.col("_n")
    return seen.select(
        "product_id", "train_date", n.alias("n_obs"),
        *[(F.col(f"origin_{a}") + F.try_divide(F.col(f"_{a}"), n)).alias(f"mean_{a}") for a in names],
        *[(F.col(f"_{a}{b}") - F.try_divide(F.col(f"_{a}") * F.col(f"_{b}"), n)).alias(f"s{a}{b}") for a, b in pairs],
        *[f"{end}_{a}" for end in ("min", "max") for a in ranged],
        *[F.kll_sketch_get_quantile_double(f"_sketch_{a}", F.array(*map(F.lit, quantiles))).alias(f"quantiles_{a}") for a in sketched])


def _both(a: Column, b: Column) -> Column:
    """Two sketches merged, either of which may be missing."""
    return F.when(a.isNotNull() & b.isNotNull(), F.kll_sketch_merge_double(a, b)).otherwise(F.coalesce(a, b))


def profile_at_cutoffs(parts: DataFrame, cutoffs: Sequence[DateLike]) -> DataFrame:
    """Summary of daily price and demand per product at every cutoff that sees any, quartiles from sketches."""
    variables = F.array(*[F.struct(F.lit(c).alias("variable"), F.col(c).cast("double").alias("value")) for c in ("price", "demand")])
    points = points_between_cutoffs(parts, cutoffs).select("product_id", "sale_date", "first_seen", "midnight_only", F.inline(variables))
    # Both variables of a product are summed side by side, as if they were two products.
    value = F.col("value")
    found = moments_at_cutoffs(points.withColumn("product_id", F.struct("product_id", "variable")), cutoffs, {"v": value},
                               value.isNotNull() & ~F.isnan(value), quantiles=(0.25, 0.5, 0.75)).where("n_obs > 0")
    n, middle = F.col("n_obs"), F.col("quantiles_v")
    return found.select(
        "train_date", "product_id.product_id", "product_id.variable", n.alias("count"), F.col("mean_v").alias("mean"),
        F.when(n > 1, F.sqrt(F.greatest(F.col("svv"), F.lit(0.0)) / (n - 1))).alias("std"), F.col("min_v").alias("min"),
        middle[0].alias("p25"), middle[1].alias("p50"), middle[2].alias("p75"), F.col("max_v").alias("max"))


def log_moments(parts: DataFrame, cutoffs: Sequence[DateLike]) -> DataFrame:
    """Moments of log price ``x`` and log demand ``y``: the input of ``regression.with_fit``."""
    points = log_features(points_between_cutoffs(parts, cutoffs))
    x, y = F.col("x"), F.col("y")
    return moments_at_cutoffs(points, cutoffs, {"x": x, "y": y}, finite(x) & finite(y))


def weekend_moments(parts: DataFrame, cutoffs: Sequence[DateLike]) -> DataFrame:
    """As ``log_moments``, with the weekend flag ``w``: also the input of the two-regressor fits."""
    points = log_features(points_between_cutoffs(parts, cutoffs)).withColumn("w", weekend("sale_date"))
    x, w, y = F.col("x"), F.col("w"), F.col("y")
    return moments_at_cutoffs(points, cutoffs, {"x": x, "w": w, "y": y}, finite(x) & finite(y),
                              {"x_we": F.when(w == 1.0, x), "x_wd": F.when(w == 0.0, x)})


def price_moments(parts: DataFrame, cutoffs: Sequence[DateLike]) -> DataFrame:
    """Moments of price ``p`` and demand ``q`` as they are, over days with a price."""
    p, q = F.col("price"), F.col("demand").cast("double")
    return moments_at_cutoffs(points_between_cutoffs(parts, cutoffs), cutoffs, {"p": p, "q": q},
                              p.isNotNull() & ~F.isnan(p))
