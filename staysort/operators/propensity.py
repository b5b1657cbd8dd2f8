"""Position bias: click-rate curve, power-law propensity fit and capped IPS weights.

The examination propensity is modelled as alpha * position^-beta and fitted to
the click rate per position of randomly ordered searches by unweighted least
squares in linear space.  For a fixed beta the best alpha has a closed form,
alpha = sum(c*z) / sum(z*z) with z = p^-beta, and the residual is
sum(c*c) - sum(c*z)^2 / sum(z*z).  So the fit is a search over beta alone: the
curve (one row per position) is crossed with a grid of betas and each grid
point is one group of a Spark aggregation; two finer grids around the winner
follow.  The result stays a one-row DataFrame, so weights are computed
without a round trip to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staysort import config
from staysort.functions import expr as E

# Beta grids: (points, step).  The first covers [-2, 5]; the others refine around the winner.
GRIDS = ((701, 0.01), (401, 1e-4), (401, 1e-6))
BETA_START = -2.0


def click_curve(rows: DataFrame, outcome: str = "click_bool") -> DataFrame:
    """Per position: impressions and click rate (``ctr``)."""
    return rows.groupBy("position").agg(
        F.count(F.lit(1)).alias("impressions"),
        F.avg(F.col(outcome).cast("double")).alias("ctr"),
    )


def _best_on_grid(curve: DataFrame, betas: DataFrame) -> DataFrame:
    z = F.pow(F.col("position").cast("double"), -F.col("beta"))
    per_beta = (
        curve.crossJoin(F.broadcast(betas))
        .withColumn("_z", z)
        .groupBy("beta")
        .agg(
            F.sum(F.col("ctr") * F.col("_z")).alias("scz"),
            F.sum(F.col("_z") * F.col("_z")).alias("szz"),
            F.sum(F.col("ctr") * F.col("ctr")).alias("scc"),
        )
        .withColumns(
            {
                "alpha": F.col("scz") / F.col("szz"),
                "sse": F.greatest(F.col("scc") - F.col("scz") * F.col("scz") / F.col("szz"), F.lit(0.0)),
            }
        )
    )
    return per_beta.agg(F.min_by(F.struct("alpha", "beta", "sse"), F.struct("sse", "beta")).alias("b")).select(
        "b.alpha", "b.beta", "b.sse"
    )


def fit_power_law(curve: DataFrame) -> DataFrame:
    """One row: alpha, beta, sse, positions.  No positions: alpha 1, beta 0, sse 0."""
    spark = curve.sparkSession
    curve = curve.select("position", "ctr").where(F.col("position").isNotNull())
    n, step = GRIDS[0]
    grid = spark.range(n).select((F.lit(BETA_START) + F.col("id") * F.lit(step)).alias("beta"))
    best = _best_on_grid(curve, grid)
    for n, step in GRIDS[1:]:
        half = n // 2
        grid = spark.range(n).crossJoin(F.broadcast(best.select(F.col("beta").alias("_b")))).select(
            (F.col("_b") + (F.col("id") - F.lit(half)) * F.lit(step)).alias("beta")
        )
        best = _best_on_grid(curve, grid)
    positions = curve.agg(F.count(F.lit(1)).cast("int").alias("positions"))
    one = spark.range(1).select(F.lit(1).alias("_one"))
    return (
        one.crossJoin(positions)
        .join(best.withColumn("_one", F.lit(1)), "_one", "left")
        .select(
            F.when(F.col("positions") > 0, F.col("alpha")).otherwise(F.lit(1.0)).alias("alpha"),
            F.when(F.col("positions") > 0, F.col("beta")).otherwise(F.lit(0.0)).alias("beta"),
            F.when(F.col("positions") > 0, F.col("sse")).otherwise(F.lit(0.0)).alias("sse"),
            "positions",
        )
    )


def fit_propensity(rows: DataFrame) -> DataFrame:
    """Fit on the random rows of ``rows`` (distinct rows): alpha, beta, sse, positions, random_rows.

    The click curve has one row per position (a result page long), so it is
    computed by one distributed aggregation and staged; the grid fit and the row
    count are derived from it without touching the rows again.
    """
    from staysort.sources.tables import staged

    curve = staged(click_curve(rows.where(F.col("random_bool") == 1)))
    fit = fit_power_law(curve)
    n = curve.agg(F.coalesce(F.sum("impressions"), F.lit(0)).cast("long").alias("random_rows"))
    return fit.crossJoin(n)


def add_ips_weights(rows: DataFrame, fit: DataFrame, clip_percentile: float = config.IPS_CLIP_PERCENTILE) -> DataFrame:
    """Adds propensity, raw_weight, cap and ips_weight = min(raw_weight, cap).

    The cap is the linear ``clip_percentile`` of the clicked rows' raw weights
    (the largest raw weight when nothing is clicked).  Raw weights of clicked
    rows depend on the position only, so the percentile runs over at most one
    row per position, weighted by its clicks.
    """
    params = F.broadcast(fit.select("alpha", "beta"))
    with_p = rows.crossJoin(params).withColumn("propensity", E.power_law(F.col("position"), F.col("alpha"), F.col("beta")))
    with_w = with_p.withColumn("raw_weight", E.ips_raw_weight(F.col("click_bool"), F.col("propensity"))).drop("alpha", "beta")
    per_pos = with_w.groupBy("position").agg(
        F.count_if(F.col("click_bool") == 1).alias("_clicked"),
        F.max(F.when(F.col("click_bool") == 1, F.col("raw_weight"))).alias("_w"),
        F.max("raw_weight").alias("_wmax"),
    )
    cap = per_pos.agg(
        F.percentile(F.col("_w"), F.lit(clip_percentile / 100.0), F.col("_clicked")).alias("_pct"),
        F.sum("_clicked").alias("_nclicked"),
        F.max("_wmax").alias("_wmax"),
    ).select(F.when(F.col("_nclicked") > 0, F.col("_pct")).otherwise(F.col("_wmax")).alias("cap"))
    return with_w.crossJoin(F.broadcast(cap)).withColumn("ips_weight", F.least(F.col("raw_weight"), F.col("cap")))


def fit_by_segment(rows: DataFrame, segment: str, low: float = -1.0, high: float = 3.0) -> DataFrame:
    """One power-law fit per value of ``segment``, with ``beta`` between ``low`` and ``high``.

    Returns the segment, ``alpha``, ``beta``, ``sse``, ``positions`` and ``random_rows``.  A segment with
    one position or without clicks has no slope to fit: it gets beta 1 and the click
    rate of its lowest position.
    """
    from staysort.sources.tables import staged

    curve = rows.groupBy(segment, "position").agg(F.count(F.lit(1)).alias("impressions"), F.avg(F.col("click_bool").cast("double")).alias("ctr"))
    curve = staged(curve)
    facts = curve.groupBy(segment).agg(
        F.count(F.lit(1)).cast("int").alias("positions"),
        F.sum("impressions").cast("long").alias("random_rows"),
        F.max("ctr").alias("_top"),
        F.min_by("ctr", "position").alias("_first"),
    )
    place = F.col("position").cast("double")
    best = facts.select(segment, F.lit((low + high) / 2).alias("beta"))
    for reach, step in (((high - low) / 2, 0.01), (0.02, 1e-4), (2e-4, 1e-6)):
        half = round(reach / step)
        tried = F.transform(F.sequence(F.lit(-half), F.lit(half)), lambda i: F.col("beta") + i * F.lit(step))
        tried = best.select(segment, F.explode(F.array_distinct(F.transform(tried, lambda b: F.greatest(F.least(b, F.lit(high)), F.lit(low))))).alias("beta"))
        z = F.pow(place, -F.col("beta"))
        sums = curve.join(tried, segment).groupBy(segment, "beta").agg(F.sum(F.col("ctr") * z).alias("cz"), F.sum(z * z).alias("zz"))
        # sum(c*c) is the same for every beta, so the best fit explains most: (sum cz)^2 / sum zz.
        best = sums.groupBy(segment).agg(F.max_by(F.struct("beta", (F.col("cz") / F.col("zz")).alias("alpha")), F.struct(F.col("cz") * F.col("cz") / F.col("zz"), -F.col("beta"))).alias("fit"))
        best = best.select(segment, "fit.beta", "fit.alpha")
    flat = (F.col("positions") == 1) | (F.col("_top") == 0)
    fits = facts.join(best, segment).select(
        segment,
        F.when(flat, F.col("_first")).otherwise(F.col("alpha")).alias("alpha"),
        F.when(flat, F.lit(1.0)).otherwise(F.col("beta")).alias("beta"),
        "positions",
        "random_rows",
    )
    left = F.col("ctr") - F.col("alpha") * F.pow(place, -F.col("beta"))
    return curve.join(fits, segment).groupBy(segment, "alpha", "beta", "positions", "random_rows").agg(F.sum(left * left).alias("sse")).select(
        segment, "alpha", "beta", "sse", "positions", "random_rows"
    )


def fit_from_repeated_hotels(rows: DataFrame, traffic: str = "random_bool", low: float = -1.0, high: float = 3.0) -> DataFrame:
    """Position bias without random searches: per value of ``traffic``, the ``beta`` that best explains where each hotel was clicked.

    A hotel's chance of a click at position p is its own constant times p^-beta, so the
    constant cancels when its clicked positions are compared with all it was shown at.  The
    likelihood has a single peak.  Each pass evaluates its slope at 33 points between
    the bounds and goes on between the two where it turns.  Hotels without clicks or
    with one position say nothing; without others ``beta`` is null.
    """
    from staysort.sources.tables import staged

    place = F.greatest("position", F.lit(1)).cast("double")
    shown = staged(rows.groupBy(traffic, "prop_id", place.alias("place")).agg(F.count(F.lit(1)).alias("shown"), F.sum("click_bool").alias("clicked")))
    hotels = shown.groupBy(traffic, "prop_id").agg(F.sum("clicked").alias("clicks"), F.count(F.lit(1)).alias("places")).where("clicks > 0 and places > 1")
    compared = staged(shown.join(hotels, [traffic, "prop_id"]))
    facts = shown.groupBy(traffic).agg(F.sum("shown").alias("impressions"), F.sum("clicked").cast("long").alias("clicks"))
    facts = facts.join(hotels.groupBy(traffic).agg(F.count(F.lit(1)).alias("compared_hotels")), traffic, "left")
    bounds = staged(facts.select(traffic, F.lit(low).alias("low"), F.lit(high).alias("high")))
    points = range(33)
    at = lambda i: F.col("low") + (F.col("high") - F.col("low")) * (i / points[-1])
    for _ in range(4):
        seen = lambda i: F.col("shown") * F.pow("place", -at(i))
        per_hotel = compared.join(bounds, traffic).groupBy(traffic, "low", "high", "prop_id", "clicks").agg(
            F.sum(F.col("clicked") * F.ln("place")).alias("logged"),
            *[(F.sum(seen(i) * F.ln("place")) / F.sum(seen(i))).alias(f"mean_{i}") for i in points],
        )
        slopes = per_hotel.groupBy(traffic, "low", "high").agg(*[F.sum(F.col("clicks") * F.col(f"mean_{i}") - F.col("logged")).alias(f"slope_{i}") for i in points])
        rising = sum((F.when(F.col(f"slope_{i}") > 0, 1).otherwise(0) for i in points), F.lit(0))
        step = (F.col("high") - F.col("low")) / points[-1]
        ends = [F.col("low") + step * F.greatest(F.least(rising + by, F.lit(points[-1])), F.lit(0)) for by in (-1, 0)]
        bounds = staged(slopes.select(traffic, ends[0].alias("low"), ends[1].alias("high")))
    fitted = bounds.select(traffic, ((F.col("low") + F.col("high")) / 2).alias("beta"))
    return facts.join(fitted, traffic, "left").select(traffic, "beta", "impressions", "clicks", F.coalesce("compared_hotels", F.lit(0)).alias("compared_hotels"))
