"""Historical features from training searches: per hotel and per destination.

Both tables are algebraic aggregates (counts, sums, means), so Spark combines
them map-side before the exchange and a hot key (one destination holds about a
tenth of the rows) costs no more than any other.  They are joined back to the
rows of every split with cold-start fallbacks for unseen keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staysort import config
from staysort import schema as S
from staysort.functions import expr as E
from staysort.functions import groups as G
from staysort.functions.quantiles import percentiles_of_counts


def property_history(train: DataFrame, with_counts: bool = False) -> DataFrame:
    """Per prop_id: smoothed click and booking rates, mean position, ln(1 + impressions)."""
    agg = train.groupBy(S.ITEM_KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("click_bool").alias("clicks"),
        F.sum("booking_bool").alias("bookings"),
        F.avg("position").alias("prop_avg_position"),
    )
    cols = [
        S.ITEM_KEY,
        E.smoothed_rate(F.col("clicks"), F.col("n")).alias("prop_click_rate"),
        E.smoothed_rate(F.col("bookings"), F.col("n")).alias("prop_booking_rate"),
        "prop_avg_position",
        F.log1p(F.col("n").cast("double")).alias("prop_impression_count"),
    ]
    if with_counts:
        cols[1:1] = [F.col("n").cast("long"), F.col("clicks").cast("long"), F.col("bookings").cast("long")]
    return agg.select(*cols)


def destination_history(train: DataFrame) -> DataFrame:
    """Per srch_destination_id: mean price, mean star rating, smoothed booking rate."""
    return train.groupBy("srch_destination_id").agg(
        F.avg("price_usd").alias("dest_avg_price"),
        F.avg(F.col("prop_starrating").cast("double")).alias("dest_avg_star"),
        E.smoothed_rate(F.sum("booking_bool"), F.count(F.lit(1))).alias("dest_booking_rate"),
    )


def merge_history(rows: DataFrame, prop_hist: DataFrame, dest_hist: DataFrame, split_col: str | None = "split", places: DataFrame | None = None) -> DataFrame:
    """Attach history to rows; unseen hotels get prior rates and 0, unseen destinations a median.

    The median fallback of each destination column is the exact median of
    that column over the rows of the same split that found their destination
    (0 when there are none).  ``price_vs_dest_avg`` = price / max(dest_avg_price, 1).
    ``places`` is any table with the split and destination of every row, if ``rows`` is costly to read twice.
    """
    groups = [split_col] if split_col else []
    dest_cols = S.DESTINATION_HISTORY_FEATURES
    # Rows per destination are all that the medians need to know of the rows.
    counts = (rows if places is None else places).groupBy(*groups, "srch_destination_id").agg(F.count("*").alias("_n")).join(dest_hist, "srch_destination_id")
    values = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("_v")) for c in dest_cols])
    long = counts.select(*groups, "_n", F.explode(values).alias("kv")).where("kv._v is not null")
    long = long.groupBy(*groups, "kv.column_name", "kv._v").agg(F.sum("_n").alias("_n"))
    medians: dict[tuple, dict[str, float]] = {}
    for key, found in percentiles_of_counts(long, [0.5], [*groups, "column_name"]).items():
        medians.setdefault(key[:-1], {})[key[-1]] = found[0]

    def median(column: str):
        out = F.lit(0.0)
        for key, found in medians.items():
            value = F.lit(found.get(column, 0.0))
            out = F.when(F.col(split_col).eqNullSafe(F.lit(key[0])), value).otherwise(out) if groups else value
        return out

    joined = rows.join(prop_hist, S.ITEM_KEY, "left").join(dest_hist, "srch_destination_id", "left")
    joined = joined.withColumns(
        {
            "prop_click_rate": F.coalesce("prop_click_rate", F.lit(config.PRIOR_RATE)),
            "prop_booking_rate": F.coalesce("prop_booking_rate", F.lit(config.PRIOR_RATE)),
            "prop_avg_position": F.coalesce("prop_avg_position", F.lit(0.0)),
            "prop_impression_count": F.coalesce("prop_impression_count", F.lit(0.0)),
            **{c: F.coalesce(F.col(c), median(c)) for c in dest_cols},
        }
    )
    return joined.withColumn(
        "price_vs_dest_avg", F.col("price_usd") / F.greatest(F.col("dest_avg_price"), F.lit(1.0))
    )


def history_before(rows: DataFrame, key: str, sums: dict[str, str]) -> DataFrame:
    """Per ``key`` and ``date_time``: ``before_<name>`` sums over the key's rows of strictly earlier instants.

    ``sums`` maps names to columns; ``before_n`` counts the rows.
    """
    known = rows.where(F.col(key).isNotNull() & F.col("date_time").isNotNull())
    totals = known.groupBy(key, "date_time").agg(F.count(F.lit(1)).alias("n"), *[F.sum(c).alias(name) for name, c in sums.items()])
    return G.with_earlier_sums(totals, [key], "date_time", ["n", *sums]).drop("n", *sums)


def point_in_time_history(rows: DataFrame) -> DataFrame:
    """History of each row's hotel and destination as it stood when the search was made.

    Only rows with an earlier ``date_time`` count, so no row sees its own outcome, that of
    its search, or anything later.  A hotel without history gets the prior rates and 0, a
    destination without history NULL averages.
    """
    hotels = history_before(rows, S.ITEM_KEY, {"clicks": "click_bool", "bookings": "booking_bool", "positions": "position"})
    places = history_before(rows, "srch_destination_id", {"dest_bookings": "booking_bool", "prices": "price_usd", "stars": "prop_starrating"})
    places = places.withColumnRenamed("before_n", "dest_n")
    joined = rows.join(hotels, [S.ITEM_KEY, "date_time"], "left").join(places, ["srch_destination_id", "date_time"], "left")
    n, m = F.coalesce("before_n", F.lit(0)), F.coalesce("dest_n", F.lit(0))
    found = lambda c: F.coalesce(c, F.lit(0))
    out = joined.select(
        S.SEARCH_KEY,
        S.ITEM_KEY,
        "price_usd",
        E.smoothed_rate(found("before_clicks"), n).alias("prop_click_rate"),
        E.smoothed_rate(found("before_bookings"), n).alias("prop_booking_rate"),
        F.when(n > 0, F.col("before_positions") / n).otherwise(F.lit(0.0)).alias("prop_avg_position"),
        F.log1p(n.cast("double")).alias("prop_impression_count"),
        F.when(m > 0, F.col("before_prices") / m).alias("dest_avg_price"),
        F.when(m > 0, F.col("before_stars") / m).alias("dest_avg_star"),
        E.smoothed_rate(found("before_dest_bookings"), m).alias("dest_booking_rate"),
    )
    # greatest() skips NULLs, so a destination without history is left out by hand.
    return out.withColumn("price_vs_dest_avg", F.when(F.col("dest_avg_price").isNotNull(), F.col("price_usd") / F.greatest("dest_avg_price", F.lit(1.0)))).drop("price_usd")
