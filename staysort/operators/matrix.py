"""The 40-column ranking feature matrix: raw, within-search and historical features.

History comes from the train split only and is computed once for all splits.
The matrix keeps the key, split, label inputs and position beside the
features; it is one frame, never a positional bind of separate frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from staysort import schema as S
from staysort.operators import features as FE
from staysort.operators import history as HI
from staysort.operators.prepare import add_price_columns, prepare
from staysort.sources import tables as TB

KEEP = ["srch_id", "prop_id", "split", "position", "click_bool", "booking_bool", "random_bool", "label_score", "grade"]

#: What the history of hotels and destinations is made of.
HISTORY_INPUTS = ["split", S.ITEM_KEY, "srch_destination_id", "price_usd", "prop_starrating", "position", "click_bool", "booking_bool"]
#: What the matrix needs of the log.
INPUTS = {S.SEARCH_KEY, *HISTORY_INPUTS, "random_bool", *S.PASSTHROUGH_FEATURES, *S.COMP_RATE, *S.COMP_INV}


def matrix_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The prepared log with only what the matrix needs, each search in one task."""
    log = TB.read_impressions(spark, data_dir)
    narrow = FE.with_competitor_features(log.select(*[c for c in log.columns if c in INPUTS]))
    return prepare(TB.distinct_by(narrow, [S.SEARCH_KEY]))


def feature_frame(prepared: DataFrame, prop_hist: DataFrame, dest_hist: DataFrame, split_col: str | None = "split", places: DataFrame | None = None) -> DataFrame:
    """Prepared rows (with a split column) -> key columns plus the 40 features, no NULL.

    A large hotel history moves every row to its hotel, so the features that can be told from
    the row's other columns are derived only after that.
    """
    priced = prepared if {"price_log", "price_rank_in_query"} <= {*prepared.columns} else add_price_columns(prepared)
    compared = FE.with_search_stats(FE.with_competitor_features(priced))
    full = HI.merge_history(compared, prop_hist, dest_hist, split_col=split_col, places=places)
    full = FE.add_match_features(FE.add_raw_features(full), None)
    keep = [c for c in KEEP if c in full.columns]
    feats = []
    for c in S.FEATURES:
        if c in full.columns:
            feats.append(F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c))
        else:
            feats.append(F.lit(0.0).alias(c))
    return full.select(*keep, *feats)


def build_feature_matrix(prepared_with_split: DataFrame, histories: tuple[DataFrame, DataFrame] | None = None) -> DataFrame:
    """The matrix of all splits.  ``histories`` are the hotel and destination history if they are stored already."""
    places = None
    if histories is None:
        places = TB.staged(prepared_with_split.select(*HISTORY_INPUTS))
        train = places.where(F.col("split") == "train")
        histories = HI.property_history(train), HI.destination_history(train)
    return feature_frame(prepared_with_split, *histories, places=places)
