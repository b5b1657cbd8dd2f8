"""Column names, declared types and feature lists of the impression log."""

from __future__ import annotations

from pyspark.sql import types as T

SEARCH_KEY = "srch_id"
ITEM_KEY = "prop_id"
ROW_KEY = (SEARCH_KEY, ITEM_KEY)

N_COMPETITORS = 8
COMP_RATE = [f"comp{i}_rate" for i in range(1, N_COMPETITORS + 1)]
COMP_INV = [f"comp{i}_inv" for i in range(1, N_COMPETITORS + 1)]
COMP_DIFF = [f"comp{i}_rate_percent_diff" for i in range(1, N_COMPETITORS + 1)]
COMP_COLS = [c for i in range(N_COMPETITORS) for c in (COMP_RATE[i], COMP_INV[i], COMP_DIFF[i])]

# Declared types of the labelled log, in file order.
_BEFORE_COMP = [
    ("srch_id", T.LongType()),
    ("date_time", T.TimestampNTZType()),
    ("site_id", T.IntegerType()),
    ("visitor_location_country_id", T.IntegerType()),
    ("visitor_hist_starrating", T.DoubleType()),
    ("visitor_hist_adr_usd", T.DoubleType()),
    ("prop_country_id", T.IntegerType()),
    ("prop_id", T.LongType()),
    ("prop_starrating", T.IntegerType()),
    ("prop_review_score", T.DoubleType()),
    ("prop_brand_bool", T.IntegerType()),
    ("prop_location_score1", T.DoubleType()),
    ("prop_location_score2", T.DoubleType()),
    ("prop_log_historical_price", T.DoubleType()),
    ("position", T.IntegerType()),
    ("price_usd", T.DoubleType()),
    ("promotion_flag", T.IntegerType()),
    ("srch_destination_id", T.LongType()),
    ("srch_length_of_stay", T.IntegerType()),
    ("srch_booking_window", T.IntegerType()),
    ("srch_adults_count", T.IntegerType()),
    ("srch_children_count", T.IntegerType()),
    ("srch_room_count", T.IntegerType()),
    ("srch_saturday_night_bool", T.IntegerType()),
    ("srch_query_affinity_score", T.DoubleType()),
    ("orig_destination_distance", T.DoubleType()),
    ("random_bool", T.IntegerType()),
]
_AFTER_COMP = [
    ("click_bool", T.IntegerType()),
    ("gross_bookings_usd", T.DoubleType()),
    ("booking_bool", T.IntegerType()),
]

DECLARED_TYPES: dict[str, T.DataType] = dict(
    _BEFORE_COMP + [(c, T.DoubleType()) for c in COMP_COLS] + _AFTER_COMP
)
LABELLED_COLUMNS = list(DECLARED_TYPES)
# Columns that only the labelled log has.
OUTCOME_COLUMNS = ["position", "click_bool", "gross_bookings_usd", "booking_bool"]
UNLABELLED_COLUMNS = [c for c in LABELLED_COLUMNS if c not in OUTCOME_COLUMNS]

SCORE_TYPES: dict[str, T.DataType] = {
    "model_version": T.StringType(),
    "srch_id": T.LongType(),
    "prop_id": T.LongType(),
    "score": T.DoubleType(),
    "scored_at": T.TimestampNTZType(),
}


def struct_of(types: dict[str, T.DataType], columns: list[str] | None = None) -> T.StructType:
    cols = columns if columns is not None else list(types)
    return T.StructType([T.StructField(c, types[c], True) for c in cols])


IMPRESSION_SCHEMA = struct_of(DECLARED_TYPES)
UNLABELLED_SCHEMA = struct_of(DECLARED_TYPES, UNLABELLED_COLUMNS)
SCORE_SCHEMA = struct_of(SCORE_TYPES)

# Columns that are constant within one search.
SEARCH_CONTEXT = [
    "date_time",
    "site_id",
    "visitor_location_country_id",
    "visitor_hist_starrating",
    "visitor_hist_adr_usd",
    "srch_destination_id",
    "srch_length_of_stay",
    "srch_booking_window",
    "srch_adults_count",
    "srch_children_count",
    "srch_room_count",
    "srch_saturday_night_bool",
    "random_bool",
]

ID_COLUMNS = ["srch_id", "prop_id", "srch_destination_id"]

# Row-level features copied unchanged into the feature matrix.
PASSTHROUGH_FEATURES = [
    "prop_starrating",
    "prop_review_score",
    "prop_brand_bool",
    "prop_location_score1",
    "prop_location_score2",
    "prop_log_historical_price",
    "price_usd",
    "promotion_flag",
    "srch_length_of_stay",
    "srch_booking_window",
    "srch_adults_count",
    "srch_children_count",
    "srch_room_count",
    "srch_saturday_night_bool",
    "visitor_hist_starrating",
    "visitor_hist_adr_usd",
]
DERIVED_RAW_FEATURES = [
    "price_per_night",
    "total_guests",
    "star_review_ratio",
    "price_vs_visitor_hist",
    "price_log",
    "price_rank_in_query",
]
RAW_FEATURES = PASSTHROUGH_FEATURES + DERIVED_RAW_FEATURES
MATCH_FEATURES = [
    "price_diff_from_query_mean",
    "price_ratio_to_query_median",
    "price_zscore_in_query",
    "star_diff_from_query_mean",
    "star_match_visitor_pref",
    "location_score_composite",
    "competitor_rate_advantage",
    "competitor_rate_disadvantage",
    "competitor_rate_mean",
    "competitor_inv_advantage",
]
PROPERTY_HISTORY_FEATURES = [
    "prop_click_rate",
    "prop_booking_rate",
    "prop_avg_position",
    "prop_impression_count",
]
DESTINATION_HISTORY_FEATURES = ["dest_avg_price", "dest_avg_star", "dest_booking_rate"]
HISTORY_FEATURES = PROPERTY_HISTORY_FEATURES + DESTINATION_HISTORY_FEATURES + ["price_vs_dest_avg"]

# The 40 ranking features, in the sorted order the matrix uses.
FEATURES = sorted(RAW_FEATURES + MATCH_FEATURES + HISTORY_FEATURES)

# Features that count or rank; the other derived ones are doubles.
WHOLE_NUMBER_FEATURES = [
    "total_guests",
    "price_rank_in_query",
    "competitor_rate_advantage",
    "competitor_rate_disadvantage",
    "competitor_inv_advantage",
]


def feature_type(name: str) -> T.DataType:
    """Type of a feature: as in the log, where the log has it."""
    return T.IntegerType() if name in WHOLE_NUMBER_FEATURES else DECLARED_TYPES.get(name, T.DoubleType())


def feature_category(name: str) -> str:
    """Family of a ranking feature: Raw, Match (within its search) or Historical (past traffic)."""
    if name in MATCH_FEATURES:
        return "Match"
    return "Historical" if name in HISTORY_FEATURES else "Raw"
