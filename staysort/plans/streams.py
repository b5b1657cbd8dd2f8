"""Streaming jobs, exposed as jobs of (spark, data_dir) that run to the end of the available input."""

from staysort.streaming.jobs import (
    merge_ranker_scores,
    stream_daily_metrics,
    stream_ingest_impressions,
    stream_propensity_refresh,
    stream_property_history,
)

__all__ = [
    "merge_ranker_scores",
    "stream_daily_metrics",
    "stream_ingest_impressions",
    "stream_propensity_refresh",
    "stream_property_history",
]
