"""Fixed parameters of the ranking job.

These values define the results (split thresholds, label weights, smoothing
priors, ranker settings); change them only together with the expectations
that depend on them.
"""

from __future__ import annotations

# Seed of every deterministic choice (split salt, subsample salt).
SEED = 42

# Split shares: train, validation, test.
TRAIN_RATIO = 0.70
VAL_RATIO = 0.15
TEST_RATIO = 0.15

# Hash split: md5('42:' || srch_id), first 8 hex digits compared as text.
# 'b3333333' is 0.70 of 0x100000000 and 'd9999999' is 0.85 of it.
SPLIT_SALT = "42:"
TRAIN_BOUND = "b3333333"
VAL_BOUND = "d9999999"

# Composite relevance label: w_click*click + w_book*(0.5 + 0.5*pct)*booking.
W_CLICK = 3.0
W_BOOK = 5.0
MAX_GRADE = 4

# Bayesian smoothing of history rates: (n*rate + C*p) / (n + C).
PRIOR_COUNT = 30
PRIOR_RATE = 0.05

# Inverse-propensity weights: cap at this percentile of clicked rows' weights.
IPS_CLIP_PERCENTILE = 75
MIN_PROPENSITY = 1e-6

# Ranking metrics.
NDCG_CUTOFFS = (5, 10)
MRR_THRESHOLD = 1

# Lambda-gradient boosted ranker.
RANKER_PARAMS = {
    "n_estimators": 1000,
    "num_leaves": 127,
    "learning_rate": 0.02,
    "min_child_samples": 20,
    "colsample_bytree": 0.8,
    "reg_alpha": 0.1,
    "reg_lambda": 1.0,
    "max_bin": 255,
    "early_stopping_rounds": 150,
    "sigma": 1.0,
}

# Minimum impressions of a hotel in the debiased click-rate comparison.
MIN_PROPERTY_SUPPORT = 50
