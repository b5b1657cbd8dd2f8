"""Search-level splitting and sampling.  A search always moves with all its rows.

Two splitters:

* ``hash_split`` (the default) gives each search a split from the first 8 hex
  digits of ``md5('42:' || srch_id)``: below 'b3333333' train, below
  'd9999999' validation, else test.  It depends on the id alone, so growing the
  log never moves an existing search.
* ``exact_split`` gives exactly floor(n*train) and floor(n*val) searches.  Its
  order is a deterministic hash order; the cut points are found by counting
  searches per hash bucket (a small table) and ordering only the bucket that
  holds a cut.  Rows are then labelled by comparing their order key with the
  cut keys, a plain projection with no join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from staysort.functions import groups as G
from staysort.functions.quantiles import values_at_ranks
from staysort import config
from staysort import schema as S

N_BUCKETS = 1024


def hash_split_column(search: str = S.SEARCH_KEY) -> Column:
    digest = F.substring(F.md5(F.concat(F.lit(config.SPLIT_SALT), F.col(search).cast("string"))), 1, 8)
    return (
        F.when(digest < F.lit(config.TRAIN_BOUND), F.lit("train"))
        .when(digest < F.lit(config.VAL_BOUND), F.lit("val"))
        .otherwise(F.lit("test"))
    )


def with_hash_split(df: DataFrame) -> DataFrame:
    return df.withColumn("split", hash_split_column())


def hash_split(df: DataFrame) -> DataFrame:
    """One row per distinct search: (srch_id, split)."""
    return df.select(S.SEARCH_KEY).distinct().withColumn("split", hash_split_column())


def check_ratios(train: float, val: float, test: float) -> None:
    if min(train, val, test) < 0 or abs(train + val + test - 1.0) > 1e-6:
        raise ValueError(f"split ratios must be non-negative and sum to 1, got {train}, {val}, {test}")


def _order_columns(salt: str, search: str = S.SEARCH_KEY) -> tuple[Column, Column]:
    h = F.xxhash64(F.lit(salt), F.col(search))
    return F.pmod(h, F.lit(N_BUCKETS)).cast("int"), h


def _key_at_most(cut: tuple[int, int, int] | None, bucket: Column, h: Column, search: Column) -> Column:
    """Row's order key (bucket, h, srch_id) <= cut; False when there is no cut."""
    if cut is None:
        return F.lit(False)
    b, hv, sid = cut
    return (bucket < b) | ((bucket == b) & ((h < F.lit(hv)) | ((h == F.lit(hv)) & (search <= F.lit(sid)))))


def kth_search_keys(ids: DataFrame, ranks: list[int], salt: str) -> dict[int, tuple[int, int, int]]:
    """Order keys of the searches at 0-based ``ranks`` in the hash order of ``ids`` (distinct srch_id)."""
    bucket, h = _order_columns(salt)
    if not ranks:
        return {}
    keyed = ids.select(F.struct(bucket.alias("b"), h.alias("h"), F.col(S.SEARCH_KEY).alias("id")).alias("_v"), F.lit(1).alias("_n"))
    wanted = F.array(*[F.lit(k).cast("long") for k in ranks])
    return {r["_from"]: (r["_v"]["b"], int(r["_v"]["h"]), int(r["_v"]["id"])) for r in values_at_ranks(keyed, [], lambda total: wanted)}


def exact_split_cuts(ids: DataFrame, train: float, val: float, test: float, salt: str = config.SPLIT_SALT):
    check_ratios(train, val, test)
    n = ids.count()
    n_train = int(n * train)
    n_val = int(n * val)
    wanted = [r for r in (n_train - 1, n_train + n_val - 1) if r >= 0]
    keys = kth_search_keys(ids, wanted, salt) if n else {}
    return keys.get(n_train - 1), keys.get(n_train + n_val - 1) if n_val else None, n_train, n_val


def exact_split_column(cut_train, cut_val, salt: str = config.SPLIT_SALT) -> Column:
    bucket, h = _order_columns(salt)
    sid = F.col(S.SEARCH_KEY)
    in_train = _key_at_most(cut_train, bucket, h, sid)
    in_val = _key_at_most(cut_val, bucket, h, sid)
    return F.when(in_train, F.lit("train")).when(in_val, F.lit("val")).otherwise(F.lit("test"))


def exact_split(
    df: DataFrame,
    train: float = config.TRAIN_RATIO,
    val: float = config.VAL_RATIO,
    test: float = config.TEST_RATIO,
) -> DataFrame:
    """One row per distinct search with exactly floor(n*train) train and floor(n*val) val searches."""
    ids = df.select(S.SEARCH_KEY).distinct()
    cut_train, cut_val, n_train, n_val = exact_split_cuts(ids, train, val, test)
    if n_val == 0:
        cut_val = cut_train
    return ids.withColumn("split", exact_split_column(cut_train, cut_val))


def subsample_filter(df: DataFrame, fraction: float, salt: str = "sample:42") -> Column:
    """Condition keeping max(1, floor(n*fraction)) whole searches of ``df``, the same on every run."""
    if not 0 < fraction <= 1:
        raise ValueError("fraction must lie in (0, 1]")
    ids = df.select(S.SEARCH_KEY).distinct()
    n = ids.count()
    if n == 0:
        return F.lit(False)
    m = max(1, int(n * fraction))
    if m >= n:
        return F.lit(True)
    cut = kth_search_keys(ids, [m - 1], salt)[m - 1]
    bucket, h = _order_columns(salt)
    return _key_at_most(cut, bucket, h, F.col(S.SEARCH_KEY))


def subsample(df: DataFrame, fraction: float, salt: str = "sample:42") -> DataFrame:
    """Every row (copies included) of a fixed share of whole searches."""
    return df.where(subsample_filter(df, fraction, salt))


def with_time_split(rows: DataFrame, train: float = config.TRAIN_RATIO, val: float = config.VAL_RATIO) -> DataFrame:
    """Adds ``split`` by time: the earliest searches are ``train``, those after them ``val``, the latest ``test``.

    A search counts by its earliest row, ties by its id.  Shares are exact to whole percents, rounded down.
    """
    searches = rows.groupBy(S.SEARCH_KEY).agg(F.min("date_time").alias("at"))
    placed = G.with_row_number(searches, [], [F.col("at").asc(), F.col(S.SEARCH_KEY).asc()], "place")
    ends = placed.agg(*[F.floor(F.count(F.lit(1)) * F.lit(round(100 * share)) / 100).alias(name) for name, share in (("train_end", train), ("val_size", val))])
    split = F.when(F.col("place") <= F.col("train_end"), "train").when(F.col("place") <= F.col("train_end") + F.col("val_size"), "val").otherwise("test")
    return rows.join(placed.crossJoin(F.broadcast(ends)).select(S.SEARCH_KEY, split.alias("split")), S.SEARCH_KEY)
