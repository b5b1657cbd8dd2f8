WITH d AS (SELECT DISTINCT ON (srch_id, prop_id) * FROM search_impressions), q AS (SELECT quantile_cont(price_usd, 0.99) AS hi FROM d),
k AS (SELECT price_usd FROM d, q WHERE price_usd <= q.hi),
r AS (SELECT min(price_usd) AS lo, (SELECT hi FROM q) AS hi FROM k),
b AS (SELECT CASE WHEN r.hi > r.lo THEN least(greatest(CAST(floor((price_usd - r.lo) / ((r.hi - r.lo) / 50.0)) AS INTEGER) + 1, 1), 50) ELSE 1 END AS bin
      FROM k, r),
c AS (SELECT bin, count(*) AS n FROM b GROUP BY 1)
SELECT CAST(g.range AS INTEGER) AS bin, r.lo + (g.range - 1) * (r.hi - r.lo) / 50.0 AS bin_lo, r.lo + g.range * (r.hi - r.lo) / 50.0 AS bin_hi,
  coalesce(c.n, 0) AS rows FROM range(1, 51) g CROSS JOIN r LEFT JOIN c ON c.bin = g.range
