-- Decile table of held-out orders scored by the training return rate of their line-count leaf.
WITH orders AS (
  SELECT l_orderkey AS id, least(count(*), 8) AS leaf, max(CASE WHEN l_returnflag = 'R' THEN 1 ELSE 0 END) AS label
  FROM lineitem GROUP BY l_orderkey),
rates AS (SELECT leaf, avg(label) AS score FROM orders WHERE id % 5 <> 0 GROUP BY leaf),
scored AS (SELECT o.id, o.label, r.score FROM orders o JOIN rates r ON r.leaf = o.leaf WHERE o.id % 5 = 0),
ranked AS (
  SELECT *, row_number() OVER (ORDER BY score DESC, id) AS rk, count(*) OVER () AS n FROM scored),
per_bin AS (
  SELECT (rk * 10 + n - 1) // n AS bin, count(*) AS counts, sum(label) AS observed_count, avg(score) AS mean_score
  FROM ranked GROUP BY ALL),
spine AS (SELECT b.bin, (SELECT max(n) FROM ranked) AS n FROM range(1, 11) b(bin))
SELECT CAST(s.bin AS INTEGER) AS bin, CAST(coalesce(p.counts, 0) AS BIGINT) AS counts,
       CAST(coalesce(p.observed_count, 0) AS BIGINT) AS observed_count, round(p.mean_score, 12) AS mean_score,
       round(coalesce(p.mean_score * p.counts, 0.0), 12) AS predicted_count,
       round(coalesce(p.mean_score * p.counts, 0.0) / (s.n / 10.0) * 100, 12) AS predicted_pct,
       coalesce(p.observed_count, 0) / (s.n / 10.0) * 100 AS observed_pct
FROM spine s LEFT JOIN per_bin p ON p.bin = s.bin
