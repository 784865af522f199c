-- Predicted against observed events per score decile for each (model_name, split), empty bins kept.
WITH ranked AS (
  SELECT model_name, split, score, label,
         row_number() OVER (PARTITION BY model_name, split ORDER BY score DESC, score_id) AS rk,
         count(*) OVER (PARTITION BY model_name, split) AS n
  FROM model_scores
  WHERE score IS NOT NULL AND NOT isnan(score) AND label IN (0, 1)),
binned AS (SELECT model_name, split, score, label, (rk * 10 + n - 1) // n AS bin FROM ranked),
groups AS (SELECT DISTINCT model_name, split, n FROM ranked),
spine AS (SELECT g.model_name, g.split, g.n, b.bin FROM groups g CROSS JOIN range(1, 11) b(bin)),
per_bin AS (
  SELECT model_name, split, bin, count(*) AS counts, sum(label) AS observed_count, avg(score) AS mean_score
  FROM binned WHERE bin IS NOT NULL GROUP BY model_name, split, bin)
SELECT s.model_name, s.split, CAST(s.bin AS INTEGER) AS bin,
       CAST(coalesce(p.counts, 0) AS BIGINT) AS counts,
       CAST(coalesce(p.observed_count, 0) AS BIGINT) AS observed_count,
       round(p.mean_score, 12) AS mean_score,
       round(coalesce(p.mean_score * p.counts, 0.0), 12) AS predicted_count,
       round(coalesce(p.mean_score * p.counts, 0.0) / (s.n / 10.0) * 100, 12) AS predicted_pct,
       coalesce(p.observed_count, 0) / (s.n / 10.0) * 100 AS observed_pct
FROM spine s LEFT JOIN per_bin p ON p.model_name = s.model_name AND p.split = s.split AND p.bin = s.bin
