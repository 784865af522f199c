-- Running share of expected events over 100 rank bins, beside the random baseline bin / 100.
WITH ranked AS (
  SELECT model_name, split, score, label,
         row_number() OVER (PARTITION BY model_name, split ORDER BY score DESC, score_id) AS rk,
         count(*) OVER (PARTITION BY model_name, split) AS n
  FROM model_scores
  WHERE score IS NOT NULL AND NOT isnan(score) AND label IN (0, 1)),
groups AS (SELECT DISTINCT model_name, split FROM ranked),
spine AS (SELECT g.model_name, g.split, b.bin FROM groups g CROSS JOIN range(1, 101) b(bin)),
per_bin AS (
  SELECT model_name, split, (rk * 100 + n - 1) // n AS bin, sum(score) AS expected_count, sum(label) AS observed_count
  FROM ranked GROUP BY ALL),
filled AS (
  SELECT s.model_name, s.split, s.bin, coalesce(p.expected_count, 0) AS v
  FROM spine s LEFT JOIN per_bin p ON p.model_name = s.model_name AND p.split = s.split AND p.bin = s.bin),
running AS (
  SELECT model_name, split, bin,
         sum(v) OVER (PARTITION BY model_name, split ORDER BY bin ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
         sum(v) OVER (PARTITION BY model_name, split) AS total
  FROM filled)
SELECT model_name, split, CAST(bin AS INTEGER) AS bin, round(CAST(cum AS DOUBLE), 12) AS cumulative_expected,
       round(CASE WHEN total <> 0 THEN cum / total END, 12) AS gain, bin / 100.0 AS bins_percentage
FROM running
