WITH usable AS (
    SELECT * FROM model_scores WHERE score IS NOT NULL AND NOT isnan(score)
), stays AS (
    SELECT encounter_id, last_day(min(admit_ts)) AS month_end FROM encounters GROUP BY encounter_id
), fresh AS (
    SELECT model_name, month_end, score, label FROM usable JOIN stays USING (encounter_id) WHERE split = 'validation'
), months AS (
    SELECT model_name, month_end, count(*) AS scored, count(*) FILTER (label IN (0, 1)) AS labelled, avg(score) AS mean_score,
           avg(label) FILTER (label IN (0, 1)) AS observed_rate
    FROM fresh GROUP BY ALL
), points AS (
    SELECT model_name, month_end, score, 1 AS fresh, 0 AS base FROM fresh
    UNION ALL
    SELECT m.model_name, m.month_end, u.score, 0, 1 FROM months m JOIN usable u ON u.model_name = m.model_name AND u.split = 'train'
), shares AS (
    SELECT model_name, month_end,
           sum(fresh) OVER upto / sum(fresh) OVER whole AS fresh_share, sum(base) OVER upto / nullif(sum(base) OVER whole, 0) AS base_share
    FROM points
    WINDOW upto AS (PARTITION BY model_name, month_end ORDER BY score RANGE UNBOUNDED PRECEDING), whole AS (PARTITION BY model_name, month_end)
)
SELECT model_name, month_end, scored, labelled, mean_score, observed_rate, max(abs(fresh_share - base_share)) AS drift
FROM months JOIN shares USING (model_name, month_end) GROUP BY ALL
