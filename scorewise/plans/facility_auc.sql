-- Held-out AUC of each model per facility, with every white-space character removed from the code.
WITH stays AS (SELECT DISTINCT encounter_id, regexp_replace(facility_code, '[\t-\r\x{1C}-\x{1F} \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '', 'g') AS facility FROM encounters),
usable AS (
  SELECT s.model_name, st.facility, s.score, s.label
  FROM model_scores s JOIN stays st ON st.encounter_id = s.encounter_id
  WHERE s.score IS NOT NULL AND NOT isnan(s.score) AND s.label IN (0, 1) AND s.split = 'test'),
hist AS (
  SELECT model_name, facility, score, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
  FROM usable GROUP BY ALL),
cum AS (
  SELECT *,
         sum(pos) OVER (PARTITION BY model_name, facility ORDER BY score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
         sum(pos) OVER (PARTITION BY model_name, facility) AS p_total,
         sum(neg) OVER (PARTITION BY model_name, facility) AS q_total
  FROM hist)
SELECT model_name, facility, CAST(max(p_total) AS BIGINT) AS positives, CAST(max(q_total) AS BIGINT) AS negatives,
       CASE WHEN max(p_total) > 0 AND max(q_total) > 0
            THEN sum(CAST(neg AS DOUBLE) * (2.0 * tp - pos)) / (2.0 * max(p_total) * max(q_total)) END AS auc
FROM cum GROUP BY model_name, facility
