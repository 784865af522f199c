-- Train and test AUC of one risk table per encounter feature, with its number of distinct training values.
WITH stays AS (
  SELECT DISTINCT encounter_id, readmitted_30d AS label, encounter_id % 5 = 0 AS held_out, age, length_of_stay, prior_visits,
         lab_glucose, lab_creatinine, is_emergency, facility_code
  FROM encounters WHERE readmitted_30d IN (0, 1)),
long AS (
  SELECT held_out, label, 'age' AS feature, CAST(floor(age) AS VARCHAR) AS value FROM stays
  UNION ALL SELECT held_out, label, 'length_of_stay', CAST(floor(length_of_stay) AS VARCHAR) FROM stays
  UNION ALL SELECT held_out, label, 'prior_visits', CAST(prior_visits AS VARCHAR) FROM stays
  UNION ALL SELECT held_out, label, 'lab_glucose', CAST(floor(lab_glucose) AS VARCHAR) FROM stays
  UNION ALL SELECT held_out, label, 'lab_creatinine', CAST(floor(lab_creatinine) AS VARCHAR) FROM stays
  UNION ALL SELECT held_out, label, 'is_emergency', CAST(is_emergency AS VARCHAR) FROM stays
  UNION ALL SELECT held_out, label, 'facility_code', facility_code FROM stays),
risks AS (SELECT feature, value, avg(label) AS risk FROM long WHERE NOT held_out GROUP BY ALL),
whole AS (SELECT avg(label) AS risk FROM stays WHERE NOT held_out),
hist AS (
  SELECT l.feature, l.held_out, coalesce(r.risk, (SELECT risk FROM whole)) AS score, sum(label) AS pos, count(*) - sum(label) AS neg
  FROM long l LEFT JOIN risks r ON r.feature = l.feature AND r.value IS NOT DISTINCT FROM l.value GROUP BY ALL),
cum AS (
  SELECT *, sum(pos) OVER (PARTITION BY feature, held_out ORDER BY score DESC) AS tp FROM hist),
auc AS (
  SELECT feature, held_out, CASE WHEN sum(pos) > 0 AND sum(neg) > 0
         THEN sum(CAST(neg AS DOUBLE) * (2.0 * tp - pos)) / (2.0 * sum(pos) * sum(neg)) END AS auc
  FROM cum GROUP BY ALL)
SELECT f.feature, (SELECT count(*) FROM risks r WHERE r.feature = f.feature) AS train_values,
       (SELECT auc FROM auc a WHERE a.feature = f.feature AND NOT held_out) AS auc_train,
       (SELECT auc FROM auc a WHERE a.feature = f.feature AND held_out) AS auc_test
FROM (SELECT DISTINCT feature FROM long) f
