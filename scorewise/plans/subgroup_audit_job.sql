-- Expected and observed readmissions of every group of test scorings that share one trait or two.
WITH stays AS (
  SELECT encounter_id, any_value(age) AS age, any_value(facility_code) AS facility_code,
         any_value(is_emergency) AS is_emergency, any_value(prior_visits) AS prior_visits
  FROM encounters GROUP BY encounter_id),
scored AS (
  SELECT model_name, score_id, score, label,
         [{'name': 'age_decade', 'value': CASE WHEN isfinite(age) THEN CAST(CAST(floor(age / 10) * 10 AS BIGINT) AS VARCHAR) END},
          {'name': 'facility', 'value': regexp_replace(facility_code, '[\x{0009}-\x{000D}\x{001C}-\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]', '', 'g')},
          {'name': 'is_emergency', 'value': CAST(is_emergency AS VARCHAR)},
          {'name': 'prior_visits', 'value': CAST(prior_visits AS VARCHAR)}] AS traits
  FROM model_scores JOIN stays USING (encounter_id)
  WHERE split = 'test' AND NOT isnan(score) AND score >= 0 AND score <= 1 AND label IN (0, 1)),
traits AS (SELECT model_name, score_id, score, label, unnest(traits) AS t FROM scored),
grouped AS (
  SELECT model_name, score, label, t.name AS trait_1, t.value AS value_1, NULL AS trait_2, NULL AS value_2 FROM traits
  UNION ALL
  SELECT a.model_name, a.score, a.label, a.t.name, a.t.value, b.t.name, b.t.value
  FROM traits a JOIN traits b ON a.score_id = b.score_id AND a.t.name < b.t.name)
SELECT model_name, trait_1, value_1, trait_2, value_2, count(*) AS scorings, sum(score) AS expected, sum(label) AS observed,
       CASE WHEN sum(score * (1 - score)) > 0 THEN (sum(label) - sum(score)) / sqrt(sum(score * (1 - score))) END AS excess
FROM grouped GROUP BY ALL
