-- Two models' AUCs over the stays that both scored, from each stay's share of beaten stays, with the error of their difference.
WITH latest AS (
  SELECT encounter_id, model_name, score, label FROM model_scores
  WHERE split = 'test' AND score IS NOT NULL AND NOT isnan(score) AND label IN (0, 1)
  QUALIFY row_number() OVER (PARTITION BY encounter_id, model_name ORDER BY scored_ts DESC, score_id DESC) = 1),
pairs AS (
  SELECT a.model_name AS model_a, b.model_name AS model_b, a.encounter_id, a.label, a.score AS score_a, b.score AS score_b
  FROM latest a JOIN latest b ON a.encounter_id = b.encounter_id AND a.model_name < b.model_name AND a.label = b.label),
ranked AS (
  SELECT *, count(*) FILTER (label = 0) OVER (PARTITION BY model_a, model_b) AS negatives,
         count(*) FILTER (label = 1) OVER (PARTITION BY model_a, model_b) AS positives,
         count(*) FILTER (label <> 0) OVER upto_a AS pos_upto_a, count(*) FILTER (label = 0) OVER upto_a AS neg_upto_a,
         count(*) FILTER (label <> 0) OVER upto_b AS pos_upto_b, count(*) FILTER (label = 0) OVER upto_b AS neg_upto_b,
         count(*) FILTER (label = 1) OVER (PARTITION BY model_a, model_b, score_a) AS pos_a,
         count(*) FILTER (label = 0) OVER (PARTITION BY model_a, model_b, score_a) AS neg_a,
         count(*) FILTER (label = 1) OVER (PARTITION BY model_a, model_b, score_b) AS pos_b,
         count(*) FILTER (label = 0) OVER (PARTITION BY model_a, model_b, score_b) AS neg_b
  FROM pairs
  WINDOW upto_a AS (PARTITION BY model_a, model_b ORDER BY score_a), upto_b AS (PARTITION BY model_a, model_b ORDER BY score_b)),
placed AS (
  SELECT *, CASE WHEN label = 1 THEN (neg_upto_a - neg_a / 2) / nullif(negatives, 0)
                 ELSE (positives - pos_upto_a + pos_a / 2) / nullif(positives, 0) END AS place_a,
         CASE WHEN label = 1 THEN (neg_upto_b - neg_b / 2) / nullif(negatives, 0)
              ELSE (positives - pos_upto_b + pos_b / 2) / nullif(positives, 0) END AS place_b
  FROM ranked),
summed AS (
  SELECT model_a, model_b, max(positives) AS positives, max(negatives) AS negatives,
         avg(place_a) FILTER (label = 1) AS auc_a, avg(place_b) FILTER (label = 1) AS auc_b,
         sqrt(var_samp(place_a - place_b) FILTER (label = 1) / max(positives)
              + var_samp(place_a - place_b) FILTER (label = 0) / max(negatives)) AS standard_error
  FROM placed GROUP BY model_a, model_b)
SELECT *, auc_a - auc_b - 1.96 * standard_error AS low, auc_a - auc_b + 1.96 * standard_error AS high FROM summed
