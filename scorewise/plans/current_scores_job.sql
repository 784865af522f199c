WITH kept AS (
    SELECT * FROM model_scores WHERE patient_id NOT IN (SELECT patient_id FROM withdrawals WHERE patient_id IS NOT NULL)
), placed AS (
    SELECT *, count(*) OVER (PARTITION BY encounter_id, model_name) AS scorings,
           row_number() OVER (PARTITION BY encounter_id, model_name
                              ORDER BY score IS NULL OR isnan(score), scored_ts DESC, score_id DESC) AS place
    FROM kept
)
SELECT encounter_id, model_name, score_id, patient_id, score, scored_ts, scorings
FROM placed WHERE place = 1 AND score IS NOT NULL AND NOT isnan(score)
