-- Scored rows without any row of a patient who withdrew consent.
SELECT * FROM model_scores s
WHERE NOT EXISTS (SELECT 1 FROM withdrawals w WHERE w.patient_id = s.patient_id)
