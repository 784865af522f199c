-- Encounters without any stay of a patient who withdrew consent.
SELECT * FROM encounters e
WHERE NOT EXISTS (SELECT 1 FROM withdrawals w WHERE w.patient_id = e.patient_id)
