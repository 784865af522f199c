-- Scored rows that can be evaluated: a score in [0, 1] that is not NULL or NaN, and a 0/1 label.
SELECT * FROM model_scores
WHERE score IS NOT NULL AND NOT isnan(score) AND score BETWEEN 0 AND 1 AND label IN (0, 1)
