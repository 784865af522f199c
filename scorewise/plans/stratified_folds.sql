-- Four unshuffled stratified folds of the labelled stays: the class-sorted list (classes in order of first
-- appearance by encounter_id) is dealt round-robin to fix each fold's quota per class, then each class fills
-- folds 0..3 with contiguous blocks of its stays in encounter_id order.
WITH stays AS (
  SELECT DISTINCT encounter_id, readmitted_30d AS label FROM encounters WHERE readmitted_30d IN (0, 1)),
classes AS (SELECT label, count(*) AS n, min(encounter_id) AS first_id FROM stays GROUP BY label),
offsets AS (
  SELECT label, n,
         coalesce(sum(n) OVER (ORDER BY first_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS start
  FROM classes),
quota AS (
  SELECT o.label, f.fold,
         greatest(0, (o.start + o.n - f.fold + 3) // 4) - greatest(0, (o.start - f.fold + 3) // 4) AS q
  FROM offsets o CROSS JOIN range(0, 4) f(fold)),
upto AS (
  SELECT label, fold, sum(q) OVER (PARTITION BY label ORDER BY fold ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS filled
  FROM quota),
positions AS (
  SELECT encounter_id, label, row_number() OVER (PARTITION BY label ORDER BY encounter_id) - 1 AS p FROM stays)
SELECT p.encounter_id, CAST(p.label AS INTEGER) AS label,
       CAST((SELECT count(*) FROM upto u WHERE u.label = p.label AND u.filled <= p.p) AS INTEGER) AS fold
FROM positions p
