-- Pearson correlation of every ordered pair of numeric and boolean encounter columns, pairwise complete.
WITH e AS (
  SELECT row_number() OVER () AS rid,
         CAST(age AS DOUBLE) AS age, CAST(length_of_stay AS DOUBLE) AS length_of_stay,
         CAST(prior_visits AS DOUBLE) AS prior_visits, CAST(lab_glucose AS DOUBLE) AS lab_glucose,
         CAST(lab_creatinine AS DOUBLE) AS lab_creatinine, CAST(is_emergency AS DOUBLE) AS is_emergency,
         CAST(charge_amount AS DOUBLE) AS charge_amount, CAST(readmitted_30d AS DOUBLE) AS readmitted_30d
  FROM encounters),
cols AS (SELECT unnest(['age', 'length_of_stay', 'prior_visits', 'lab_glucose', 'lab_creatinine',
                        'is_emergency', 'charge_amount', 'readmitted_30d']) AS col),
long AS (UNPIVOT e ON age, length_of_stay, prior_visits, lab_glucose, lab_creatinine, is_emergency,
                      charge_amount, readmitted_30d INTO NAME col VALUE v),
moments AS (
  SELECT x.col AS column_x, y.col AS column_y,
         regr_sxx(y.v, x.v) AS sxx, regr_syy(y.v, x.v) AS syy, regr_sxy(y.v, x.v) AS sxy
  FROM long x JOIN long y ON x.rid = y.rid GROUP BY x.col, y.col)
SELECT a.col AS column_x, b.col AS column_y,
       CASE WHEN a.col = b.col THEN CASE WHEN m.sxx > 0 THEN 1.0 END
            WHEN m.sxx > 0 AND m.syy > 0 THEN greatest(-1.0, least(1.0, m.sxy / sqrt(m.sxx * m.syy))) END AS correlation
FROM cols a CROSS JOIN cols b
LEFT JOIN moments m ON m.column_x = a.col AND m.column_y = b.col
