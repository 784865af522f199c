-- Three-letter name of the month before the one named by the first three characters of period_month.
SELECT measure_id, period_month,
       CASE substr(period_month, 1, 3)
         WHEN 'Jan' THEN 'Dec' WHEN 'Feb' THEN 'Jan' WHEN 'Mar' THEN 'Feb' WHEN 'Apr' THEN 'Mar'
         WHEN 'May' THEN 'Apr' WHEN 'Jun' THEN 'May' WHEN 'Jul' THEN 'Jun' WHEN 'Aug' THEN 'Jul'
         WHEN 'Sep' THEN 'Aug' WHEN 'Oct' THEN 'Sep' WHEN 'Nov' THEN 'Oct' WHEN 'Dec' THEN 'Nov'
       END AS previous_month
FROM report_measures
