-- Month end month_shift months after the month of each measure's period date.
SELECT measure_id, period_date, month_shift,
       CAST(last_day(date_trunc('month', period_date) + to_months(month_shift)) AS DATE) AS period_end
FROM report_measures
