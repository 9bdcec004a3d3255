-- Calendar from 18 months before 2026-06-30 to 95 days after it.
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, CAST(d AS DATE) AS full_date,
  CAST(month(d) AS INTEGER) AS month, CAST(quarter(d) AS INTEGER) AS quarter, CAST(year(d) AS INTEGER) AS year,
  CAST(d AS DATE) = last_day(CAST(d AS DATE)) AS is_month_end,
  CAST(d AS DATE) = last_day(CAST(d AS DATE)) AND month(d) % 3 = 0 AS is_quarter_end
FROM (SELECT unnest(generate_series(DATE '2024-12-30', DATE '2026-10-03', INTERVAL 1 DAY)) AS d) s
