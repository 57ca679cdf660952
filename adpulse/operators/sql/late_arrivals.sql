-- Rows, late rows and lag per feed and business month.
WITH r AS (
  SELECT 'marketing_perf_raw' AS table_name, date AS d, loaded_at FROM marketing_perf_raw
  UNION ALL SELECT 'conversion_raw', conversion_date, loaded_at FROM conversion_raw
  UNION ALL SELECT 'crm_events_raw', status_change_date, loaded_at FROM crm_events_raw),
l AS (SELECT table_name, CAST(date_trunc('month', d) AS DATE) AS month,
             datediff('day', d, CAST(timezone('UTC', loaded_at) AS DATE)) AS lag_days FROM r WHERE d IS NOT NULL)
SELECT table_name, month, count(*) AS rows, count(*) FILTER (WHERE lag_days > 7) AS late_rows, CAST(max(lag_days) AS BIGINT) AS max_lag_days,
       round(CAST(count(*) FILTER (WHERE lag_days > 7) AS DOUBLE) / NULLIF(CAST(count(*) AS DOUBLE), 0) * 100.0::DOUBLE * 100.0::DOUBLE) / 100.0::DOUBLE AS late_pct
FROM l GROUP BY 1, 2
