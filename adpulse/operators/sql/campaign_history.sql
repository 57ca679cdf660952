-- Versions of each campaign's (channel, source_medium) in row order, with validity dates.
WITH o AS (
  SELECT campaign_id, date, channel, source_medium,
         row_number() OVER w AS rn,
         lag(channel) OVER w AS pc, lag(source_medium) OVER w AS ps
  FROM marketing_perf_raw WHERE date IS NOT NULL
  WINDOW w AS (PARTITION BY campaign_id ORDER BY date ASC NULLS FIRST, loaded_at ASC NULLS FIRST, channel ASC NULLS FIRST, source_medium ASC NULLS FIRST)),
s AS (
  SELECT *, CASE WHEN rn = 1 OR channel IS DISTINCT FROM pc OR source_medium IS DISTINCT FROM ps THEN 1 ELSE 0 END AS starts FROM o),
v AS (SELECT *, sum(starts) OVER (PARTITION BY campaign_id ORDER BY rn ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS version FROM s),
f AS (SELECT campaign_id, CAST(version AS BIGINT) AS version, channel, source_medium, date AS valid_from FROM v WHERE starts = 1)
SELECT campaign_id, version, channel, source_medium, valid_from,
       CAST(lead(valid_from) OVER (PARTITION BY campaign_id ORDER BY version) - INTERVAL 1 DAY AS DATE) AS valid_to,
       lead(valid_from) OVER (PARTITION BY campaign_id ORDER BY version) IS NULL AS is_current
FROM f
