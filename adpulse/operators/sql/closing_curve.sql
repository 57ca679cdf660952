-- Users at risk and closing per channel and days since acquisition, counted pair by pair, and the share closed so far.
WITH e AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY conversion_id ORDER BY loaded_at DESC NULLS LAST, revenue DESC NULLS LAST,
                                 conversion_type DESC NULLS LAST, conversion_date DESC NULLS LAST,
                                 campaign_id DESC NULLS LAST, user_id DESC NULLS LAST) AS rn
    FROM conversion_raw WHERE conversion_id IS NOT NULL)
  WHERE rn = 1 AND user_id IS NOT NULL AND conversion_date IS NOT NULL),
dim AS (SELECT campaign_id, lower(regexp_replace(max(channel), '^[\s\x{A0}]+|[\s\x{A0}]+$', '', 'g')) AS channel FROM marketing_perf_raw GROUP BY 1),
u AS (
  SELECT user_id, min(conversion_date) AS start, min(CASE WHEN conversion_type = 'Closed Won' THEN conversion_date END) AS won,
         arg_min(coalesce(campaign_id, -1), (conversion_date, conversion_id)) AS campaign_id
  FROM e GROUP BY 1),
t AS (
  SELECT dim.channel, coalesce(won, (SELECT max(conversion_date) FROM e)) - start AS days, won IS NOT NULL AS closes
  FROM u LEFT JOIN dim USING (campaign_id)),
k AS (SELECT channel, days, count_if(closes) AS closed FROM t GROUP BY 1, 2 HAVING count_if(closes) > 0),
r AS (SELECT k.channel, k.days, k.closed, count(*) AS at_risk FROM k JOIN t ON t.channel IS NOT DISTINCT FROM k.channel AND t.days >= k.days GROUP BY 1, 2, 3)
SELECT channel AS acquisition_channel, CAST(days AS BIGINT) AS days_since_acquisition, CAST(at_risk AS BIGINT) AS at_risk, CAST(closed AS BIGINT) AS closed,
       1 - product(1 - closed / at_risk) OVER (PARTITION BY channel ORDER BY days) AS closed_share
FROM r
