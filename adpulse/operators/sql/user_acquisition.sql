-- Each user's first event by (date, id NULL last, campaign NULL last, stage NULL last).
SELECT user_id, d AS acquisition_date, CAST(date_trunc('month', d) AS DATE) AS acquisition_cohort_month,
       c AS acquisition_campaign_id, t AS acquisition_conversion_type
FROM (
  SELECT user_id, conversion_date AS d, campaign_id AS c, conversion_type AS t,
         row_number() OVER (PARTITION BY user_id ORDER BY conversion_date, conversion_id ASC NULLS LAST,
                            campaign_id ASC NULLS LAST, conversion_type ASC NULLS LAST) AS rn
  FROM conversion_raw WHERE user_id IS NOT NULL AND conversion_date IS NOT NULL)
WHERE rn = 1
