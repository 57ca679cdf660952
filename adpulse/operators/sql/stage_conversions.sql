-- Conversions with id and date, zero-filled revenue, win flag and stage number.
SELECT conversion_id, conversion_date, campaign_id, user_id, conversion_type, coalesce(revenue, 0.0::DOUBLE) AS revenue,
       coalesce(conversion_type = 'Closed Won', false) AS is_closed_won,
       CAST(CASE conversion_type WHEN 'MQL' THEN 1 WHEN 'Demo Request' THEN 2 WHEN 'Trial Sign-up' THEN 3 WHEN 'Closed Won' THEN 4 END AS BIGINT) AS funnel_stage_order
FROM conversion_raw WHERE conversion_date IS NOT NULL AND conversion_id IS NOT NULL
