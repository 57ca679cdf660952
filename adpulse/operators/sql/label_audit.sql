-- Every distinct channel, stage and status value with counts, known flags and normalised form.
WITH v AS (
  SELECT 'marketing_perf_raw.channel' AS column_name, channel AS value,
         ['LinkedIn Ads', 'Google Ads', 'Organic Search', 'Email', 'Events', 'Meta Ads', 'Email Nurture', 'Partner Referral'] AS known
  FROM marketing_perf_raw
  UNION ALL SELECT 'conversion_raw.conversion_type', conversion_type, ['MQL', 'Demo Request', 'Trial Sign-up', 'Closed Won'] FROM conversion_raw
  UNION ALL SELECT 'crm_events_raw.customer_status', customer_status,
         ['Active', 'At Risk', 'Expanded', 'Churned', 'Upgraded to Premium', 'Active Free Tier'] FROM crm_events_raw),
g AS (SELECT column_name, value, any_value(known) AS known, count(*) AS rows FROM v GROUP BY 1, 2)
SELECT column_name, value, rows, coalesce(list_contains(known, value), false) AS is_known,
       lower(regexp_replace(value, '^[\t\n\x0B\f\r \x{85}\p{Z}]+|[\t\n\x0B\f\r \x{85}\p{Z}]+$', '', 'g')) AS normalized,
       coalesce(list_contains(list_transform(known, lambda k: lower(k)),
                lower(regexp_replace(value, '^[\t\n\x0B\f\r \x{85}\p{Z}]+|[\t\n\x0B\f\r \x{85}\p{Z}]+$', '', 'g'))), false) AS matches_known
FROM g
