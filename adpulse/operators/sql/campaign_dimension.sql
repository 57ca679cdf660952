-- One row per campaign with the greatest channel, source and spend type.
SELECT campaign_id, max(channel) AS channel, max(source_medium) AS source_medium,
       max(CASE WHEN channel IN ('Organic Search', 'Email') THEN 'Zero-Cost' WHEN channel = 'Events' THEN 'Bursty' ELSE 'Paid' END) AS channel_spend_type
FROM marketing_perf_raw GROUP BY campaign_id
