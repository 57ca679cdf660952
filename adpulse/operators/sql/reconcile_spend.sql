-- Reported and analytical spend, and clicks that did not become sessions.
SELECT date, campaign_id, loaded_at, spend AS platform_reported_spend, coalesce(spend, 0.0::DOUBLE) AS analytical_spend,
       greatest(coalesce(clicks, 0) - coalesce(sessions, 0), 0) AS click_dropoff_volume
FROM marketing_perf_raw
