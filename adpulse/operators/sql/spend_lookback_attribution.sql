-- Conversions of each campaign's spend days, by the latest spend day up to 56 days before.
WITH p AS (
  SELECT campaign_id, date, spend FROM (
    SELECT *, row_number() OVER (PARTITION BY date, campaign_id ORDER BY loaded_at DESC NULLS LAST, spend DESC NULLS LAST,
                                 clicks DESC NULLS LAST, impressions DESC NULLS LAST, sessions DESC NULLS LAST, channel DESC NULLS LAST) AS rn
    FROM marketing_perf_raw WHERE date IS NOT NULL)
  WHERE rn = 1 AND spend > 0),
c AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY conversion_id ORDER BY loaded_at DESC NULLS LAST, revenue DESC NULLS LAST,
                                 conversion_type DESC NULLS LAST, conversion_date DESC NULLS LAST,
                                 campaign_id DESC NULLS LAST, user_id DESC NULLS LAST) AS rn
    FROM conversion_raw WHERE conversion_id IS NOT NULL)
  WHERE rn = 1 AND conversion_date IS NOT NULL AND campaign_id IS NOT NULL),
m AS (
  SELECT c.campaign_id, CASE WHEN c.conversion_date - p.date <= 56 THEN p.date END AS spend_date, count(*) AS n,
         count_if(c.conversion_type = 'Closed Won') AS won,
         sum(CASE WHEN c.conversion_type = 'Closed Won' THEN CAST(coalesce(c.revenue, 0) AS DECIMAL(18,2)) ELSE 0 END) AS revenue
  FROM c ASOF LEFT JOIN p ON c.campaign_id = p.campaign_id AND c.conversion_date >= p.date GROUP BY 1, 2),
a AS (
  SELECT p.campaign_id, p.date AS spend_date, p.spend, coalesce(m.n, 0) AS n, coalesce(m.won, 0) AS won, coalesce(m.revenue, 0) AS revenue
  FROM p LEFT JOIN m ON m.campaign_id = p.campaign_id AND m.spend_date = p.date
  UNION ALL SELECT campaign_id, NULL, NULL, n, won, revenue FROM m WHERE spend_date IS NULL)
SELECT campaign_id, spend_date, spend, CAST(n AS BIGINT) AS conversions, CAST(won AS BIGINT) AS closed_won_count, CAST(revenue AS DOUBLE) AS revenue,
       round(spend / nullif(won, 0) + 1e-9, 2) AS cac, round(CAST(revenue AS DOUBLE) / spend + 1e-11, 4) AS roas
FROM a
