-- Breakdown rows as (dimension, value, five metrics).
SELECT site_id, breakdown AS dimension, dimensions[1] AS value,
    metrics[1] AS visitors, metrics[2] AS visits, metrics[3] AS pageviews,
    metrics[4] AS bounce_rate, metrics[5] AS visit_duration
FROM web_metrics WHERE query_kind = 'breakdown'
