-- Daily metrics per site from positional arrays.
SELECT site_id, CAST(dimensions[1] AS DATE) AS day,
    metrics[1] AS visitors, metrics[2] AS visits, metrics[3] AS pageviews,
    metrics[4] AS bounce_rate, metrics[5] AS visit_duration
FROM web_metrics WHERE query_kind = 'timeseries'
