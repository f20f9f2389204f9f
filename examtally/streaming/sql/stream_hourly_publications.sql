SELECT
    to_timestamp(floor(epoch(published_at) / 3600) * 3600) AS hour_start,
    coalesce(county, '') AS county,
    count(*) AS updates,
    count(*) FILTER (change_kind = 'appeal') AS appeals,
    count(*) FILTER (change_kind = 'withdrawal') AS withdrawals,
    count(*) FILTER (received_at > published_at + INTERVAL 1 HOUR) AS late_updates,
    max(received_at) AS last_received_at
FROM (SELECT DISTINCT * FROM result_updates WHERE published_at IS NOT NULL)
GROUP BY ALL
