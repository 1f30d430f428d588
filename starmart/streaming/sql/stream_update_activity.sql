SELECT to_timestamp(floor(epoch(changed_at) / 3600) * 3600) AS hour_start,
    count(*) FILTER (op <> 'delete') AS upserts, count(*) FILTER (op = 'delete') AS deletes,
    coalesce(sum(importo) FILTER (op <> 'delete'), 0)::DECIMAL(28, 2) AS importo,
    count(*) FILTER (delay > 3600) AS late_updates, floor(max(delay))::BIGINT AS max_delay_seconds
FROM (SELECT DISTINCT *, (epoch_us(received_at) - epoch_us(changed_at)) / 1e6 AS delay FROM collaborazione_updates)
GROUP BY hour_start
