WITH delays AS (
    SELECT *, floor((epoch_us(landed_at) - epoch_us(published_at)) / 1000000)::BIGINT AS delay
    FROM report_feed
)
SELECT published_at::DATE AS published_on, count(*) AS deliveries, count(DISTINCT feed_seq) AS messages,
    count(DISTINCT feed_seq) FILTER (delay > 604800) AS late_messages,
    count(DISTINCT feed_seq) FILTER (delay > 604800 AND classification = 'Class I') AS late_class_i,
    max(delay) AS max_delay_seconds
FROM delays GROUP BY ALL
