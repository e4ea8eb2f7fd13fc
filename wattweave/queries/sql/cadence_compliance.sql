WITH events AS (
    SELECT DISTINCT seq, received_at, string_split(topic, '/')[2] AS device,
           if(topic LIKE 'cmnd/%', try_cast(payload AS INTEGER), NULL) AS period_s
    FROM messages
    WHERE regexp_full_match(topic, 'tele/[^/]*/SENSOR')
       OR (regexp_full_match(topic, 'cmnd/[^/]*/TelePeriod')
           AND regexp_full_match(payload, '[0-9]{1,4}') AND period_s > 0)
), governed AS (
    SELECT *, last_value(if(period_s IS NULL, NULL, seq) IGNORE NULLS) OVER w AS command,
           CASE WHEN period_s IS NULL AND lag(period_s) OVER w IS NULL
                THEN epoch_us(received_at) - epoch_us(lag(received_at) OVER w) END
               AS interval_us
    FROM events
    WINDOW w AS (PARTITION BY device ORDER BY received_at, seq)
)
SELECT c.seq, c.device, c.period_s, count(*) - 1 AS n_readings,
       count(*) FILTER (abs(interval_us - c.period_s::BIGINT * 1000000) <= 2000000) AS n_on_time,
       avg(interval_us) / 1000000 AS mean_interval_s
FROM events c JOIN governed ON command = c.seq
GROUP BY ALL
