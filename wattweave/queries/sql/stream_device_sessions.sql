-- uses: routed_messages
WITH marked AS (
    SELECT topic, received_at, seq, epoch_us(received_at) - epoch_us(lag(received_at) OVER w) > 1200000000 AS breaks
    FROM routed_messages
    WINDOW w AS (PARTITION BY topic ORDER BY received_at, seq)
)
SELECT topic, min(received_at) AS start_ts, max(received_at) AS end_ts, count(*) AS n_messages
FROM (SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY topic ORDER BY received_at, seq) AS session_no FROM marked)
GROUP BY topic, session_no
