WITH filters AS (
    SELECT subscription_id, string_split(topic_filter, '/') AS levels,
           topic_filter <> '' AND list_bool_and(
               [NOT regexp_matches(level, '[+#]') OR level = '+' OR (level = '#' AND i = len(levels))
                FOR level, i IN levels]
           ) AS is_valid,
           array_to_string(
               [CASE level WHEN '+' THEN '/[^/]*' WHEN '#' THEN '(?s:/.*)?' ELSE '/' || regexp_escape(level) END
                FOR level IN levels], ''
           ) AS pattern
    FROM subscriptions
), topics AS (
    SELECT topic, count(DISTINCT seq) AS n, max(received_at) AS last_seen FROM messages GROUP BY ALL
)
SELECT subscription_id, is_valid, coalesce(sum(n), 0)::BIGINT AS n_messages, count(topic) AS n_topics,
       max(last_seen) AS last_seen
FROM filters
LEFT JOIN topics
  ON is_valid AND regexp_full_match('/' || topic, pattern) AND NOT (topic LIKE '$%' AND levels[1] IN ('+', '#'))
GROUP BY ALL
