SELECT topic, count(*) AS n_messages
FROM messages
GROUP BY topic
HAVING count(*) * 100 >= (SELECT count(*) FROM messages)
