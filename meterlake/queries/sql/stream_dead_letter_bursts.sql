WITH gaps AS (
    SELECT sent_at, sent_at > lag(sent_at) OVER (ORDER BY sent_at) + INTERVAL 300 SECOND AS opens
    FROM (SELECT DISTINCT message_id, sent_at FROM dlq_messages)),
numbered AS (SELECT sent_at, count(*) FILTER (opens) OVER (ORDER BY sent_at) AS incident FROM gaps)
SELECT min(sent_at) AS started_at, max(sent_at) AS ended_at, count(*) AS messages
FROM numbered
GROUP BY incident
