WITH RECURSIVE edges AS MATERIALIZED (
    SELECT user_id AS source, target, count(DISTINCT status_id) AS weight,
           weight / sum(weight) OVER (PARTITION BY user_id) AS share
    FROM (SELECT status_id, user_id, unnest(entities.user_mentions).id AS target FROM statuses)
    WHERE user_id <> target
    GROUP BY user_id, target
), nodes AS MATERIALIZED (
    SELECT user_id, sum(weight)::BIGINT AS mentions, min(weight) > 0 AS is_idle, count(*) OVER () AS size
    FROM (SELECT target AS user_id, weight FROM edges UNION ALL SELECT source, 0 FROM edges)
    GROUP BY user_id
), scores AS (
    SELECT 0 AS iteration, *, 1 / size AS score FROM nodes
    UNION ALL
    SELECT iteration + 1, user_id, mentions, is_idle, size,
           0.15 / size + 0.85 * (coalesce(received, 0) + sum(if(is_idle, score, 0)) OVER () / size)
    FROM scores
    LEFT JOIN (SELECT target, sum(score * share) AS received FROM scores JOIN edges ON source = user_id GROUP BY ALL)
        ON target = user_id
    WHERE iteration < 20
)
SELECT user_id, score, mentions FROM scores WHERE iteration = 20
