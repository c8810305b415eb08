WITH RECURSIVE held AS MATERIALIZED (
    SELECT status_id, unnest(tags) AS tag FROM distinct_statuses
), links AS MATERIALIZED (
    SELECT one.tag, other.tag AS linked
    FROM held AS one JOIN held AS other USING (status_id)
    GROUP BY ALL
    HAVING count(*) >= 2
), clusters(tag, cluster_tag) USING KEY (tag) AS (
    SELECT DISTINCT tag, tag FROM held
    UNION ALL
    SELECT linked, min(changed.cluster_tag)
    FROM clusters AS changed JOIN links USING (tag) JOIN recurring.clusters AS known ON known.tag = linked
    WHERE changed.cluster_tag < known.cluster_tag
    GROUP BY linked
)
SELECT tag, count(*) AS messages, cluster_tag, count(*) OVER (PARTITION BY cluster_tag) AS cluster_size
FROM held JOIN clusters USING (tag)
GROUP BY tag, cluster_tag
