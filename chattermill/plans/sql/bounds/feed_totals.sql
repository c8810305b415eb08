SELECT count(*) AS lines, count(size) AS kept, coalesce(sum(size), 0) AS kept_bytes, max(size) AS longest_bytes
FROM (SELECT if(is_kept, strlen(line), NULL) AS size FROM parsed_feed)
