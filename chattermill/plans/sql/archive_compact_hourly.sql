SELECT bucket_name[1:13] AS hour_name, count(DISTINCT (bucket_name, file_name)) AS files_in, count(*) AS lines_in,
       count(*) FILTER (NOT is_object) AS torn, count(*) FILTER (is_object AND place > 1) AS copies,
       count(*) FILTER (is_object AND place = 1) AS lines_out
FROM (SELECT *, row_number() OVER (PARTITION BY line ORDER BY bucket_name, line_id) AS place FROM parsed_archive)
GROUP BY ALL
