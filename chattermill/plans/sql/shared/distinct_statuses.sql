-- DuckDB lowers one character to one, so the dotted capital I, which becomes two, is replaced first.
SELECT *, list_distinct([lower(replace(tag, 'İ', 'i' || chr(775))) FOR tag IN entities.hashtags]) AS tags
FROM (SELECT DISTINCT * FROM statuses)
