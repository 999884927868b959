-- Page texts of the article files, split at form feeds; unreadable files give an error row.
WITH f AS (SELECT path, try(decode(content)) AS t FROM article_files WHERE suffix(path, '.txt')),
p AS (SELECT path, string_split(t, chr(12)) AS parts FROM f WHERE t IS NOT NULL)
SELECT path AS source, CAST(generate_subscripts(parts, 1) - 1 AS INTEGER) AS page, unnest(parts) AS text,
       CAST(NULL AS VARCHAR) AS error FROM p
UNION ALL
SELECT path, NULL, NULL, 'content is not valid UTF-8' FROM f WHERE t IS NULL
