-- Sets of two or more non-empty article files with identical bytes.
SELECT min(path) AS first_path, list_sort(list(path)) AS paths, CAST(count(*) AS INTEGER) AS n_files, min(length) AS length
FROM article_files
WHERE suffix(path, '.txt') AND length > 0
GROUP BY content
HAVING count(*) >= 2
