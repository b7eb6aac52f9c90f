-- Series delivered under more than one area label.
SELECT vector, count(DISTINCT geo) AS n_labels, list_sort(list(DISTINCT geo) FILTER (WHERE geo IS NOT NULL)) AS labels
FROM generation_raw
GROUP BY vector
HAVING count(DISTINCT geo) >= 2
