-- File lines landed more than once.
SELECT delivery_id, line_no, count(*) AS copies
FROM generation_raw
GROUP BY delivery_id, line_no
HAVING count(*) > 1
