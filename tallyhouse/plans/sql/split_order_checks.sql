SELECT storecode, date, orderno, count(*) AS checks,
       list_sort(list(checkno) FILTER (WHERE checkno IS NOT NULL)) AS checknos
FROM pos_checks
WHERE orderno IS NOT NULL
GROUP BY storecode, date, orderno
HAVING count(*) >= 2
