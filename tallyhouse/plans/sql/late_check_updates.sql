SELECT storecode, CAST(strptime(date, '%Y%m%d') AS DATE) AS date, checkno, "update",
       CAST(CAST("update" AS DATE) - CAST(strptime(date, '%Y%m%d') AS DATE) AS INTEGER) AS lag_days
FROM pos_checks
WHERE CAST("update" AS DATE) - CAST(strptime(date, '%Y%m%d') AS DATE) >= 2
