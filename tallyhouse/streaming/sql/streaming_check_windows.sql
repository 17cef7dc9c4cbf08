-- Final state of the fifteen-minute check windows: every check counts.
SELECT storecode,
       time_bucket(INTERVAL 15 MINUTE, "update") AS window_start,
       count(*) AS checks,
       CAST(sum(totalamount) AS DECIMAL(38,2)) AS totalamount
FROM pos_checks
GROUP BY 1, 2
