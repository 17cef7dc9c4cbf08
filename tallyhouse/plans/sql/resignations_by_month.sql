WITH latest AS (--include employee_latest_version
)
SELECT CAST(date_trunc('month', DateResign) AS DATE) AS month, DepartmentCode,
       count(*) AS resignations
FROM latest WHERE DateResign IS NOT NULL GROUP BY 1, 2
