WITH latest AS (--include employee_latest_version
),
dated AS (
    SELECT EmployeeCode,
           CAST(try_strptime(left(DateJoin, 10), '%Y-%m-%d') AS DATE) AS join_date,
           CASE WHEN DateResign IS NOT NULL AND CAST(DateResign AS DATE) <= DATE '2025-01-01'
                THEN CAST(DateResign AS DATE) ELSE DATE '2025-01-01' END AS end_date
    FROM latest
)
SELECT EmployeeCode, join_date, end_date,
       CAST(end_date - join_date AS INTEGER) AS tenure_days
FROM dated
