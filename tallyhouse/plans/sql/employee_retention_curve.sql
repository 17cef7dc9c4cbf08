WITH latest AS (--include employee_latest_version
),
tenure AS (--include employee_tenure
),
first_page AS (
    SELECT min(CAST(exported_at AS DATE)) AS first_export FROM hr_exports WHERE payload IS NOT NULL
),
staff AS (
    SELECT t.join_date, CASE WHEN CAST(l.DateResign AS DATE) <= DATE '2025-01-01' THEN CAST(l.DateResign AS DATE) END AS left_on
    FROM tenure t JOIN latest l USING (EmployeeCode) WHERE t.join_date IS NOT NULL
),
months AS (
    SELECT left_on, m AS month_no, CAST(join_date + to_months(CAST(m AS INTEGER)) AS DATE) AS starts,
           CAST(join_date + to_months(CAST(m + 1 AS INTEGER)) AS DATE) AS ends
    FROM staff, range(0, 1200) r(m)
    WHERE left_on IS NULL OR left_on >= join_date
),
counts AS (
    SELECT month_no, count(*) AS at_risk, count(*) FILTER (left_on < ends) AS leavers
    FROM months, first_page
    WHERE starts >= first_export AND ends <= DATE '2025-01-01' AND (left_on IS NULL OR left_on >= starts)
    GROUP BY month_no
)
SELECT CAST(month_no AS INTEGER) AS month_no, at_risk, leavers,
       product(1 - leavers / at_risk) OVER (ORDER BY month_no) AS retained
FROM counts
