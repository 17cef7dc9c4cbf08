-- Gaps and islands over each employee's exports.
WITH parsed AS (--include hr_export_parse
),
export_dates AS (
    SELECT export_id, CAST(min(exported_at) AS DATE) AS export_date
    FROM hr_exports WHERE http_status = 200 AND payload IS NOT NULL
    GROUP BY export_id
),
per_export AS (
    SELECT p.EmployeeCode, p.export_id, p.DepartmentCode, p.DesignationCode, e.export_date
    FROM parsed p JOIN export_dates e USING (export_id)
    WHERE p.EmployeeCode IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY p.EmployeeCode, p.export_id
                               ORDER BY p.page_id DESC, p.ord DESC) = 1
),
marked AS (
    SELECT *,
           CASE WHEN lag(export_id) OVER w IS NULL
                  OR lag(DepartmentCode) OVER w IS DISTINCT FROM DepartmentCode
                  OR lag(DesignationCode) OVER w IS DISTINCT FROM DesignationCode
                THEN 1 ELSE 0 END AS starts
    FROM per_export
    WINDOW w AS (PARTITION BY EmployeeCode ORDER BY export_date, export_id)
),
runs AS (
    SELECT *, sum(starts) OVER (PARTITION BY EmployeeCode ORDER BY export_date, export_id
                                ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run
    FROM marked
),
periods AS (
    SELECT EmployeeCode, run, arg_min(DepartmentCode, export_date) AS DepartmentCode,
           arg_min(DesignationCode, export_date) AS DesignationCode,
           min(export_date) AS valid_from
    FROM runs GROUP BY EmployeeCode, run
)
SELECT EmployeeCode, DepartmentCode, DesignationCode, valid_from,
       lead(valid_from) OVER (PARTITION BY EmployeeCode ORDER BY valid_from) AS valid_to
FROM periods
