WITH current_roster AS (--include employee_roster_latest
)
SELECT DepartmentCode,
       count(*) FILTER (WHERE Active = 'Yes') AS active,
       count(*) FILTER (WHERE Active = 'No') AS inactive,
       count(*) FILTER (WHERE Active IN ('Yes', 'No')) AS total
FROM current_roster GROUP BY DepartmentCode
