WITH roster AS (--include roster_with_export_time
),
latest AS (
    SELECT max(CAST(exported_at AS DATE)) AS d FROM hr_exports
    WHERE http_status = 200 AND payload IS NOT NULL
)
SELECT export_id, EmployeeCode, AltLangName, FirstName, LastName, CreateOn, UpdateOn, AddressLine1, Age, BirthDate, BirthPlace, DateJoin, DateResign, DepartmentCode, DesignationCode, Email, NationalityCode, TelephoneNo, Gender, OFR10, Active
FROM roster
WHERE CAST(exported_at AS DATE) = (SELECT d FROM latest) AND EmployeeCode IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY EmployeeCode ORDER BY page_id DESC, ord DESC) = 1
