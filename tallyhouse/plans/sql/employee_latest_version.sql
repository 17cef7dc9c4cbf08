WITH roster AS (--include roster_with_export_time
)
SELECT export_id, EmployeeCode, AltLangName, FirstName, LastName, CreateOn, UpdateOn, AddressLine1, Age, BirthDate, BirthPlace, DateJoin, DateResign, DepartmentCode, DesignationCode, Email, NationalityCode, TelephoneNo, Gender, OFR10, Active, exported_at
FROM roster
WHERE EmployeeCode IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY EmployeeCode
                           ORDER BY exported_at DESC, page_id DESC, ord DESC) = 1
