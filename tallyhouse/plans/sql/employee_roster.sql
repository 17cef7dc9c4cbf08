WITH roster AS (--include roster_with_export_time
)
SELECT export_id, page_id, ord, EmployeeCode, AltLangName, FirstName, LastName, CreateOn, UpdateOn, AddressLine1, Age, BirthDate, BirthPlace, DateJoin, DateResign, DepartmentCode, DesignationCode, Email, NationalityCode, TelephoneNo, Gender, OFR10, Active FROM roster
