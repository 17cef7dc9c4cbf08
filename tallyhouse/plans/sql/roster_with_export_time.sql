-- Parsed records with split names, parsed resignation and the active flag
-- as of 2025-01-01, keeping the page's export time.
WITH parsed AS (--include hr_export_parse
),
split AS (
    SELECT *, string_split(COALESCE(AltLangName, ''), ' ') AS pieces,
           CASE WHEN DateResign IS NULL OR DateResign = '' THEN NULL
                WHEN regexp_full_match(DateResign, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                    THEN strptime(DateResign, '%Y-%m-%d')
                ELSE strptime(DateResign, '%Y-%m-%dT%H:%M:%S') END AS resigned
    FROM parsed
)
SELECT export_id, page_id, ord, EmployeeCode, AltLangName,
       CASE WHEN len(pieces) >= 2 THEN pieces[-1] ELSE '' END AS FirstName,
       pieces[1] AS LastName,
       CreateOn, UpdateOn, AddressLine1, Age, BirthDate, BirthPlace, DateJoin,
       resigned AS DateResign, DepartmentCode, DesignationCode, Email, NationalityCode,
       TelephoneNo, Gender, OFR10,
       CASE WHEN resigned <= TIMESTAMP '2025-01-01 00:00:00' THEN 'No' ELSE 'Yes' END AS Active,
       exported_at
FROM split
