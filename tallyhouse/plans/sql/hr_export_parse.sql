WITH pages AS (
    SELECT page_id, export_id, exported_at,
           from_json(payload, '[{"EmployeeCode":"VARCHAR","AltLangName":"VARCHAR","CreateOn":"VARCHAR","UpdateOn":"VARCHAR","AddressLine1":"VARCHAR","Age":"BIGINT","BirthDate":"VARCHAR","BirthPlace":"VARCHAR","DateJoin":"VARCHAR","DateResign":"VARCHAR","DepartmentCode":"VARCHAR","DesignationCode":"VARCHAR","Email":"VARCHAR","NationalityCode":"VARCHAR","TelephoneNo":"VARCHAR","Gender":"VARCHAR","OFR10":"VARCHAR"}]') AS records
    FROM hr_exports
    WHERE http_status = 200 AND payload IS NOT NULL
),
elements AS (
    SELECT page_id, export_id, exported_at,
           unnest(generate_series(1, len(records))) AS ord,
           unnest(records) AS r
    FROM pages
)
SELECT page_id, export_id, exported_at, CAST(ord AS INTEGER) AS ord,
       r.EmployeeCode AS EmployeeCode, r.AltLangName AS AltLangName, r.CreateOn AS CreateOn, r.UpdateOn AS UpdateOn, r.AddressLine1 AS AddressLine1, r.Age AS Age, r.BirthDate AS BirthDate, r.BirthPlace AS BirthPlace, r.DateJoin AS DateJoin, r.DateResign AS DateResign, r.DepartmentCode AS DepartmentCode, r.DesignationCode AS DesignationCode, r.Email AS Email, r.NationalityCode AS NationalityCode, r.TelephoneNo AS TelephoneNo, r.Gender AS Gender, r.OFR10 AS OFR10
FROM elements
