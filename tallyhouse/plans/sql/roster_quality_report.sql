WITH parsed AS (--include hr_export_parse
)
SELECT export_id, count(*) AS records, count(DISTINCT EmployeeCode) AS employees,
       count(*) - count(DISTINCT EmployeeCode) AS repeated,
       count(*) FILTER (WHERE AltLangName IS NULL OR AltLangName = '') AS no_name,
       count(*) FILTER (WHERE AltLangName <> '' AND NOT contains(AltLangName, ' ')) AS one_token,
       count(*) FILTER (WHERE starts_with(AltLangName, ' ') OR ends_with(AltLangName, ' ')
                        OR contains(AltLangName, '  ')) AS bad_spacing,
       count(*) FILTER (WHERE Email IS NULL) AS no_email,
       count(*) FILTER (WHERE DateResign = '') AS no_resign_date_text
FROM parsed GROUP BY export_id
