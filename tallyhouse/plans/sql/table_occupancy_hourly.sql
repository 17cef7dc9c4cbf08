WITH tables AS (
    SELECT DISTINCT storecode, tableno FROM seats WHERE tabletype = '0'
), timed AS (
    SELECT storecode, tableno, strptime(date || tablestarttime, '%Y%m%d%H%M') AS start,
           strptime(date || systemtime, '%Y%m%d%H%M')
             + CASE WHEN systemtime < tablestarttime THEN INTERVAL 1 DAY ELSE INTERVAL 0 DAY END AS paid
    FROM pos_checks JOIN tables USING (storecode, tableno)
    WHERE date >= '20240101' AND isdelete IS DISTINCT FROM '1' AND tablestarttime <> systemtime
      AND regexp_full_match(tablestarttime, '([01][0-9]|2[0-3])[0-5][0-9]')
      AND regexp_full_match(systemtime, '([01][0-9]|2[0-3])[0-5][0-9]')
), minutes AS (
    SELECT DISTINCT storecode, tableno, unnest(range(start, paid, INTERVAL 1 MINUTE)) AS minute FROM timed
)
SELECT storecode, date_trunc('hour', minute) AS hour_start, count(DISTINCT tableno) AS tables_used,
       count(*) AS occupied_minutes,
       count(*) / (60 * any_value(n)) AS occupancy
FROM minutes JOIN (SELECT storecode, count(*) AS n FROM tables GROUP BY storecode) USING (storecode)
GROUP BY storecode, hour_start
