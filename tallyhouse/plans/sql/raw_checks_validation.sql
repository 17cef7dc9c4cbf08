WITH flagged AS (
    SELECT h.storecode, h.date, h.checkno,
           NOT COALESCE(regexp_full_match(h.date, '[0-9]{8}')
                        AND try_strptime(h.date, '%Y%m%d') IS NOT NULL, false) AS bad_date,
           s.storecode IS NULL AS unknown_store,
           (h.tablestarttime IS NOT NULL
              AND NOT regexp_full_match(h.tablestarttime, '([01][0-9]|2[0-3])[0-5][0-9]'))
           OR (h.systemtime IS NOT NULL
              AND NOT regexp_full_match(h.systemtime, '([01][0-9]|2[0-3])[0-5][0-9]')) AS bad_time
    FROM pos_checks h LEFT JOIN stores s ON s.storecode = h.storecode
)
SELECT storecode, date, checkno, 'bad_date' AS rule FROM flagged WHERE bad_date
UNION ALL
SELECT storecode, date, checkno, 'unknown_store' FROM flagged WHERE unknown_store
UNION ALL
SELECT storecode, date, checkno, 'bad_time' FROM flagged WHERE bad_time
