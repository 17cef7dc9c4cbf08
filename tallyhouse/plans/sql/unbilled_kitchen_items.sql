WITH ordered AS (
    SELECT storecode, date, orderno, itemcode, sum(coalesce(qty, 0)) AS ordered
    FROM order_lines WHERE orderno IS NOT NULL AND itemcode IS NOT NULL GROUP BY ALL
), billed AS (
    SELECT storecode, date, orderno, itemcode, sum(coalesce(qty, 0)) AS billed
    FROM check_lines l
    WHERE NOT EXISTS (SELECT 1 FROM pos_checks h WHERE h.storecode = l.storecode AND h.date = l.date
                      AND h.checkno = l.checkno AND h.isdelete = '1')
    GROUP BY ALL
)
SELECT storecode, date, orderno, itemcode, ordered, coalesce(billed, 0) AS billed,
       ordered - coalesce(billed, 0) AS missing
FROM ordered LEFT JOIN billed USING (storecode, date, orderno, itemcode)
WHERE ordered > coalesce(billed, 0)
