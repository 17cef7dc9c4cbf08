WITH per_check AS (
    SELECT storecode, date, checkno,
           CAST(COALESCE(sum(totalwithoutvat), 0) AS DECIMAL(38,2)) AS lines_amount
    FROM check_lines GROUP BY storecode, date, checkno
)
SELECT h.storecode, h.date, h.checkno, h.totalwithoutvat AS header_amount,
       p.lines_amount,
       CAST(h.totalwithoutvat - p.lines_amount AS DECIMAL(38,2)) AS difference
FROM pos_checks h
JOIN per_check p ON p.storecode = h.storecode AND p.date = h.date AND p.checkno = h.checkno
WHERE h.totalwithoutvat IS NULL OR h.totalwithoutvat <> p.lines_amount
