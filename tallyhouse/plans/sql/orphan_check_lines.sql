SELECT l.storecode, l.date, l.checkno, count(*) AS lines,
       CAST(sum(l.totalwithoutvat) AS DECIMAL(38,2)) AS totalwithoutvat
FROM check_lines l
WHERE NOT EXISTS (SELECT 1 FROM pos_checks h
                  WHERE h.storecode = l.storecode AND h.date = l.date
                    AND h.checkno = l.checkno)
GROUP BY l.storecode, l.date, l.checkno
