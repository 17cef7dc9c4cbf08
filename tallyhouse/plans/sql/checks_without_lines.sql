SELECT h.storecode, h.date, h.checkno, h.orderno, h.isdelete, h.totalamount
FROM pos_checks h
WHERE NOT EXISTS (SELECT 1 FROM check_lines l
                  WHERE l.storecode = h.storecode AND l.date = h.date
                    AND l.checkno = h.checkno)
