-- Checks whose tenders (missing ones counting 0) differ from the check total.
WITH tendered AS (
    SELECT storecode, date, checkno, isdelete,
           CAST(COALESCE(cash, 0) + COALESCE(credit, 0) + COALESCE(emoney, 0)
                + COALESCE(voucher, 0) + COALESCE(accountreceivable, 0) + COALESCE(other, 0)
                AS DECIMAL(38,2)) AS tender_total,
           totalamount
    FROM pos_checks
)
SELECT storecode, date, checkno, isdelete, tender_total, totalamount,
       CAST(totalamount - tender_total AS DECIMAL(38,2)) AS difference
FROM tendered
WHERE totalamount IS NULL OR totalamount <> tender_total
