WITH live AS (
    SELECT *, CAST(date_trunc('month', date) AS DATE) AS month
    FROM (--include sales_fact
    ) f
    WHERE isdelete IS DISTINCT FROM '1'
)
SELECT storecode, month,
       CAST(sum(cash) AS DECIMAL(38,2)) AS cash,
       CAST(sum(credit) AS DECIMAL(38,2)) AS credit,
       CAST(sum(emoney) AS DECIMAL(38,2)) AS emoney,
       CAST(sum(voucher) AS DECIMAL(38,2)) AS voucher,
       CAST(sum(accountreceivable) AS DECIMAL(38,2)) AS accountreceivable,
       CAST(sum(other) AS DECIMAL(38,2)) AS other,
       CAST(sum(totalamount) AS DECIMAL(38,2)) AS totalamount
FROM live GROUP BY storecode, month
