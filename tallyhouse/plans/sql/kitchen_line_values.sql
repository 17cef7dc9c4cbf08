WITH prices AS (
    SELECT storecode, itemcode, date AS priced_on, max(unitprice) AS unitprice
    FROM check_lines WHERE itemcode IS NOT NULL AND unitprice IS NOT NULL
    GROUP BY ALL
)
SELECT o.storecode, o.date, o.orderno, o.orderturn, o.orderline, o.itemcode, o.qty,
       p.priced_on, p.unitprice, CAST(o.qty * p.unitprice AS DECIMAL(38,2)) AS value
FROM order_lines o ASOF LEFT JOIN prices p
  ON o.storecode = p.storecode AND o.itemcode = p.itemcode AND o.date > p.priced_on
