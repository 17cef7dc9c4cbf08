WITH dimension AS (--include store_dimension
), guests AS (--include check_nationality
), channels AS (--include first_order_channel
), vouchers AS (--include voucher_sales_by_check
)
SELECT p.storecode || p.date || p.checkno AS id,
       p.storecode, coalesce(dimension.storename, p.storecode || '-') AS storename, dimension.city,
       CAST(strptime(p.date, '%Y%m%d') AS DATE) AS date,
       rpad(dayname(strptime(p.date, '%Y%m%d')), 9, ' ') AS weekday,
       p.tablestarttime, p.systemtime AS cashsaletime, p.checkno, p.guest,
       guests.nationality, guests.feedback_id,
       p.totalbyprice, p.totalwithoutvat, p.itemdiscountbyprice, p.itemdiscountwithoutvat,
       p.billdiscountbyprice, p.billdiscountwithoutvat,
       CAST(coalesce(vouchers.vouchersale, 0) AS DECIMAL(18,2)) AS vouchersale,
       p.taxexclude, p.taxinclude, p.voucher, p.credit, p.accountreceivable, p.emoney, p.other,
       p.cash, p.totalamount, p.orderno, p.tableno, p.isdelete,
       coalesce(channels.orderbyfirstturn, 'POS') AS orderbyfirstturn,
       (SELECT any_value(CASE s.tabletype WHEN '0' THEN 'Dine-in' WHEN '1' THEN 'Take-away'
                                          WHEN '2' THEN 'Delivery' END)
        FROM seats s WHERE s.storecode = p.storecode AND s.tableno = p.tableno) AS tabletype,
       CASE WHEN left(p.storecode, 3) = '005' THEN 'Delivery Hub'
            WHEN left(p.storecode, 3) = '002' THEN 'Cafe'
            WHEN p.posno = '003' AND p.storecode = '001023' THEN 'Pizza Land'
            WHEN p.posno = '003' AND p.storecode = '001017' THEN 'Bar'
            ELSE 'Restaurant' END AS servicetype,
       p."update" - INTERVAL 7 HOURS AS updated_at
FROM pos_checks p
LEFT JOIN dimension ON dimension.storecode = p.storecode
LEFT JOIN guests ON (guests.storecode, guests.date, guests.checkno) = (p.storecode, p.date, p.checkno)
LEFT JOIN channels ON (channels.storecode, channels.date, channels.orderno) = (p.storecode, p.date, p.orderno)
LEFT JOIN vouchers ON (vouchers.storecode, vouchers.date, vouchers.checkno, vouchers.orderno)
                    = (p.storecode, p.date, p.checkno, p.orderno)
WHERE p.date >= '20240101'
