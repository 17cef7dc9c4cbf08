-- Gift vouchers sold (item codes 9988...) and redeemed (99000060) per store and month.
SELECT storecode, CAST(date_trunc('month', strptime(date, '%Y%m%d')) AS DATE) AS month,
       CAST(sum(totalwithoutvat) FILTER (WHERE itemcode LIKE '9988%') AS DECIMAL(38,2)) AS sold,
       CAST(sum(totalwithoutvat) FILTER (WHERE itemcode = '99000060') AS DECIMAL(38,2)) AS redeemed,
       CAST(COALESCE(sum(totalwithoutvat) FILTER (WHERE itemcode LIKE '9988%'), 0)
            - COALESCE(sum(totalwithoutvat) FILTER (WHERE itemcode = '99000060'), 0)
            AS DECIMAL(38,2)) AS net
FROM check_lines
WHERE date >= '20240101' AND (itemcode LIKE '9988%' OR itemcode = '99000060')
GROUP BY 1, 2
