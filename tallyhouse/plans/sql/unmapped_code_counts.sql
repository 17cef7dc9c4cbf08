SELECT 'city' AS kind, city AS value, count(*) AS n
FROM stores
WHERE city IS NULL OR city NOT IN ('SGN', 'BDG', 'HAN', 'HPH', 'CXR', 'DAN', 'PNH', 'BGL', 'TYO')
GROUP BY city
UNION ALL
SELECT 'orderby', orderby, count(*)
FROM order_lines
WHERE orderturn = '1' AND orderline = '1' AND orderby IS NOT NULL
  AND orderby NOT IN ('0', '5', '6', '8', '9', 'B', 'D', 'O')
GROUP BY orderby
UNION ALL
SELECT 'tabletype', tabletype, count(*)
FROM seats
WHERE tabletype IS NULL OR tabletype NOT IN ('0', '1', '2')
GROUP BY tabletype
