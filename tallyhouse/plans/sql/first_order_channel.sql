SELECT storecode, date, orderno, orderby,
       CASE COALESCE(orderby, '0')
            WHEN '0' THEN 'POS' WHEN '5' THEN 'Handy' WHEN '6' THEN 'TTO'
            WHEN '8' THEN 'Own Delivery' WHEN '9' THEN 'Own Delivery'
            WHEN 'B' THEN 'Capichi BYOD' WHEN 'D' THEN 'Capichi Delivery'
            WHEN 'O' THEN 'Own BYOD' ELSE 'Unknown' END AS orderbyfirstturn
FROM order_lines
WHERE orderturn = '1' AND orderline = '1'
