SELECT storecode,
       concat(storecode, '-', shortname) AS storename,
       CASE WHEN city IN ('SGN', 'BDG') THEN '(VN)SOUTH'
            WHEN city IN ('HAN', 'HPH') THEN '(VN)NORTH'
            WHEN city IN ('CXR', 'DAN') THEN '(VN)CENTRAL'
            WHEN city = 'PNH' THEN '(KH)CAMBODIA'
            WHEN city = 'BGL' THEN '(IN)INDIA'
            WHEN city = 'TYO' THEN '(JP)JAPAN' END AS city,
       CASE WHEN storecode LIKE '005%' THEN 'Delivery Hub'
            WHEN storecode LIKE '002%' THEN 'Cafe'
            ELSE 'Restaurant' END AS servicetype
FROM stores
