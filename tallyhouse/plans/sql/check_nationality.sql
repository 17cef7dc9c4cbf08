SELECT h.storecode, h.date, h.checkno,
       left(h.guestattribute, 2) AS nationalitycode,
       CASE WHEN left(h.guestattribute, 2) = '00' THEN 'Other' ELSE a.attributename END
           AS nationality,
       concat(h.storecode, '-', h.orderno, '-', h.date) AS feedback_id
FROM pos_checks h
LEFT JOIN guest_attributes a
  ON a.storecode = h.storecode AND a.attributecode = left(h.guestattribute, 2)
WHERE h.guestattribute IS NOT NULL
