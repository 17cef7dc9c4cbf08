-- Brute force: every pair of distinct items on every live check's basket.
WITH live AS (
    SELECT storecode, strftime(date, '%Y%m%d') AS date, checkno
    FROM (--include sales_fact
    ) f
    WHERE isdelete IS DISTINCT FROM '1'
),
items AS (
    SELECT DISTINCT l.storecode, l.date, l.checkno, l.itemcode
    FROM check_lines l
    JOIN live c ON c.storecode = l.storecode AND c.date = l.date AND c.checkno = l.checkno
    WHERE l.itemcode IS NOT NULL
),
n AS (SELECT count(*) AS n FROM (SELECT DISTINCT storecode, date, checkno FROM items)),
singles AS (SELECT itemcode, count(*) AS n_item FROM items GROUP BY itemcode),
pairs AS (
    SELECT a.itemcode AS item_a, b.itemcode AS item_b, count(*) AS n_ab
    FROM items a JOIN items b
      ON a.storecode = b.storecode AND a.date = b.date AND a.checkno = b.checkno
     AND a.itemcode < b.itemcode
    GROUP BY 1, 2
)
SELECT p.item_a, p.item_b, p.n_ab,
       p.n_ab / n.n AS support,
       p.n_ab / sa.n_item AS confidence,
       p.n_ab * n.n / (sa.n_item * sb.n_item) AS lift
FROM pairs p, n
JOIN singles sa ON sa.itemcode = p.item_a
JOIN singles sb ON sb.itemcode = p.item_b
WHERE p.n_ab >= 0.001 * n.n
