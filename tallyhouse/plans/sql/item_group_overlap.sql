WITH item_groups (item_group, words) AS (
    VALUES ('dessert', 'gelato|tiramisu'), ('drink', 'latte|brew|soda|beer|smoothie|tea'),
           ('pasta', 'pasta|risotto'), ('pizza', 'pizza')
),
held AS (
    SELECT DISTINCT date_trunc('month', strptime(date, '%Y%m%d'))::DATE AS month,
           storecode, date, orderno, item_group
    FROM check_lines JOIN item_groups ON regexp_matches(itemname, '\b(' || words || ')\b', 'i')
    WHERE date >= '20240101' AND orderno IS NOT NULL
),
orders AS (
    SELECT month, a.item_group AS group_a, b.item_group AS group_b,
           count(*) AS in_any
    FROM held JOIN item_groups a ON true
    JOIN item_groups b ON a.item_group < b.item_group AND held.item_group IN (a.item_group, b.item_group)
    GROUP BY month, storecode, date, orderno, group_a, group_b
)
SELECT month, group_a, group_b, count(*) FILTER (in_any = 2) AS both_groups, count(*) AS either_group
FROM orders
GROUP BY month, group_a, group_b
