-- Ids the fact batch would write more than once, NULL ids always reported.
WITH fact AS (--include sales_fact
)
SELECT id, count(*) AS n FROM fact GROUP BY id HAVING count(*) > 1 OR id IS NULL
