-- Pairs of items that share at least three baskets, with their lift. (DuckDB)
WITH members AS (
    SELECT txn_id, item_id, count(*) OVER (PARTITION BY item_id) AS baskets
    FROM (SELECT DISTINCT txn_id, item_id FROM v_sales_txn_day)
    WHERE txn_id IS NOT NULL AND item_id IS NOT NULL
)
SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) AS pair_baskets,
       a.baskets AS a_baskets, b.baskets AS b_baskets,
       count(*) * (SELECT count(DISTINCT txn_id) FROM members) / (a.baskets * b.baskets) AS lift
FROM members a JOIN members b ON a.txn_id = b.txn_id AND a.item_id < b.item_id
GROUP BY a.item_id, b.item_id, a.baskets, b.baskets
HAVING count(*) >= 3
