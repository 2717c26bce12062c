SELECT (
        SELECT n_name FROM customer JOIN nation ON n_nationkey = c_nationkey
        WHERE c_custkey = o_custkey
    ) AS n_name,
    o_orderstatus, count(*) AS order_count, count(DISTINCT o_custkey) AS customers,
    count(*) FILTER (o_orderpriority = '1-URGENT') AS urgent_orders
FROM orders
GROUP BY 1, 2
