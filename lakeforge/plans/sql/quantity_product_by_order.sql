SELECT l_orderkey, product(l_quantity) AS product
FROM lineitem WHERE l_orderkey IS NOT NULL GROUP BY l_orderkey
