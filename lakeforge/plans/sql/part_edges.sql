-- Distinct directed edges between different parts sharing an order (both directions).
WITH m AS (SELECT DISTINCT l_orderkey, l_partkey FROM lineitem
           WHERE l_orderkey IS NOT NULL AND l_partkey IS NOT NULL)
SELECT DISTINCT a.l_partkey AS src, b.l_partkey AS dst
FROM m a JOIN m b ON a.l_orderkey = b.l_orderkey AND a.l_partkey <> b.l_partkey
