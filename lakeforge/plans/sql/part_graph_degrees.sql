WITH m AS (SELECT DISTINCT l_orderkey, l_partkey FROM lineitem
           WHERE l_orderkey IS NOT NULL AND l_partkey IS NOT NULL),
v AS (SELECT DISTINCT l_partkey FROM m),
e AS (SELECT a.l_partkey AS src, count(DISTINCT b.l_partkey) AS degree
      FROM m a JOIN m b ON a.l_orderkey = b.l_orderkey AND a.l_partkey <> b.l_partkey
      GROUP BY a.l_partkey)
SELECT v.l_partkey AS part_key, coalesce(e.degree, 0) AS degree FROM v LEFT JOIN e ON v.l_partkey = e.src
