-- From the smallest to the largest part key, depth limit 10.
WITH dist AS ({part_bfs}),
e AS ({part_edges}),
t AS (SELECT min(l_partkey) AS s, max(l_partkey) AS tgt FROM lineitem),
h AS (SELECT (SELECT hops FROM dist WHERE part_key = (SELECT tgt FROM t)) AS hops)
SELECT t.s AS source, t.tgt AS target, h.hops,
       CASE WHEN h.hops IS NULL OR h.hops = 0 THEN 0
            ELSE (SELECT count(*) FROM dist JOIN e ON e.src = dist.part_key AND e.dst = t.tgt
                  WHERE dist.hops = h.hops - 1) END AS hits
FROM t, h
