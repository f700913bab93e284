-- Shortest hop counts (at most 10) from the smallest part key.
WITH RECURSIVE e AS ({part_edges}),
bfs(v, hops) AS (
  SELECT min(l_partkey), 0 FROM lineitem
  UNION
  SELECT e.dst, bfs.hops + 1 FROM bfs JOIN e ON e.src = bfs.v WHERE bfs.hops < 10)
SELECT v AS part_key, CAST(min(hops) AS INTEGER) AS hops FROM bfs WHERE v IS NOT NULL GROUP BY v
