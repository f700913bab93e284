WITH d AS ({part_graph_degrees})
SELECT d.part_key, p.p_name AS name, d.degree
FROM d LEFT JOIN part p ON p.p_partkey = d.part_key
WHERE d.degree = (SELECT min(degree) FROM d)
