SELECT * FROM ({part_bfs})
