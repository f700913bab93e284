SELECT * FROM ({results_history})
