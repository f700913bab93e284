SELECT * FROM ({unescaped_bulletins})
