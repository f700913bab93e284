SELECT file_name,
       CASE WHEN starts_with(body, 'b''') AND ends_with(body, '''')
            THEN replace(replace(replace(CASE WHEN length(body) <= 3 THEN '' ELSE substr(body, 3, length(body) - 3) END,
                                         '\n', chr(10)), '\t', chr(9)), '\r', '')
            ELSE body END AS body
FROM bulletins WHERE format = 'text'
