SELECT circuitId, name, country, coalesce(country IN ('Germany', 'USA'), false) AS in_list
FROM circuits WHERE regexp_matches(name, 'Ring|Raceway')
