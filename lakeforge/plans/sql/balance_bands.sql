SELECT c_custkey, c_acctbal,
       CASE WHEN c_acctbal > 5000 THEN 'high' WHEN c_acctbal > 3000 THEN 'medium'
            WHEN c_acctbal > 1000 THEN 'low' ELSE 'invalid' END AS level
FROM customer
