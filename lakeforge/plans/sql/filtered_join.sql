SELECT o_orderkey, c_custkey, c_acctbal, o_totalprice
FROM orders JOIN customer ON o_custkey = c_custkey
WHERE c_acctbal <= 0 AND o_totalprice > 5000
