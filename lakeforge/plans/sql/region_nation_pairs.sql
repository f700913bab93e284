SELECT r_regionkey, r_name, n_nationkey, n_name, coalesce(n_regionkey = r_regionkey, false) AS same_region
FROM region CROSS JOIN nation
