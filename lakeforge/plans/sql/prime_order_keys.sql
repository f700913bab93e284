SELECT o_orderkey, o_totalprice FROM orders
WHERE o_orderkey >= 2
  AND len(list_filter(range(2, CAST(floor(sqrt(o_orderkey)) AS BIGINT) + 1), lambda d: o_orderkey % d = 0)) = 0
