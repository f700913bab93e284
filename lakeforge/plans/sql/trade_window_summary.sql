WITH t AS (SELECT *, TRY_STRPTIME(created_time, '%Y-%m-%d %H:%M:%S') AS et
           FROM ({decoded_messages}) WHERE topic = 'trades'),
w AS (SELECT time_bucket(INTERVAL 15 MINUTE, et) AS window_start,
             sum(CASE WHEN type = 'BUY' THEN coalesce(amount, 0) ELSE 0 END) AS total_buy,
             sum(CASE WHEN type = 'SELL' THEN coalesce(amount, 0) ELSE 0 END) AS total_sell
      FROM t WHERE et IS NOT NULL GROUP BY 1)
SELECT window_start, window_start + INTERVAL 15 MINUTE AS window_end, total_buy, total_sell,
       sum(total_buy) OVER (ORDER BY window_start) AS running_buy,
       sum(total_sell) OVER (ORDER BY window_start) AS running_sell,
       sum(total_buy) OVER (ORDER BY window_start) - sum(total_sell) OVER (ORDER BY window_start) AS net
FROM w
