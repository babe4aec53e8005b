-- Per buyer and month: orders and total volume rounded once after summing.
SELECT buyer_id, period, count(order_id) AS order_count, round(sum(order_volume), 0) AS volume
FROM (SELECT buyer_id, period, order_id, sum(unit_volume * quantity) AS order_volume
      FROM order_lines WHERE on_order = 1 GROUP BY buyer_id, period, order_id)
GROUP BY buyer_id, period
