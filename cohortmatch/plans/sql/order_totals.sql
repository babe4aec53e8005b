-- Volume of each order of the month over counted lines.
SELECT buyer_id, order_id, sum(unit_volume * quantity) AS order_volume
FROM order_lines WHERE period = DATE '{month}' AND on_order = 1
GROUP BY buyer_id, order_id
