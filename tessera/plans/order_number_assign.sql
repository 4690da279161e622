-- Gapless numbering of all orders by time, user, order key and id.
SELECT order_id, rank,
       'ORD-' || CASE WHEN length(CAST(rank AS VARCHAR)) < 8 THEN lpad(CAST(rank AS VARCHAR), 8, '0')
                      ELSE CAST(rank AS VARCHAR) END AS new_order_number
FROM (SELECT order_id,
             row_number() OVER (ORDER BY order_date NULLS LAST, user_external_id NULLS LAST,
                                order_external_id NULLS LAST, order_id NULLS LAST) AS rank
      FROM shop_orders)
