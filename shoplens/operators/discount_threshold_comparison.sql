WITH deep AS (
  SELECT pct, product_id, week_start_date
  FROM weekly CROSS JOIN (SELECT unnest([20, 30]) AS pct)
  WHERE total_avg_price > 0 AND (total_avg_price - weekly_avg_price) / total_avg_price >= pct / 100.0),
held AS (
  SELECT pct, user_segment, items_in_basket,
         EXISTS (SELECT 1 FROM deep d WHERE d.pct = t.pct AND d.week_start_date = b.week_start_date
                   AND list_contains(b.product_list, d.product_id)) AS flag
  FROM baskets b JOIN (SELECT DISTINCT user_session, user_segment FROM seg) USING (user_session)
  CROSS JOIN (SELECT unnest([20, 30]) AS pct) t)
SELECT CAST(pct AS INTEGER) AS min_discount_pct, user_segment, COUNT(*) FILTER (WHERE flag) AS flagged_baskets,
       COUNT(*) FILTER (WHERE NOT flag) AS normal_baskets,
       ROUND(AVG(items_in_basket) FILTER (WHERE flag) / AVG(items_in_basket) FILTER (WHERE NOT flag) + 1e-9, 2) AS basket_lift,
       ROUND(100.0 * COUNT(*) FILTER (WHERE flag AND items_in_basket = 1) / NULLIF(COUNT(*) FILTER (WHERE flag), 0) + 1e-9, 2)
         AS cherry_pick_rate
FROM held GROUP BY pct, user_segment
