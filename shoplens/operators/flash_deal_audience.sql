WITH deals AS (SELECT * FROM leaders WHERE week_start_date = (SELECT MAX(week_start_date) FROM leaders))
SELECT d.product_id, s.user_id, d.week_start_date, d.discount_depth, d.weekly_avg_price AS deal_price,
       MAX(s.event_time) FILTER (WHERE s.event_type IN ('view', 'cart')) AS last_interest_at,
       COUNT(*) FILTER (WHERE s.event_type = 'cart') > 0 AS carted
FROM deals d JOIN seg s USING (product_id)
WHERE s.user_segment = 'Silver'
GROUP BY d.product_id, s.user_id, d.week_start_date, d.discount_depth, d.weekly_avg_price
HAVING COUNT(*) FILTER (WHERE s.event_type = 'purchase') = 0
   AND COUNT(*) FILTER (WHERE s.event_type IN ('view', 'cart')) > 0
