SELECT product_id, week_start_date, weekly_avg_price, total_avg_price FROM weekly
