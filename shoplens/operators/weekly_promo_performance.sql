SELECT strftime(week_start_date, '%Y-%m') || '-W' || CAST(CAST(floor((day(week_start_date) - 1) / 7) + 1 AS INTEGER) AS VARCHAR)
         AS week_display,
       week_start_date,
       (CASE WHEN CAST(COUNT(*) FILTER (WHERE has_loss_leader) AS HUGEINT) = 0 THEN NULL ELSE ((2 * 100 * CAST(SUM(items_in_basket) FILTER (WHERE has_loss_leader) AS HUGEINT) + CAST(COUNT(*) FILTER (WHERE has_loss_leader) AS HUGEINT)) // (2 * CAST(COUNT(*) FILTER (WHERE has_loss_leader) AS HUGEINT))) / 100.0 END) AS ll_session_items,
       (CASE WHEN CAST(COUNT(*) FILTER (WHERE NOT has_loss_leader) AS HUGEINT) = 0 THEN NULL ELSE ((2 * 100 * CAST(SUM(items_in_basket) FILTER (WHERE NOT has_loss_leader) AS HUGEINT) + CAST(COUNT(*) FILTER (WHERE NOT has_loss_leader) AS HUGEINT)) // (2 * CAST(COUNT(*) FILTER (WHERE NOT has_loss_leader) AS HUGEINT))) / 100.0 END) AS normal_session_items,
       (CASE WHEN CAST((COUNT(*) FILTER (WHERE has_loss_leader)) * 100 AS HUGEINT) = 0 THEN NULL ELSE ((2 * 100 * CAST(CAST((SUM(session_revenue) FILTER (WHERE has_loss_leader)) * 100 AS HUGEINT) AS HUGEINT) + CAST((COUNT(*) FILTER (WHERE has_loss_leader)) * 100 AS HUGEINT)) // (2 * CAST((COUNT(*) FILTER (WHERE has_loss_leader)) * 100 AS HUGEINT))) / 100.0 END) AS ll_session_revenue,
       (CASE WHEN CAST(COUNT(*) FILTER (WHERE has_loss_leader) AS HUGEINT) = 0 THEN NULL ELSE ((2 * 10000 * CAST(COUNT(*) FILTER (WHERE has_loss_leader AND items_in_basket = 1) AS HUGEINT) + CAST(COUNT(*) FILTER (WHERE has_loss_leader) AS HUGEINT)) // (2 * CAST(COUNT(*) FILTER (WHERE has_loss_leader) AS HUGEINT))) / 100.0 END) AS cherry_pick_rate,
       (CASE WHEN CAST(COUNT(*) FILTER (WHERE has_loss_leader) AS HUGEINT) = 0 THEN NULL ELSE ((2 * 10000 * CAST(COUNT(*) FILTER (WHERE has_loss_leader AND user_segment = 'Gold') AS HUGEINT) + CAST(COUNT(*) FILTER (WHERE has_loss_leader) AS HUGEINT)) // (2 * CAST(COUNT(*) FILTER (WHERE has_loss_leader) AS HUGEINT))) / 100.0 END) AS ll_gold_pct,
       (CASE WHEN CAST(COUNT(*) FILTER (WHERE has_loss_leader) AS HUGEINT) = 0 THEN NULL ELSE ((2 * 10000 * CAST(COUNT(*) FILTER (WHERE has_loss_leader AND user_segment = 'Silver') AS HUGEINT) + CAST(COUNT(*) FILTER (WHERE has_loss_leader) AS HUGEINT)) // (2 * CAST(COUNT(*) FILTER (WHERE has_loss_leader) AS HUGEINT))) / 100.0 END) AS ll_silver_pct,
       (CASE WHEN CAST(COUNT(*) FILTER (WHERE has_loss_leader) AS HUGEINT) = 0 THEN NULL ELSE ((2 * 10000 * CAST(COUNT(*) FILTER (WHERE has_loss_leader AND user_segment = 'Bronze') AS HUGEINT) + CAST(COUNT(*) FILTER (WHERE has_loss_leader) AS HUGEINT)) // (2 * CAST(COUNT(*) FILTER (WHERE has_loss_leader) AS HUGEINT))) / 100.0 END) AS ll_bronze_pct
FROM flagged GROUP BY week_start_date ORDER BY week_start_date
