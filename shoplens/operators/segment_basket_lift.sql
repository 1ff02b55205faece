SELECT user_segment, CAST(nf AS BIGINT) AS flagged_baskets, CAST(nn AS BIGINT) AS normal_baskets,
       CASE WHEN nf > 0 AND nn > 0 THEN (CASE WHEN CAST(nf * i_n AS HUGEINT) = 0 THEN NULL ELSE ((2 * 100 * CAST(i_f * nn AS HUGEINT) + CAST(nf * i_n AS HUGEINT)) // (2 * CAST(nf * i_n AS HUGEINT))) / 100.0 END) END AS basket_lift,
       (CASE WHEN CAST(nf AS HUGEINT) = 0 THEN NULL ELSE ((2 * 10000 * CAST(one AS HUGEINT) + CAST(nf AS HUGEINT)) // (2 * CAST(nf AS HUGEINT))) / 100.0 END) AS cherry_pick_rate
FROM (SELECT user_segment,
             COUNT(*) FILTER (WHERE has_loss_leader) AS nf, COUNT(*) FILTER (WHERE NOT has_loss_leader) AS nn,
             COALESCE(SUM(items_in_basket) FILTER (WHERE has_loss_leader), 0) AS i_f,
             COALESCE(SUM(items_in_basket) FILTER (WHERE NOT has_loss_leader), 0) AS i_n,
             COUNT(*) FILTER (WHERE has_loss_leader AND items_in_basket = 1) AS one
      FROM flagged GROUP BY user_segment)
