SELECT weighted_score, users, score_rank, user_segment,
       (CASE WHEN CAST(SUM(users) OVER () AS HUGEINT) = 0 THEN NULL ELSE ((2 * 10000 * CAST(SUM(users) OVER (ORDER BY weighted_score DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS HUGEINT) + CAST(SUM(users) OVER () AS HUGEINT)) // (2 * CAST(SUM(users) OVER () AS HUGEINT))) / 100.0 END) AS cumulative_users_pct
FROM (SELECT weighted_score, CAST(COUNT(*) AS BIGINT) AS users, MAX(score_rank) AS score_rank,
             MAX(user_segment) AS user_segment
      FROM tiers GROUP BY weighted_score)
ORDER BY weighted_score DESC
