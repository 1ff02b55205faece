SELECT user_id, recency, frequency, monetary, r_score, f_score, m_score, weighted_score, score_rank,
       user_segment
FROM tiers
