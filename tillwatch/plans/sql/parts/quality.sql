-- The quality metrics per `subject` of `outcomes`, which hold `fraud`, `score` and `flagged`.
WITH placed AS (
    SELECT *,
           rank() OVER (PARTITION BY subject ORDER BY score)
               + (count(*) OVER (PARTITION BY subject, score) - 1) / 2 AS mean_rank,
           avg(fraud::INT) OVER (PARTITION BY subject ORDER BY score DESC) AS precision_here
    FROM outcomes
)
SELECT subject, count(*) AS n_transactions, count(*) FILTER (fraud) AS n_fraud,
       count(*) FILTER (flagged) AS n_flagged,
       (sum(mean_rank) FILTER (fraud) - n_fraud * (n_fraud + 1) / 2)
           / nullif(n_fraud * (n_transactions - n_fraud), 0) AS roc_auc,
       avg(precision_here) FILTER (fraud) AS average_precision,
       coalesce(avg(fraud::INT) FILTER (flagged), 0) AS precision_score,
       coalesce(avg(flagged::INT) FILTER (fraud), 0) AS recall_score,
       coalesce(2 * precision_score * recall_score / nullif(precision_score + recall_score, 0), 0)
           AS f1_score
FROM placed GROUP BY subject
