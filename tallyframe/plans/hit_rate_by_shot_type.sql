-- Made shots, attempts and hit rate per shot type.
WITH counts AS (
  SELECT pts_type, sum(CASE WHEN shot_result = 'made' THEN 1 ELSE 0 END)::BIGINT AS successes,
         count(*)::BIGINT AS attempts
  FROM shot_logs
  
  GROUP BY pts_type
)
SELECT pts_type, successes, attempts, ((20000 * successes + attempts) // (2 * attempts))::DOUBLE / 10000 * 100 AS rate_pct
FROM counts
