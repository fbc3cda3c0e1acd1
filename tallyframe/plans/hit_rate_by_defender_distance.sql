-- Made shots, attempts and hit rate per 2-ft closest-defender band, 10 ft and beyond in one band.
WITH counts AS (
  SELECT least(floor(close_def_dist / 2) * 2, 10)::INTEGER AS defender_band_ft,
         sum(CASE WHEN shot_result = 'made' THEN 1 ELSE 0 END)::BIGINT AS successes,
         count(*)::BIGINT AS attempts
  FROM shot_logs
  GROUP BY 1
)
SELECT defender_band_ft, successes, attempts,
       ((20000 * successes + attempts) // (2 * attempts))::DOUBLE / 10000 * 100 AS rate_pct
FROM counts
