-- Officers' rounds: tickets written less than 30 minutes after the one before.
WITH written AS (
  SELECT officer_id, written_at, summons_number
  FROM ticket_messages
  WHERE officer_id IS NOT NULL AND written_at IS NOT NULL AND summons_number IS NOT NULL
),
marked AS (
  SELECT *, coalesce(written_at >= lag(written_at) OVER w + INTERVAL 30 MINUTE, true) AS starts
  FROM written
  WINDOW w AS (PARTITION BY officer_id ORDER BY written_at)
),
numbered AS (
  SELECT *, sum(starts::INT) OVER (PARTITION BY officer_id ORDER BY written_at) AS round
  FROM marked
)
SELECT officer_id, min(written_at) AS started_at, max(written_at) AS ended_at, count(DISTINCT summons_number)::BIGINT AS tickets
FROM numbered
GROUP BY officer_id, round
