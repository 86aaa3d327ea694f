-- Cursor history of the outbox load in batches of 50,000 ids, ending with the first empty batch.
WITH numbered AS (
  SELECT id, (row_number() OVER (ORDER BY id) - 1) // 50000 + 1 AS run_no FROM loyalty_outbox
), runs AS (
  SELECT run_no, max(id) AS hi, count(*) AS n FROM numbered GROUP BY run_no
), history AS (
  SELECT run_no, coalesce(lag(hi) OVER (ORDER BY run_no), -1) AS cursor_before, hi AS cursor_after, n FROM runs
  UNION ALL
  SELECT coalesce((SELECT max(run_no) FROM runs), 0) + 1, coalesce((SELECT max(id) FROM loyalty_outbox), -1),
         coalesce((SELECT max(id) FROM loyalty_outbox), -1), 0
)
SELECT CAST(run_no AS INTEGER) AS run_no, CAST(cursor_before AS BIGINT) AS cursor_before,
       CAST(cursor_after AS BIGINT) AS cursor_after, CAST(n AS BIGINT) AS batch_rows
FROM history
