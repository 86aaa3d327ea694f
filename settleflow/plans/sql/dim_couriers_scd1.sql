-- Courier dimension: every courier ever fetched with its latest name.
SELECT SK(_id) AS id, _id AS courier_id, name AS courier_name
FROM (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY fetched_at DESC, name DESC NULLS LAST) AS rn
      FROM courier_records)
WHERE rn = 1
