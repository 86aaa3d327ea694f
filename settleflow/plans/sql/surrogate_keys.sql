-- One 64-bit id per distinct order id.
SELECT _id, SK(_id) AS id FROM (SELECT DISTINCT _id FROM order_docs)
