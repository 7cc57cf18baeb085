-- Point-in-time table of orders at 2026-04-01 00:00 UTC: per hub key loaded by then,
-- the valid_from of the version of each satellite current then, NULL where none.
WITH
stage_order AS (
  SELECT unhex(md5(CAST(orderkey AS VARCHAR))) AS hk_order,
         orderkey AS order_key,
         unhex(md5(CAST(custkey AS VARCHAR))) AS hk_customer,
         totalprice AS o_totalprice,
         orderdate AS o_orderdate,
         orderpriority AS o_orderpriority,
         clerk AS o_clerk,
         shippriority AS o_shippriority,
         comment AS o_comment,
         orderstatus AS o_orderstatus,
         unhex(md5(concat_ws('|', coalesce(CAST(CAST(totalprice AS DECIMAL(38,2)) AS VARCHAR), ''), coalesce(CAST(orderdate AS VARCHAR), ''), coalesce(orderpriority, ''), coalesce(clerk, ''), coalesce(CAST(shippriority AS VARCHAR), ''), coalesce(comment, '')))) AS hashdiff_main,
         unhex(md5(coalesce(orderstatus, ''))) AS hashdiff_status,
         extract_ts AS extract_ts,
         custkey AS src_custkey
  FROM raw_orders
),
kept_order AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY hk_order, extract_ts ORDER BY hashdiff_main ASC NULLS FIRST, hashdiff_status ASC NULLS FIRST, src_custkey ASC NULLS FIRST, order_key ASC NULLS FIRST, hk_customer ASC NULLS FIRST, o_totalprice ASC NULLS FIRST, o_orderdate ASC NULLS FIRST, o_orderpriority ASC NULLS FIRST, o_clerk ASC NULLS FIRST, o_shippriority ASC NULLS FIRST, o_comment ASC NULLS FIRST, o_orderstatus ASC NULLS FIRST) AS rn
    FROM stage_order WHERE hk_order IS NOT NULL
  ) WHERE rn = 1
),
hub_order AS (
  SELECT hk_order, order_key, min(extract_ts) AS load_dts, 'erp' AS record_source
  FROM stage_order WHERE hk_order IS NOT NULL GROUP BY hk_order, order_key
),
sat_order AS (
  SELECT hk_order, extract_ts AS load_dts, hd AS hashdiff, o_totalprice, o_orderdate, o_orderpriority, o_clerk, o_shippriority, o_comment, 'erp' AS record_source,
         extract_ts AS valid_from, TIMESTAMPTZ '9999-12-31 00:00:00+00' AS valid_to, false AS is_deleted
  FROM (SELECT *, hashdiff_main AS hd, lag(hashdiff_main) OVER (PARTITION BY hk_order ORDER BY extract_ts) AS prev
        FROM kept_order)
  WHERE prev IS NULL OR prev <> hd
),
sat_order_status AS (
  SELECT hk_order, extract_ts AS load_dts, hd AS hashdiff, o_orderstatus, 'erp' AS record_source,
         extract_ts AS valid_from, TIMESTAMPTZ '9999-12-31 00:00:00+00' AS valid_to, false AS is_deleted
  FROM (SELECT *, hashdiff_status AS hd, lag(hashdiff_status) OVER (PARTITION BY hk_order ORDER BY extract_ts) AS prev
        FROM kept_order)
  WHERE prev IS NULL OR prev <> hd
),
snap AS (
  SELECT TIMESTAMPTZ '2026-04-01 00:00:00+00' AS snapshot_ts
),
sat_order_at AS (
  SELECT hk_order, CASE WHEN arg_max(coalesce(NOT is_deleted, true), (valid_from, coalesce(NOT is_deleted, true))) THEN max(valid_from) END AS sat_order_ldts
  FROM sat_order, snap WHERE valid_from <= snapshot_ts GROUP BY hk_order
),
sat_order_status_at AS (
  SELECT hk_order, CASE WHEN arg_max(coalesce(NOT is_deleted, true), (valid_from, coalesce(NOT is_deleted, true))) THEN max(valid_from) END AS sat_order_status_ldts
  FROM sat_order_status, snap WHERE valid_from <= snapshot_ts GROUP BY hk_order
)
SELECT h.hk_order, h.order_key, snap.snapshot_ts, sat_order_at.sat_order_ldts, sat_order_status_at.sat_order_status_ldts
FROM hub_order h CROSS JOIN snap
LEFT JOIN sat_order_at USING (hk_order)
LEFT JOIN sat_order_status_at USING (hk_order)
WHERE h.load_dts <= snap.snapshot_ts;
