-- Point-in-time table of customers at 2026-04-01 00:00 UTC: per hub key loaded by then,
-- the valid_from of the version of each satellite current then, NULL where none.
WITH
stage_customer AS (
  SELECT unhex(md5(CAST(custkey AS VARCHAR))) AS hk_customer,
         custkey AS cust_key,
         unhex(md5(CAST(nationkey AS VARCHAR))) AS hk_nation,
         name AS c_name,
         address AS c_address,
         phone AS c_phone,
         mktsegment AS c_mktsegment,
         comment AS c_comment,
         acctbal AS c_acctbal,
         unhex(md5(concat_ws('|', coalesce(name, ''), coalesce(address, ''), coalesce(phone, ''), coalesce(mktsegment, ''), coalesce(comment, '')))) AS hashdiff_main,
         unhex(md5(coalesce(CAST(CAST(acctbal AS DECIMAL(38,2)) AS VARCHAR), ''))) AS hashdiff_balance,
         extract_ts AS extract_ts,
         nationkey AS src_nationkey
  FROM raw_customer
),
kept_customer AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY hk_customer, extract_ts ORDER BY hashdiff_main ASC NULLS FIRST, hashdiff_balance ASC NULLS FIRST, src_nationkey ASC NULLS FIRST, cust_key ASC NULLS FIRST, hk_nation ASC NULLS FIRST, c_name ASC NULLS FIRST, c_address ASC NULLS FIRST, c_phone ASC NULLS FIRST, c_mktsegment ASC NULLS FIRST, c_comment ASC NULLS FIRST, c_acctbal ASC NULLS FIRST) AS rn
    FROM stage_customer WHERE hk_customer IS NOT NULL
  ) WHERE rn = 1
),
hub_customer AS (
  SELECT hk_customer, cust_key, min(extract_ts) AS load_dts, 'erp' AS record_source
  FROM stage_customer WHERE hk_customer IS NOT NULL GROUP BY hk_customer, cust_key
),
sat_customer AS (
  SELECT hk_customer, extract_ts AS load_dts, hd AS hashdiff, c_name, c_address, c_phone, c_mktsegment, c_comment, 'erp' AS record_source,
         extract_ts AS valid_from, TIMESTAMPTZ '9999-12-31 00:00:00+00' AS valid_to, false AS is_deleted
  FROM (SELECT *, hashdiff_main AS hd, lag(hashdiff_main) OVER (PARTITION BY hk_customer ORDER BY extract_ts) AS prev
        FROM kept_customer)
  WHERE prev IS NULL OR prev <> hd
),
sat_customer_balance AS (
  SELECT hk_customer, extract_ts AS load_dts, hd AS hashdiff, c_acctbal, 'erp' AS record_source,
         extract_ts AS valid_from, TIMESTAMPTZ '9999-12-31 00:00:00+00' AS valid_to, false AS is_deleted
  FROM (SELECT *, hashdiff_balance AS hd, lag(hashdiff_balance) OVER (PARTITION BY hk_customer ORDER BY extract_ts) AS prev
        FROM kept_customer)
  WHERE prev IS NULL OR prev <> hd
),
snap AS (
  SELECT TIMESTAMPTZ '2026-04-01 00:00:00+00' AS snapshot_ts
),
sat_customer_at AS (
  SELECT hk_customer, CASE WHEN arg_max(coalesce(NOT is_deleted, true), (valid_from, coalesce(NOT is_deleted, true))) THEN max(valid_from) END AS sat_customer_ldts
  FROM sat_customer, snap WHERE valid_from <= snapshot_ts GROUP BY hk_customer
),
sat_customer_balance_at AS (
  SELECT hk_customer, CASE WHEN arg_max(coalesce(NOT is_deleted, true), (valid_from, coalesce(NOT is_deleted, true))) THEN max(valid_from) END AS sat_customer_balance_ldts
  FROM sat_customer_balance, snap WHERE valid_from <= snapshot_ts GROUP BY hk_customer
)
SELECT h.hk_customer, h.cust_key, snap.snapshot_ts, sat_customer_at.sat_customer_ldts, sat_customer_balance_at.sat_customer_balance_ldts
FROM hub_customer h CROSS JOIN snap
LEFT JOIN sat_customer_at USING (hk_customer)
LEFT JOIN sat_customer_balance_at USING (hk_customer)
WHERE h.load_dts <= snap.snapshot_ts;
