-- One raw_customer row per customer and batch, by the fixed keep rule.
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
)
SELECT cust_key AS custkey, src_nationkey AS nationkey, c_name AS name, c_address AS address, c_phone AS phone,
       c_mktsegment AS mktsegment, c_comment AS comment, c_acctbal AS acctbal, extract_ts
FROM kept_customer;
