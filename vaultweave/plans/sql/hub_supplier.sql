-- hub_supplier after loading every extract batch in ascending order into an empty vault.
WITH
stage_supplier AS (
  SELECT unhex(md5(CAST(suppkey AS VARCHAR))) AS hk_supplier,
         suppkey AS supp_key,
         unhex(md5(CAST(nationkey AS VARCHAR))) AS hk_nation,
         name AS s_name,
         address AS s_address,
         phone AS s_phone,
         comment AS s_comment,
         acctbal AS s_acctbal,
         unhex(md5(concat_ws('|', coalesce(name, ''), coalesce(address, ''), coalesce(phone, ''), coalesce(comment, '')))) AS hashdiff_main,
         unhex(md5(coalesce(CAST(CAST(acctbal AS DECIMAL(38,2)) AS VARCHAR), ''))) AS hashdiff_balance,
         extract_ts AS extract_ts,
         nationkey AS src_nationkey
  FROM raw_supplier
),
kept_supplier AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY hk_supplier, extract_ts ORDER BY hashdiff_main ASC NULLS FIRST, hashdiff_balance ASC NULLS FIRST, src_nationkey ASC NULLS FIRST, supp_key ASC NULLS FIRST, hk_nation ASC NULLS FIRST, s_name ASC NULLS FIRST, s_address ASC NULLS FIRST, s_phone ASC NULLS FIRST, s_comment ASC NULLS FIRST, s_acctbal ASC NULLS FIRST) AS rn
    FROM stage_supplier WHERE hk_supplier IS NOT NULL
  ) WHERE rn = 1
),
hub_supplier AS (
  SELECT hk_supplier, supp_key, min(extract_ts) AS load_dts, 'erp' AS record_source
  FROM stage_supplier WHERE hk_supplier IS NOT NULL GROUP BY hk_supplier, supp_key
)
SELECT * FROM hub_supplier;
