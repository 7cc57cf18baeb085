-- hub_nation after loading every extract batch in ascending order into an empty vault.
WITH
stage_nation AS (
  SELECT unhex(md5(CAST(nationkey AS VARCHAR))) AS hk_nation,
         nationkey AS nation_key,
         unhex(md5(CAST(regionkey AS VARCHAR))) AS hk_region,
         name AS n_name,
         comment AS n_comment,
         unhex(md5(concat_ws('|', coalesce(name, ''), coalesce(comment, '')))) AS hashdiff,
         extract_ts AS extract_ts,
         regionkey AS src_regionkey
  FROM raw_nation
),
kept_nation AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY hk_nation, extract_ts ORDER BY hashdiff ASC NULLS FIRST, src_regionkey ASC NULLS FIRST, nation_key ASC NULLS FIRST, hk_region ASC NULLS FIRST, n_name ASC NULLS FIRST, n_comment ASC NULLS FIRST) AS rn
    FROM stage_nation WHERE hk_nation IS NOT NULL
  ) WHERE rn = 1
),
hub_nation AS (
  SELECT hk_nation, nation_key, min(extract_ts) AS load_dts, 'erp' AS record_source
  FROM stage_nation WHERE hk_nation IS NOT NULL GROUP BY hk_nation, nation_key
)
SELECT * FROM hub_nation;
