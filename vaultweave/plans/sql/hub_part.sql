-- hub_part after loading every extract batch in ascending order into an empty vault.
WITH
stage_part AS (
  SELECT unhex(md5(CAST(partkey AS VARCHAR))) AS hk_part,
         partkey AS part_key,
         name AS p_name,
         mfgr AS p_mfgr,
         brand AS p_brand,
         type AS p_type,
         size AS p_size,
         container AS p_container,
         retailprice AS p_retailprice,
         comment AS p_comment,
         unhex(md5(concat_ws('|', coalesce(name, ''), coalesce(mfgr, ''), coalesce(brand, ''), coalesce(type, ''), coalesce(CAST(size AS VARCHAR), ''), coalesce(container, ''), coalesce(CAST(CAST(retailprice AS DECIMAL(38,2)) AS VARCHAR), ''), coalesce(comment, '')))) AS hashdiff,
         extract_ts AS extract_ts
  FROM raw_part
),
kept_part AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY hk_part, extract_ts ORDER BY hashdiff ASC NULLS FIRST, part_key ASC NULLS FIRST, p_name ASC NULLS FIRST, p_mfgr ASC NULLS FIRST, p_brand ASC NULLS FIRST, p_type ASC NULLS FIRST, p_size ASC NULLS FIRST, p_container ASC NULLS FIRST, p_retailprice ASC NULLS FIRST, p_comment ASC NULLS FIRST) AS rn
    FROM stage_part WHERE hk_part IS NOT NULL
  ) WHERE rn = 1
),
hub_part AS (
  SELECT hk_part, part_key, min(extract_ts) AS load_dts, 'erp' AS record_source
  FROM stage_part WHERE hk_part IS NOT NULL GROUP BY hk_part, part_key
)
SELECT * FROM hub_part;
