-- hub_region after loading every extract batch in ascending order into an empty vault.
WITH
stage_region AS (
  SELECT unhex(md5(CAST(regionkey AS VARCHAR))) AS hk_region,
         regionkey AS region_key,
         name AS r_name,
         comment AS r_comment,
         unhex(md5(concat_ws('|', coalesce(name, ''), coalesce(comment, '')))) AS hashdiff,
         extract_ts AS extract_ts
  FROM raw_region
),
kept_region AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY hk_region, extract_ts ORDER BY hashdiff ASC NULLS FIRST, region_key ASC NULLS FIRST, r_name ASC NULLS FIRST, r_comment ASC NULLS FIRST) AS rn
    FROM stage_region WHERE hk_region IS NOT NULL
  ) WHERE rn = 1
),
hub_region AS (
  SELECT hk_region, region_key, min(extract_ts) AS load_dts, 'erp' AS record_source
  FROM stage_region WHERE hk_region IS NOT NULL GROUP BY hk_region, region_key
)
SELECT * FROM hub_region;
