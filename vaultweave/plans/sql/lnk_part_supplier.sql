-- lnk_part_supplier after loading every extract batch in ascending order into an empty vault.
WITH
stage_partsupp AS (
  SELECT unhex(md5(CAST(partkey AS VARCHAR))) AS hk_part,
         unhex(md5(CAST(suppkey AS VARCHAR))) AS hk_supplier,
         unhex(md5(hex(unhex(md5(CAST(partkey AS VARCHAR)))) || '|' || hex(unhex(md5(CAST(suppkey AS VARCHAR)))))) AS hlk_part_supplier,
         availqty AS ps_availqty,
         supplycost AS ps_supplycost,
         comment AS ps_comment,
         unhex(md5(concat_ws('|', coalesce(CAST(availqty AS VARCHAR), ''), coalesce(CAST(CAST(supplycost AS DECIMAL(38,2)) AS VARCHAR), ''), coalesce(comment, '')))) AS hashdiff,
         extract_ts AS extract_ts
  FROM raw_partsupp
),
kept_partsupp AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY hlk_part_supplier, extract_ts ORDER BY hashdiff ASC NULLS FIRST, hk_part ASC NULLS FIRST, hk_supplier ASC NULLS FIRST, ps_availqty ASC NULLS FIRST, ps_supplycost ASC NULLS FIRST, ps_comment ASC NULLS FIRST) AS rn
    FROM stage_partsupp WHERE hlk_part_supplier IS NOT NULL
  ) WHERE rn = 1
),
lnk_part_supplier AS (
  SELECT hlk_part_supplier, hk_part, hk_supplier, min(extract_ts) AS load_dts, 'erp' AS record_source
  FROM (SELECT hlk_part_supplier AS hlk_part_supplier, hk_part, hk_supplier, extract_ts FROM kept_partsupp)
  WHERE hlk_part_supplier IS NOT NULL GROUP BY hlk_part_supplier, hk_part, hk_supplier
)
SELECT * FROM lnk_part_supplier;
