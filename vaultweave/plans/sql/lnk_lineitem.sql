-- lnk_lineitem after loading every extract batch in ascending order into an empty vault.
WITH
stage_lineitem AS (
  SELECT unhex(md5(CAST(orderkey AS VARCHAR))) AS hk_order,
         unhex(md5(hex(unhex(md5(CAST(partkey AS VARCHAR)))) || '|' || hex(unhex(md5(CAST(suppkey AS VARCHAR)))))) AS hlk_part_supplier,
         linenumber AS l_linenumber,
         unhex(md5(hex(unhex(md5(CAST(orderkey AS VARCHAR)))) || '|' || hex(unhex(md5(hex(unhex(md5(CAST(partkey AS VARCHAR)))) || '|' || hex(unhex(md5(CAST(suppkey AS VARCHAR))))))) || '|' || CAST(linenumber AS VARCHAR))) AS hlk_lineitem,
         quantity AS l_quantity,
         extendedprice AS l_extendedprice,
         discount AS l_discount,
         tax AS l_tax,
         returnflag AS l_returnflag,
         shipdate AS l_shipdate,
         commitdate AS l_commitdate,
         receiptdate AS l_receiptdate,
         shipinstruct AS l_shipinstruct,
         shipmode AS l_shipmode,
         comment AS l_comment,
         linestatus AS l_linestatus,
         unhex(md5(concat_ws('|', coalesce(CAST(CAST(quantity AS DECIMAL(38,2)) AS VARCHAR), ''), coalesce(CAST(CAST(extendedprice AS DECIMAL(38,2)) AS VARCHAR), ''), coalesce(CAST(CAST(discount AS DECIMAL(38,2)) AS VARCHAR), ''), coalesce(CAST(CAST(tax AS DECIMAL(38,2)) AS VARCHAR), ''), coalesce(returnflag, ''), coalesce(CAST(shipdate AS VARCHAR), ''), coalesce(CAST(commitdate AS VARCHAR), ''), coalesce(CAST(receiptdate AS VARCHAR), ''), coalesce(shipinstruct, ''), coalesce(shipmode, ''), coalesce(comment, '')))) AS hashdiff_main,
         unhex(md5(coalesce(linestatus, ''))) AS hashdiff_status,
         extract_ts AS extract_ts
  FROM raw_lineitem
),
kept_lineitem AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY hlk_lineitem, extract_ts ORDER BY hashdiff_main ASC NULLS FIRST, hashdiff_status ASC NULLS FIRST, hk_order ASC NULLS FIRST, hlk_part_supplier ASC NULLS FIRST, l_linenumber ASC NULLS FIRST, l_quantity ASC NULLS FIRST, l_extendedprice ASC NULLS FIRST, l_discount ASC NULLS FIRST, l_tax ASC NULLS FIRST, l_returnflag ASC NULLS FIRST, l_shipdate ASC NULLS FIRST, l_commitdate ASC NULLS FIRST, l_receiptdate ASC NULLS FIRST, l_shipinstruct ASC NULLS FIRST, l_shipmode ASC NULLS FIRST, l_comment ASC NULLS FIRST, l_linestatus ASC NULLS FIRST) AS rn
    FROM stage_lineitem WHERE hlk_lineitem IS NOT NULL
  ) WHERE rn = 1
),
lnk_lineitem AS (
  SELECT hlk_lineitem, hk_order, hlk_part_supplier, l_linenumber, min(extract_ts) AS load_dts, 'erp' AS record_source
  FROM (SELECT hlk_lineitem AS hlk_lineitem, hk_order, hlk_part_supplier, l_linenumber, extract_ts FROM kept_lineitem)
  WHERE hlk_lineitem IS NOT NULL GROUP BY hlk_lineitem, hk_order, hlk_part_supplier, l_linenumber
)
SELECT * FROM lnk_lineitem;
