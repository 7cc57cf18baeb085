-- Line rows with hub keys, the part-supplier link key and the line link key.
SELECT orderkey, partkey, suppkey, linenumber, extract_ts, hk_order, hk_part, hk_supplier, hlk_part_supplier,
       unhex(md5(hex(hk_order) || '|' || hex(hlk_part_supplier) || '|' || CAST(linenumber AS VARCHAR))) AS hlk_lineitem
FROM (SELECT *, unhex(md5(hex(hk_part) || '|' || hex(hk_supplier))) AS hlk_part_supplier FROM (
  SELECT orderkey, partkey, suppkey, linenumber, extract_ts, unhex(md5(CAST(orderkey AS VARCHAR))) AS hk_order, unhex(md5(CAST(partkey AS VARCHAR))) AS hk_part, unhex(md5(CAST(suppkey AS VARCHAR))) AS hk_supplier
  FROM raw_lineitem));
