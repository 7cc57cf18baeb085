-- Every raw row of raw_partsupp with its hash keys and fingerprints.
SELECT unhex(md5(CAST(partkey AS VARCHAR))) AS hk_part,
       unhex(md5(CAST(suppkey AS VARCHAR))) AS hk_supplier,
       unhex(md5(hex(unhex(md5(CAST(partkey AS VARCHAR)))) || '|' || hex(unhex(md5(CAST(suppkey AS VARCHAR)))))) AS hlk_part_supplier,
       availqty AS ps_availqty,
       supplycost AS ps_supplycost,
       comment AS ps_comment,
       unhex(md5(concat_ws('|', coalesce(CAST(availqty AS VARCHAR), ''), coalesce(CAST(CAST(supplycost AS DECIMAL(38,2)) AS VARCHAR), ''), coalesce(comment, '')))) AS hashdiff,
       extract_ts AS extract_ts
FROM raw_partsupp;
