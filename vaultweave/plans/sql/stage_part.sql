-- Every raw row of raw_part with its hash keys and fingerprints.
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
FROM raw_part;
