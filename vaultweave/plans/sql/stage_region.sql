-- Every raw row of raw_region with its hash keys and fingerprints.
SELECT unhex(md5(CAST(regionkey AS VARCHAR))) AS hk_region,
       regionkey AS region_key,
       name AS r_name,
       comment AS r_comment,
       unhex(md5(concat_ws('|', coalesce(name, ''), coalesce(comment, '')))) AS hashdiff,
       extract_ts AS extract_ts
FROM raw_region;
