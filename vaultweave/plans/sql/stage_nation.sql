-- Every raw row of raw_nation with its hash keys and fingerprints.
SELECT unhex(md5(CAST(nationkey AS VARCHAR))) AS hk_nation,
       nationkey AS nation_key,
       unhex(md5(CAST(regionkey AS VARCHAR))) AS hk_region,
       name AS n_name,
       comment AS n_comment,
       unhex(md5(concat_ws('|', coalesce(name, ''), coalesce(comment, '')))) AS hashdiff,
       extract_ts AS extract_ts
FROM raw_nation;
