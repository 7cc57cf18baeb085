-- Every raw row of raw_supplier with its hash keys and fingerprints.
SELECT unhex(md5(CAST(suppkey AS VARCHAR))) AS hk_supplier,
       suppkey AS supp_key,
       unhex(md5(CAST(nationkey AS VARCHAR))) AS hk_nation,
       name AS s_name,
       address AS s_address,
       phone AS s_phone,
       comment AS s_comment,
       acctbal AS s_acctbal,
       unhex(md5(concat_ws('|', coalesce(name, ''), coalesce(address, ''), coalesce(phone, ''), coalesce(comment, '')))) AS hashdiff_main,
       unhex(md5(coalesce(CAST(CAST(acctbal AS DECIMAL(38,2)) AS VARCHAR), ''))) AS hashdiff_balance,
       extract_ts AS extract_ts
FROM raw_supplier;
