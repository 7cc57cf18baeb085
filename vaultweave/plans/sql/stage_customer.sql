-- Every raw row of raw_customer with its hash keys and fingerprints.
SELECT unhex(md5(CAST(custkey AS VARCHAR))) AS hk_customer,
       custkey AS cust_key,
       unhex(md5(CAST(nationkey AS VARCHAR))) AS hk_nation,
       name AS c_name,
       address AS c_address,
       phone AS c_phone,
       mktsegment AS c_mktsegment,
       comment AS c_comment,
       acctbal AS c_acctbal,
       unhex(md5(concat_ws('|', coalesce(name, ''), coalesce(address, ''), coalesce(phone, ''), coalesce(mktsegment, ''), coalesce(comment, '')))) AS hashdiff_main,
       unhex(md5(coalesce(CAST(CAST(acctbal AS DECIMAL(38,2)) AS VARCHAR), ''))) AS hashdiff_balance,
       extract_ts AS extract_ts
FROM raw_customer;
