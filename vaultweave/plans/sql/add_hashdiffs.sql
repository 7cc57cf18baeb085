-- Customer rows with the fingerprint of stable attributes and of the balance.
SELECT custkey, extract_ts,
       unhex(md5(concat_ws('|', coalesce(name, ''), coalesce(address, ''), coalesce(phone, ''), coalesce(mktsegment, ''), coalesce(comment, '')))) AS hashdiff_main,
       unhex(md5(coalesce(CAST(CAST(acctbal AS DECIMAL(38,2)) AS VARCHAR), ''))) AS hashdiff_balance
FROM raw_customer;
