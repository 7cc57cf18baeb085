-- Every raw row of raw_orders with its hash keys and fingerprints.
SELECT unhex(md5(CAST(orderkey AS VARCHAR))) AS hk_order,
       orderkey AS order_key,
       unhex(md5(CAST(custkey AS VARCHAR))) AS hk_customer,
       totalprice AS o_totalprice,
       orderdate AS o_orderdate,
       orderpriority AS o_orderpriority,
       clerk AS o_clerk,
       shippriority AS o_shippriority,
       comment AS o_comment,
       orderstatus AS o_orderstatus,
       unhex(md5(concat_ws('|', coalesce(CAST(CAST(totalprice AS DECIMAL(38,2)) AS VARCHAR), ''), coalesce(CAST(orderdate AS VARCHAR), ''), coalesce(orderpriority, ''), coalesce(clerk, ''), coalesce(CAST(shippriority AS VARCHAR), ''), coalesce(comment, '')))) AS hashdiff_main,
       unhex(md5(coalesce(orderstatus, ''))) AS hashdiff_status,
       extract_ts AS extract_ts
FROM raw_orders;
