-- Order rows with the hash keys of the order and of its customer.
SELECT orderkey, custkey, extract_ts, unhex(md5(CAST(orderkey AS VARCHAR))) AS hk_order, unhex(md5(CAST(custkey AS VARCHAR))) AS hk_customer FROM raw_orders;
