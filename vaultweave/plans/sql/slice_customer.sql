-- Raw customer rows reached from the orders of order date 2026-04-22.
WITH
s_raw_orders AS (
  SELECT * FROM raw_orders WHERE orderdate = DATE '2026-04-22'
),
s_raw_lineitem AS (
  SELECT * FROM raw_lineitem WHERE orderkey IN (SELECT orderkey FROM s_raw_orders)
),
s_raw_customer AS (
  SELECT * FROM raw_customer WHERE custkey IN (SELECT custkey FROM s_raw_orders)
),
s_raw_supplier AS (
  SELECT * FROM raw_supplier WHERE suppkey IN (SELECT suppkey FROM s_raw_lineitem)
),
s_raw_part AS (
  SELECT * FROM raw_part WHERE partkey IN (SELECT partkey FROM s_raw_lineitem)
),
s_raw_partsupp AS (
  SELECT * FROM raw_partsupp p WHERE EXISTS (SELECT 1 FROM s_raw_lineitem l WHERE l.partkey = p.partkey AND l.suppkey = p.suppkey)
),
s_raw_nation AS (
  SELECT * FROM raw_nation WHERE nationkey IN (SELECT nationkey FROM s_raw_customer) OR nationkey IN (SELECT nationkey FROM s_raw_supplier)
),
s_raw_region AS (
  SELECT * FROM raw_region WHERE regionkey IN (SELECT regionkey FROM s_raw_nation)
)
SELECT * FROM s_raw_customer;
