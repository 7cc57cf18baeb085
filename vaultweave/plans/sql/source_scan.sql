-- Declared columns of every raw table with their non-NULL counts.
SELECT 'raw_region' AS table_name, 'regionkey' AS column_name, 1 AS position, 'bigint' AS data_type, count(regionkey) AS non_null FROM raw_region
UNION ALL
SELECT 'raw_region' AS table_name, 'name' AS column_name, 2 AS position, 'string' AS data_type, count(name) AS non_null FROM raw_region
UNION ALL
SELECT 'raw_region' AS table_name, 'comment' AS column_name, 3 AS position, 'string' AS data_type, count(comment) AS non_null FROM raw_region
UNION ALL
SELECT 'raw_region' AS table_name, 'extract_ts' AS column_name, 4 AS position, 'timestamp' AS data_type, count(extract_ts) AS non_null FROM raw_region
UNION ALL
SELECT 'raw_nation' AS table_name, 'nationkey' AS column_name, 1 AS position, 'bigint' AS data_type, count(nationkey) AS non_null FROM raw_nation
UNION ALL
SELECT 'raw_nation' AS table_name, 'regionkey' AS column_name, 2 AS position, 'bigint' AS data_type, count(regionkey) AS non_null FROM raw_nation
UNION ALL
SELECT 'raw_nation' AS table_name, 'name' AS column_name, 3 AS position, 'string' AS data_type, count(name) AS non_null FROM raw_nation
UNION ALL
SELECT 'raw_nation' AS table_name, 'comment' AS column_name, 4 AS position, 'string' AS data_type, count(comment) AS non_null FROM raw_nation
UNION ALL
SELECT 'raw_nation' AS table_name, 'extract_ts' AS column_name, 5 AS position, 'timestamp' AS data_type, count(extract_ts) AS non_null FROM raw_nation
UNION ALL
SELECT 'raw_customer' AS table_name, 'custkey' AS column_name, 1 AS position, 'bigint' AS data_type, count(custkey) AS non_null FROM raw_customer
UNION ALL
SELECT 'raw_customer' AS table_name, 'nationkey' AS column_name, 2 AS position, 'bigint' AS data_type, count(nationkey) AS non_null FROM raw_customer
UNION ALL
SELECT 'raw_customer' AS table_name, 'name' AS column_name, 3 AS position, 'string' AS data_type, count(name) AS non_null FROM raw_customer
UNION ALL
SELECT 'raw_customer' AS table_name, 'address' AS column_name, 4 AS position, 'string' AS data_type, count(address) AS non_null FROM raw_customer
UNION ALL
SELECT 'raw_customer' AS table_name, 'phone' AS column_name, 5 AS position, 'string' AS data_type, count(phone) AS non_null FROM raw_customer
UNION ALL
SELECT 'raw_customer' AS table_name, 'mktsegment' AS column_name, 6 AS position, 'string' AS data_type, count(mktsegment) AS non_null FROM raw_customer
UNION ALL
SELECT 'raw_customer' AS table_name, 'comment' AS column_name, 7 AS position, 'string' AS data_type, count(comment) AS non_null FROM raw_customer
UNION ALL
SELECT 'raw_customer' AS table_name, 'acctbal' AS column_name, 8 AS position, 'double' AS data_type, count(acctbal) AS non_null FROM raw_customer
UNION ALL
SELECT 'raw_customer' AS table_name, 'extract_ts' AS column_name, 9 AS position, 'timestamp' AS data_type, count(extract_ts) AS non_null FROM raw_customer
UNION ALL
SELECT 'raw_supplier' AS table_name, 'suppkey' AS column_name, 1 AS position, 'bigint' AS data_type, count(suppkey) AS non_null FROM raw_supplier
UNION ALL
SELECT 'raw_supplier' AS table_name, 'nationkey' AS column_name, 2 AS position, 'bigint' AS data_type, count(nationkey) AS non_null FROM raw_supplier
UNION ALL
SELECT 'raw_supplier' AS table_name, 'name' AS column_name, 3 AS position, 'string' AS data_type, count(name) AS non_null FROM raw_supplier
UNION ALL
SELECT 'raw_supplier' AS table_name, 'address' AS column_name, 4 AS position, 'string' AS data_type, count(address) AS non_null FROM raw_supplier
UNION ALL
SELECT 'raw_supplier' AS table_name, 'phone' AS column_name, 5 AS position, 'string' AS data_type, count(phone) AS non_null FROM raw_supplier
UNION ALL
SELECT 'raw_supplier' AS table_name, 'comment' AS column_name, 6 AS position, 'string' AS data_type, count(comment) AS non_null FROM raw_supplier
UNION ALL
SELECT 'raw_supplier' AS table_name, 'acctbal' AS column_name, 7 AS position, 'double' AS data_type, count(acctbal) AS non_null FROM raw_supplier
UNION ALL
SELECT 'raw_supplier' AS table_name, 'extract_ts' AS column_name, 8 AS position, 'timestamp' AS data_type, count(extract_ts) AS non_null FROM raw_supplier
UNION ALL
SELECT 'raw_part' AS table_name, 'partkey' AS column_name, 1 AS position, 'bigint' AS data_type, count(partkey) AS non_null FROM raw_part
UNION ALL
SELECT 'raw_part' AS table_name, 'name' AS column_name, 2 AS position, 'string' AS data_type, count(name) AS non_null FROM raw_part
UNION ALL
SELECT 'raw_part' AS table_name, 'mfgr' AS column_name, 3 AS position, 'string' AS data_type, count(mfgr) AS non_null FROM raw_part
UNION ALL
SELECT 'raw_part' AS table_name, 'brand' AS column_name, 4 AS position, 'string' AS data_type, count(brand) AS non_null FROM raw_part
UNION ALL
SELECT 'raw_part' AS table_name, 'type' AS column_name, 5 AS position, 'string' AS data_type, count(type) AS non_null FROM raw_part
UNION ALL
SELECT 'raw_part' AS table_name, 'size' AS column_name, 6 AS position, 'int' AS data_type, count(size) AS non_null FROM raw_part
UNION ALL
SELECT 'raw_part' AS table_name, 'container' AS column_name, 7 AS position, 'string' AS data_type, count(container) AS non_null FROM raw_part
UNION ALL
SELECT 'raw_part' AS table_name, 'retailprice' AS column_name, 8 AS position, 'double' AS data_type, count(retailprice) AS non_null FROM raw_part
UNION ALL
SELECT 'raw_part' AS table_name, 'comment' AS column_name, 9 AS position, 'string' AS data_type, count(comment) AS non_null FROM raw_part
UNION ALL
SELECT 'raw_part' AS table_name, 'extract_ts' AS column_name, 10 AS position, 'timestamp' AS data_type, count(extract_ts) AS non_null FROM raw_part
UNION ALL
SELECT 'raw_partsupp' AS table_name, 'partkey' AS column_name, 1 AS position, 'bigint' AS data_type, count(partkey) AS non_null FROM raw_partsupp
UNION ALL
SELECT 'raw_partsupp' AS table_name, 'suppkey' AS column_name, 2 AS position, 'bigint' AS data_type, count(suppkey) AS non_null FROM raw_partsupp
UNION ALL
SELECT 'raw_partsupp' AS table_name, 'availqty' AS column_name, 3 AS position, 'int' AS data_type, count(availqty) AS non_null FROM raw_partsupp
UNION ALL
SELECT 'raw_partsupp' AS table_name, 'supplycost' AS column_name, 4 AS position, 'double' AS data_type, count(supplycost) AS non_null FROM raw_partsupp
UNION ALL
SELECT 'raw_partsupp' AS table_name, 'comment' AS column_name, 5 AS position, 'string' AS data_type, count(comment) AS non_null FROM raw_partsupp
UNION ALL
SELECT 'raw_partsupp' AS table_name, 'extract_ts' AS column_name, 6 AS position, 'timestamp' AS data_type, count(extract_ts) AS non_null FROM raw_partsupp
UNION ALL
SELECT 'raw_orders' AS table_name, 'orderkey' AS column_name, 1 AS position, 'bigint' AS data_type, count(orderkey) AS non_null FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'custkey' AS column_name, 2 AS position, 'bigint' AS data_type, count(custkey) AS non_null FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'orderstatus' AS column_name, 3 AS position, 'string' AS data_type, count(orderstatus) AS non_null FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'totalprice' AS column_name, 4 AS position, 'double' AS data_type, count(totalprice) AS non_null FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'orderdate' AS column_name, 5 AS position, 'date' AS data_type, count(orderdate) AS non_null FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'orderpriority' AS column_name, 6 AS position, 'string' AS data_type, count(orderpriority) AS non_null FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'clerk' AS column_name, 7 AS position, 'string' AS data_type, count(clerk) AS non_null FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'shippriority' AS column_name, 8 AS position, 'int' AS data_type, count(shippriority) AS non_null FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'comment' AS column_name, 9 AS position, 'string' AS data_type, count(comment) AS non_null FROM raw_orders
UNION ALL
SELECT 'raw_orders' AS table_name, 'extract_ts' AS column_name, 10 AS position, 'timestamp' AS data_type, count(extract_ts) AS non_null FROM raw_orders
UNION ALL
SELECT 'raw_lineitem' AS table_name, 'orderkey' AS column_name, 1 AS position, 'bigint' AS data_type, count(orderkey) AS non_null FROM raw_lineitem
UNION ALL
SELECT 'raw_lineitem' AS table_name, 'partkey' AS column_name, 2 AS position, 'bigint' AS data_type, count(partkey) AS non_null FROM raw_lineitem
UNION ALL
SELECT 'raw_lineitem' AS table_name, 'suppkey' AS column_name, 3 AS position, 'bigint' AS data_type, count(suppkey) AS non_null FROM raw_lineitem
UNION ALL
SELECT 'raw_lineitem' AS table_name, 'linenumber' AS column_name, 4 AS position, 'int' AS data_type, count(linenumber) AS non_null FROM raw_lineitem
UNION ALL
SELECT 'raw_lineitem' AS table_name, 'quantity' AS column_name, 5 AS position, 'double' AS data_type, count(quantity) AS non_null FROM raw_lineitem
UNION ALL
SELECT 'raw_lineitem' AS table_name, 'extendedprice' AS column_name, 6 AS position, 'double' AS data_type, count(extendedprice) AS non_null FROM raw_lineitem
UNION ALL
SELECT 'raw_lineitem' AS table_name, 'discount' AS column_name, 7 AS position, 'double' AS data_type, count(discount) AS non_null FROM raw_lineitem
UNION ALL
SELECT 'raw_lineitem' AS table_name, 'tax' AS column_name, 8 AS position, 'double' AS data_type, count(tax) AS non_null FROM raw_lineitem
UNION ALL
SELECT 'raw_lineitem' AS table_name, 'returnflag' AS column_name, 9 AS position, 'string' AS data_type, count(returnflag) AS non_null FROM raw_lineitem
UNION ALL
SELECT 'raw_lineitem' AS table_name, 'linestatus' AS column_name, 10 AS position, 'string' AS data_type, count(linestatus) AS non_null FROM raw_lineitem
UNION ALL
SELECT 'raw_lineitem' AS table_name, 'shipdate' AS column_name, 11 AS position, 'date' AS data_type, count(shipdate) AS non_null FROM raw_lineitem
UNION ALL
SELECT 'raw_lineitem' AS table_name, 'commitdate' AS column_name, 12 AS position, 'date' AS data_type, count(commitdate) AS non_null FROM raw_lineitem
UNION ALL
SELECT 'raw_lineitem' AS table_name, 'receiptdate' AS column_name, 13 AS position, 'date' AS data_type, count(receiptdate) AS non_null FROM raw_lineitem
UNION ALL
SELECT 'raw_lineitem' AS table_name, 'shipinstruct' AS column_name, 14 AS position, 'string' AS data_type, count(shipinstruct) AS non_null FROM raw_lineitem
UNION ALL
SELECT 'raw_lineitem' AS table_name, 'shipmode' AS column_name, 15 AS position, 'string' AS data_type, count(shipmode) AS non_null FROM raw_lineitem
UNION ALL
SELECT 'raw_lineitem' AS table_name, 'comment' AS column_name, 16 AS position, 'string' AS data_type, count(comment) AS non_null FROM raw_lineitem
UNION ALL
SELECT 'raw_lineitem' AS table_name, 'extract_ts' AS column_name, 17 AS position, 'timestamp' AS data_type, count(extract_ts) AS non_null FROM raw_lineitem;
