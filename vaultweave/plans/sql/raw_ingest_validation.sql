-- Rows, NULL-key rows, exact repeats and conflicting keys per raw table.
SELECT 'raw_region' AS table_name,
       (SELECT count(*) FROM raw_region) AS rows_read,
       (SELECT count(*) FROM raw_region WHERE regionkey IS NULL) AS null_key_rows,
       (SELECT count(*) FROM raw_region) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_region)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT regionkey, extract_ts FROM (SELECT DISTINCT * FROM raw_region) WHERE regionkey IS NOT NULL
                              GROUP BY regionkey, extract_ts HAVING count(*) >= 2)) AS conflicting_keys
UNION ALL
SELECT 'raw_nation' AS table_name,
       (SELECT count(*) FROM raw_nation) AS rows_read,
       (SELECT count(*) FROM raw_nation WHERE nationkey IS NULL) AS null_key_rows,
       (SELECT count(*) FROM raw_nation) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_nation)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT nationkey, extract_ts FROM (SELECT DISTINCT * FROM raw_nation) WHERE nationkey IS NOT NULL
                              GROUP BY nationkey, extract_ts HAVING count(*) >= 2)) AS conflicting_keys
UNION ALL
SELECT 'raw_customer' AS table_name,
       (SELECT count(*) FROM raw_customer) AS rows_read,
       (SELECT count(*) FROM raw_customer WHERE custkey IS NULL) AS null_key_rows,
       (SELECT count(*) FROM raw_customer) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_customer)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT custkey, extract_ts FROM (SELECT DISTINCT * FROM raw_customer) WHERE custkey IS NOT NULL
                              GROUP BY custkey, extract_ts HAVING count(*) >= 2)) AS conflicting_keys
UNION ALL
SELECT 'raw_supplier' AS table_name,
       (SELECT count(*) FROM raw_supplier) AS rows_read,
       (SELECT count(*) FROM raw_supplier WHERE suppkey IS NULL) AS null_key_rows,
       (SELECT count(*) FROM raw_supplier) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_supplier)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT suppkey, extract_ts FROM (SELECT DISTINCT * FROM raw_supplier) WHERE suppkey IS NOT NULL
                              GROUP BY suppkey, extract_ts HAVING count(*) >= 2)) AS conflicting_keys
UNION ALL
SELECT 'raw_part' AS table_name,
       (SELECT count(*) FROM raw_part) AS rows_read,
       (SELECT count(*) FROM raw_part WHERE partkey IS NULL) AS null_key_rows,
       (SELECT count(*) FROM raw_part) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_part)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT partkey, extract_ts FROM (SELECT DISTINCT * FROM raw_part) WHERE partkey IS NOT NULL
                              GROUP BY partkey, extract_ts HAVING count(*) >= 2)) AS conflicting_keys
UNION ALL
SELECT 'raw_partsupp' AS table_name,
       (SELECT count(*) FROM raw_partsupp) AS rows_read,
       (SELECT count(*) FROM raw_partsupp WHERE partkey IS NULL OR suppkey IS NULL) AS null_key_rows,
       (SELECT count(*) FROM raw_partsupp) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_partsupp)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT partkey, suppkey, extract_ts FROM (SELECT DISTINCT * FROM raw_partsupp) WHERE partkey IS NOT NULL AND suppkey IS NOT NULL
                              GROUP BY partkey, suppkey, extract_ts HAVING count(*) >= 2)) AS conflicting_keys
UNION ALL
SELECT 'raw_orders' AS table_name,
       (SELECT count(*) FROM raw_orders) AS rows_read,
       (SELECT count(*) FROM raw_orders WHERE orderkey IS NULL) AS null_key_rows,
       (SELECT count(*) FROM raw_orders) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_orders)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT orderkey, extract_ts FROM (SELECT DISTINCT * FROM raw_orders) WHERE orderkey IS NOT NULL
                              GROUP BY orderkey, extract_ts HAVING count(*) >= 2)) AS conflicting_keys
UNION ALL
SELECT 'raw_lineitem' AS table_name,
       (SELECT count(*) FROM raw_lineitem) AS rows_read,
       (SELECT count(*) FROM raw_lineitem WHERE orderkey IS NULL OR partkey IS NULL OR suppkey IS NULL OR linenumber IS NULL) AS null_key_rows,
       (SELECT count(*) FROM raw_lineitem) - (SELECT count(*) FROM (SELECT DISTINCT * FROM raw_lineitem)) AS repeated_rows,
       (SELECT count(*) FROM (SELECT orderkey, partkey, suppkey, linenumber, extract_ts FROM (SELECT DISTINCT * FROM raw_lineitem) WHERE orderkey IS NOT NULL AND partkey IS NOT NULL AND suppkey IS NOT NULL AND linenumber IS NOT NULL
                              GROUP BY orderkey, partkey, suppkey, linenumber, extract_ts HAVING count(*) >= 2)) AS conflicting_keys;
