-- Duplicate keys and versions, repeated fingerprints and missing parents after a full load.
WITH
stage_region AS (
  SELECT unhex(md5(CAST(regionkey AS VARCHAR))) AS hk_region,
         regionkey AS region_key,
         name AS r_name,
         comment AS r_comment,
         unhex(md5(concat_ws('|', coalesce(name, ''), coalesce(comment, '')))) AS hashdiff,
         extract_ts AS extract_ts
  FROM raw_region
),
kept_region AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY hk_region, extract_ts ORDER BY hashdiff ASC NULLS FIRST, region_key ASC NULLS FIRST, r_name ASC NULLS FIRST, r_comment ASC NULLS FIRST) AS rn
    FROM stage_region WHERE hk_region IS NOT NULL
  ) WHERE rn = 1
),
stage_nation AS (
  SELECT unhex(md5(CAST(nationkey AS VARCHAR))) AS hk_nation,
         nationkey AS nation_key,
         unhex(md5(CAST(regionkey AS VARCHAR))) AS hk_region,
         name AS n_name,
         comment AS n_comment,
         unhex(md5(concat_ws('|', coalesce(name, ''), coalesce(comment, '')))) AS hashdiff,
         extract_ts AS extract_ts,
         regionkey AS src_regionkey
  FROM raw_nation
),
kept_nation AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY hk_nation, extract_ts ORDER BY hashdiff ASC NULLS FIRST, src_regionkey ASC NULLS FIRST, nation_key ASC NULLS FIRST, hk_region ASC NULLS FIRST, n_name ASC NULLS FIRST, n_comment ASC NULLS FIRST) AS rn
    FROM stage_nation WHERE hk_nation IS NOT NULL
  ) WHERE rn = 1
),
stage_customer AS (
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
         extract_ts AS extract_ts,
         nationkey AS src_nationkey
  FROM raw_customer
),
kept_customer AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY hk_customer, extract_ts ORDER BY hashdiff_main ASC NULLS FIRST, hashdiff_balance ASC NULLS FIRST, src_nationkey ASC NULLS FIRST, cust_key ASC NULLS FIRST, hk_nation ASC NULLS FIRST, c_name ASC NULLS FIRST, c_address ASC NULLS FIRST, c_phone ASC NULLS FIRST, c_mktsegment ASC NULLS FIRST, c_comment ASC NULLS FIRST, c_acctbal ASC NULLS FIRST) AS rn
    FROM stage_customer WHERE hk_customer IS NOT NULL
  ) WHERE rn = 1
),
stage_supplier AS (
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
         extract_ts AS extract_ts,
         nationkey AS src_nationkey
  FROM raw_supplier
),
kept_supplier AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY hk_supplier, extract_ts ORDER BY hashdiff_main ASC NULLS FIRST, hashdiff_balance ASC NULLS FIRST, src_nationkey ASC NULLS FIRST, supp_key ASC NULLS FIRST, hk_nation ASC NULLS FIRST, s_name ASC NULLS FIRST, s_address ASC NULLS FIRST, s_phone ASC NULLS FIRST, s_comment ASC NULLS FIRST, s_acctbal ASC NULLS FIRST) AS rn
    FROM stage_supplier WHERE hk_supplier IS NOT NULL
  ) WHERE rn = 1
),
stage_part AS (
  SELECT unhex(md5(CAST(partkey AS VARCHAR))) AS hk_part,
         partkey AS part_key,
         name AS p_name,
         mfgr AS p_mfgr,
         brand AS p_brand,
         type AS p_type,
         size AS p_size,
         container AS p_container,
         retailprice AS p_retailprice,
         comment AS p_comment,
         unhex(md5(concat_ws('|', coalesce(name, ''), coalesce(mfgr, ''), coalesce(brand, ''), coalesce(type, ''), coalesce(CAST(size AS VARCHAR), ''), coalesce(container, ''), coalesce(CAST(CAST(retailprice AS DECIMAL(38,2)) AS VARCHAR), ''), coalesce(comment, '')))) AS hashdiff,
         extract_ts AS extract_ts
  FROM raw_part
),
kept_part AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY hk_part, extract_ts ORDER BY hashdiff ASC NULLS FIRST, part_key ASC NULLS FIRST, p_name ASC NULLS FIRST, p_mfgr ASC NULLS FIRST, p_brand ASC NULLS FIRST, p_type ASC NULLS FIRST, p_size ASC NULLS FIRST, p_container ASC NULLS FIRST, p_retailprice ASC NULLS FIRST, p_comment ASC NULLS FIRST) AS rn
    FROM stage_part WHERE hk_part IS NOT NULL
  ) WHERE rn = 1
),
stage_order AS (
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
         extract_ts AS extract_ts,
         custkey AS src_custkey
  FROM raw_orders
),
kept_order AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY hk_order, extract_ts ORDER BY hashdiff_main ASC NULLS FIRST, hashdiff_status ASC NULLS FIRST, src_custkey ASC NULLS FIRST, order_key ASC NULLS FIRST, hk_customer ASC NULLS FIRST, o_totalprice ASC NULLS FIRST, o_orderdate ASC NULLS FIRST, o_orderpriority ASC NULLS FIRST, o_clerk ASC NULLS FIRST, o_shippriority ASC NULLS FIRST, o_comment ASC NULLS FIRST, o_orderstatus ASC NULLS FIRST) AS rn
    FROM stage_order WHERE hk_order IS NOT NULL
  ) WHERE rn = 1
),
stage_partsupp AS (
  SELECT unhex(md5(CAST(partkey AS VARCHAR))) AS hk_part,
         unhex(md5(CAST(suppkey AS VARCHAR))) AS hk_supplier,
         unhex(md5(hex(unhex(md5(CAST(partkey AS VARCHAR)))) || '|' || hex(unhex(md5(CAST(suppkey AS VARCHAR)))))) AS hlk_part_supplier,
         availqty AS ps_availqty,
         supplycost AS ps_supplycost,
         comment AS ps_comment,
         unhex(md5(concat_ws('|', coalesce(CAST(availqty AS VARCHAR), ''), coalesce(CAST(CAST(supplycost AS DECIMAL(38,2)) AS VARCHAR), ''), coalesce(comment, '')))) AS hashdiff,
         extract_ts AS extract_ts
  FROM raw_partsupp
),
kept_partsupp AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY hlk_part_supplier, extract_ts ORDER BY hashdiff ASC NULLS FIRST, hk_part ASC NULLS FIRST, hk_supplier ASC NULLS FIRST, ps_availqty ASC NULLS FIRST, ps_supplycost ASC NULLS FIRST, ps_comment ASC NULLS FIRST) AS rn
    FROM stage_partsupp WHERE hlk_part_supplier IS NOT NULL
  ) WHERE rn = 1
),
stage_lineitem AS (
  SELECT unhex(md5(CAST(orderkey AS VARCHAR))) AS hk_order,
         unhex(md5(hex(unhex(md5(CAST(partkey AS VARCHAR)))) || '|' || hex(unhex(md5(CAST(suppkey AS VARCHAR)))))) AS hlk_part_supplier,
         linenumber AS l_linenumber,
         unhex(md5(hex(unhex(md5(CAST(orderkey AS VARCHAR)))) || '|' || hex(unhex(md5(hex(unhex(md5(CAST(partkey AS VARCHAR)))) || '|' || hex(unhex(md5(CAST(suppkey AS VARCHAR))))))) || '|' || CAST(linenumber AS VARCHAR))) AS hlk_lineitem,
         quantity AS l_quantity,
         extendedprice AS l_extendedprice,
         discount AS l_discount,
         tax AS l_tax,
         returnflag AS l_returnflag,
         shipdate AS l_shipdate,
         commitdate AS l_commitdate,
         receiptdate AS l_receiptdate,
         shipinstruct AS l_shipinstruct,
         shipmode AS l_shipmode,
         comment AS l_comment,
         linestatus AS l_linestatus,
         unhex(md5(concat_ws('|', coalesce(CAST(CAST(quantity AS DECIMAL(38,2)) AS VARCHAR), ''), coalesce(CAST(CAST(extendedprice AS DECIMAL(38,2)) AS VARCHAR), ''), coalesce(CAST(CAST(discount AS DECIMAL(38,2)) AS VARCHAR), ''), coalesce(CAST(CAST(tax AS DECIMAL(38,2)) AS VARCHAR), ''), coalesce(returnflag, ''), coalesce(CAST(shipdate AS VARCHAR), ''), coalesce(CAST(commitdate AS VARCHAR), ''), coalesce(CAST(receiptdate AS VARCHAR), ''), coalesce(shipinstruct, ''), coalesce(shipmode, ''), coalesce(comment, '')))) AS hashdiff_main,
         unhex(md5(coalesce(linestatus, ''))) AS hashdiff_status,
         extract_ts AS extract_ts
  FROM raw_lineitem
),
kept_lineitem AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY hlk_lineitem, extract_ts ORDER BY hashdiff_main ASC NULLS FIRST, hashdiff_status ASC NULLS FIRST, hk_order ASC NULLS FIRST, hlk_part_supplier ASC NULLS FIRST, l_linenumber ASC NULLS FIRST, l_quantity ASC NULLS FIRST, l_extendedprice ASC NULLS FIRST, l_discount ASC NULLS FIRST, l_tax ASC NULLS FIRST, l_returnflag ASC NULLS FIRST, l_shipdate ASC NULLS FIRST, l_commitdate ASC NULLS FIRST, l_receiptdate ASC NULLS FIRST, l_shipinstruct ASC NULLS FIRST, l_shipmode ASC NULLS FIRST, l_comment ASC NULLS FIRST, l_linestatus ASC NULLS FIRST) AS rn
    FROM stage_lineitem WHERE hlk_lineitem IS NOT NULL
  ) WHERE rn = 1
),
hub_region AS (
  SELECT hk_region, region_key, min(extract_ts) AS load_dts, 'erp' AS record_source
  FROM stage_region WHERE hk_region IS NOT NULL GROUP BY hk_region, region_key
),
hub_nation AS (
  SELECT hk_nation, nation_key, min(extract_ts) AS load_dts, 'erp' AS record_source
  FROM stage_nation WHERE hk_nation IS NOT NULL GROUP BY hk_nation, nation_key
),
hub_customer AS (
  SELECT hk_customer, cust_key, min(extract_ts) AS load_dts, 'erp' AS record_source
  FROM stage_customer WHERE hk_customer IS NOT NULL GROUP BY hk_customer, cust_key
),
hub_supplier AS (
  SELECT hk_supplier, supp_key, min(extract_ts) AS load_dts, 'erp' AS record_source
  FROM stage_supplier WHERE hk_supplier IS NOT NULL GROUP BY hk_supplier, supp_key
),
hub_part AS (
  SELECT hk_part, part_key, min(extract_ts) AS load_dts, 'erp' AS record_source
  FROM stage_part WHERE hk_part IS NOT NULL GROUP BY hk_part, part_key
),
hub_order AS (
  SELECT hk_order, order_key, min(extract_ts) AS load_dts, 'erp' AS record_source
  FROM stage_order WHERE hk_order IS NOT NULL GROUP BY hk_order, order_key
),
lnk_nation_region AS (
  SELECT hlk_nation_region, hk_nation, hk_region, min(extract_ts) AS load_dts, 'erp' AS record_source
  FROM (SELECT unhex(md5(hex(hk_nation) || '|' || hex(hk_region))) AS hlk_nation_region, hk_nation, hk_region, extract_ts FROM kept_nation)
  WHERE hlk_nation_region IS NOT NULL GROUP BY hlk_nation_region, hk_nation, hk_region
),
lnk_customer_nation AS (
  SELECT hlk_customer_nation, hk_customer, hk_nation, min(extract_ts) AS load_dts, 'erp' AS record_source
  FROM (SELECT unhex(md5(hex(hk_customer) || '|' || hex(hk_nation))) AS hlk_customer_nation, hk_customer, hk_nation, extract_ts FROM kept_customer)
  WHERE hlk_customer_nation IS NOT NULL GROUP BY hlk_customer_nation, hk_customer, hk_nation
),
lnk_supplier_nation AS (
  SELECT hlk_supplier_nation, hk_supplier, hk_nation, min(extract_ts) AS load_dts, 'erp' AS record_source
  FROM (SELECT unhex(md5(hex(hk_supplier) || '|' || hex(hk_nation))) AS hlk_supplier_nation, hk_supplier, hk_nation, extract_ts FROM kept_supplier)
  WHERE hlk_supplier_nation IS NOT NULL GROUP BY hlk_supplier_nation, hk_supplier, hk_nation
),
lnk_order_customer AS (
  SELECT hlk_order_customer, hk_order, hk_customer, min(extract_ts) AS load_dts, 'erp' AS record_source
  FROM (SELECT unhex(md5(hex(hk_order) || '|' || hex(hk_customer))) AS hlk_order_customer, hk_order, hk_customer, extract_ts FROM kept_order)
  WHERE hlk_order_customer IS NOT NULL GROUP BY hlk_order_customer, hk_order, hk_customer
),
lnk_part_supplier AS (
  SELECT hlk_part_supplier, hk_part, hk_supplier, min(extract_ts) AS load_dts, 'erp' AS record_source
  FROM (SELECT hlk_part_supplier AS hlk_part_supplier, hk_part, hk_supplier, extract_ts FROM kept_partsupp)
  WHERE hlk_part_supplier IS NOT NULL GROUP BY hlk_part_supplier, hk_part, hk_supplier
),
lnk_lineitem AS (
  SELECT hlk_lineitem, hk_order, hlk_part_supplier, l_linenumber, min(extract_ts) AS load_dts, 'erp' AS record_source
  FROM (SELECT hlk_lineitem AS hlk_lineitem, hk_order, hlk_part_supplier, l_linenumber, extract_ts FROM kept_lineitem)
  WHERE hlk_lineitem IS NOT NULL GROUP BY hlk_lineitem, hk_order, hlk_part_supplier, l_linenumber
),
sat_region AS (
  SELECT hk_region, extract_ts AS load_dts, hd AS hashdiff, r_name, r_comment, 'erp' AS record_source,
         extract_ts AS valid_from, TIMESTAMPTZ '9999-12-31 00:00:00+00' AS valid_to, false AS is_deleted
  FROM (SELECT *, hashdiff AS hd, lag(hashdiff) OVER (PARTITION BY hk_region ORDER BY extract_ts) AS prev
        FROM kept_region)
  WHERE prev IS NULL OR prev <> hd
),
sat_nation AS (
  SELECT hk_nation, extract_ts AS load_dts, hd AS hashdiff, n_name, n_comment, 'erp' AS record_source,
         extract_ts AS valid_from, TIMESTAMPTZ '9999-12-31 00:00:00+00' AS valid_to, false AS is_deleted
  FROM (SELECT *, hashdiff AS hd, lag(hashdiff) OVER (PARTITION BY hk_nation ORDER BY extract_ts) AS prev
        FROM kept_nation)
  WHERE prev IS NULL OR prev <> hd
),
sat_customer AS (
  SELECT hk_customer, extract_ts AS load_dts, hd AS hashdiff, c_name, c_address, c_phone, c_mktsegment, c_comment, 'erp' AS record_source,
         extract_ts AS valid_from, TIMESTAMPTZ '9999-12-31 00:00:00+00' AS valid_to, false AS is_deleted
  FROM (SELECT *, hashdiff_main AS hd, lag(hashdiff_main) OVER (PARTITION BY hk_customer ORDER BY extract_ts) AS prev
        FROM kept_customer)
  WHERE prev IS NULL OR prev <> hd
),
sat_customer_balance AS (
  SELECT hk_customer, extract_ts AS load_dts, hd AS hashdiff, c_acctbal, 'erp' AS record_source,
         extract_ts AS valid_from, TIMESTAMPTZ '9999-12-31 00:00:00+00' AS valid_to, false AS is_deleted
  FROM (SELECT *, hashdiff_balance AS hd, lag(hashdiff_balance) OVER (PARTITION BY hk_customer ORDER BY extract_ts) AS prev
        FROM kept_customer)
  WHERE prev IS NULL OR prev <> hd
),
sat_supplier AS (
  SELECT hk_supplier, extract_ts AS load_dts, hd AS hashdiff, s_name, s_address, s_phone, s_comment, 'erp' AS record_source,
         extract_ts AS valid_from, TIMESTAMPTZ '9999-12-31 00:00:00+00' AS valid_to, false AS is_deleted
  FROM (SELECT *, hashdiff_main AS hd, lag(hashdiff_main) OVER (PARTITION BY hk_supplier ORDER BY extract_ts) AS prev
        FROM kept_supplier)
  WHERE prev IS NULL OR prev <> hd
),
sat_supplier_balance AS (
  SELECT hk_supplier, extract_ts AS load_dts, hd AS hashdiff, s_acctbal, 'erp' AS record_source,
         extract_ts AS valid_from, TIMESTAMPTZ '9999-12-31 00:00:00+00' AS valid_to, false AS is_deleted
  FROM (SELECT *, hashdiff_balance AS hd, lag(hashdiff_balance) OVER (PARTITION BY hk_supplier ORDER BY extract_ts) AS prev
        FROM kept_supplier)
  WHERE prev IS NULL OR prev <> hd
),
sat_part AS (
  SELECT hk_part, extract_ts AS load_dts, hd AS hashdiff, p_name, p_mfgr, p_brand, p_type, p_size, p_container, p_retailprice, p_comment, 'erp' AS record_source,
         extract_ts AS valid_from, TIMESTAMPTZ '9999-12-31 00:00:00+00' AS valid_to, false AS is_deleted
  FROM (SELECT *, hashdiff AS hd, lag(hashdiff) OVER (PARTITION BY hk_part ORDER BY extract_ts) AS prev
        FROM kept_part)
  WHERE prev IS NULL OR prev <> hd
),
sat_order AS (
  SELECT hk_order, extract_ts AS load_dts, hd AS hashdiff, o_totalprice, o_orderdate, o_orderpriority, o_clerk, o_shippriority, o_comment, 'erp' AS record_source,
         extract_ts AS valid_from, TIMESTAMPTZ '9999-12-31 00:00:00+00' AS valid_to, false AS is_deleted
  FROM (SELECT *, hashdiff_main AS hd, lag(hashdiff_main) OVER (PARTITION BY hk_order ORDER BY extract_ts) AS prev
        FROM kept_order)
  WHERE prev IS NULL OR prev <> hd
),
sat_order_status AS (
  SELECT hk_order, extract_ts AS load_dts, hd AS hashdiff, o_orderstatus, 'erp' AS record_source,
         extract_ts AS valid_from, TIMESTAMPTZ '9999-12-31 00:00:00+00' AS valid_to, false AS is_deleted
  FROM (SELECT *, hashdiff_status AS hd, lag(hashdiff_status) OVER (PARTITION BY hk_order ORDER BY extract_ts) AS prev
        FROM kept_order)
  WHERE prev IS NULL OR prev <> hd
),
sat_part_supplier AS (
  SELECT hlk_part_supplier, extract_ts AS load_dts, hd AS hashdiff, ps_availqty, ps_supplycost, ps_comment, 'erp' AS record_source,
         extract_ts AS valid_from, TIMESTAMPTZ '9999-12-31 00:00:00+00' AS valid_to, false AS is_deleted
  FROM (SELECT *, hashdiff AS hd, lag(hashdiff) OVER (PARTITION BY hlk_part_supplier ORDER BY extract_ts) AS prev
        FROM kept_partsupp)
  WHERE prev IS NULL OR prev <> hd
),
sat_lineitem AS (
  SELECT hlk_lineitem, extract_ts AS load_dts, hd AS hashdiff, l_quantity, l_extendedprice, l_discount, l_tax, l_returnflag, l_shipdate, l_commitdate, l_receiptdate, l_shipinstruct, l_shipmode, l_comment, 'erp' AS record_source,
         extract_ts AS valid_from, TIMESTAMPTZ '9999-12-31 00:00:00+00' AS valid_to, false AS is_deleted
  FROM (SELECT *, hashdiff_main AS hd, lag(hashdiff_main) OVER (PARTITION BY hlk_lineitem ORDER BY extract_ts) AS prev
        FROM kept_lineitem)
  WHERE prev IS NULL OR prev <> hd
),
sat_lineitem_status AS (
  SELECT hlk_lineitem, extract_ts AS load_dts, hd AS hashdiff, l_linestatus, 'erp' AS record_source,
         extract_ts AS valid_from, TIMESTAMPTZ '9999-12-31 00:00:00+00' AS valid_to, false AS is_deleted
  FROM (SELECT *, hashdiff_status AS hd, lag(hashdiff_status) OVER (PARTITION BY hlk_lineitem ORDER BY extract_ts) AS prev
        FROM kept_lineitem)
  WHERE prev IS NULL OR prev <> hd
)
SELECT 'duplicate_key' AS check_name, 'hub_region' AS table_name, '' AS detail, CAST(count(*) - count(DISTINCT hk_region) AS BIGINT) AS violations FROM hub_region
UNION ALL
SELECT 'duplicate_key' AS check_name, 'hub_nation' AS table_name, '' AS detail, CAST(count(*) - count(DISTINCT hk_nation) AS BIGINT) AS violations FROM hub_nation
UNION ALL
SELECT 'duplicate_key' AS check_name, 'hub_customer' AS table_name, '' AS detail, CAST(count(*) - count(DISTINCT hk_customer) AS BIGINT) AS violations FROM hub_customer
UNION ALL
SELECT 'duplicate_key' AS check_name, 'hub_supplier' AS table_name, '' AS detail, CAST(count(*) - count(DISTINCT hk_supplier) AS BIGINT) AS violations FROM hub_supplier
UNION ALL
SELECT 'duplicate_key' AS check_name, 'hub_part' AS table_name, '' AS detail, CAST(count(*) - count(DISTINCT hk_part) AS BIGINT) AS violations FROM hub_part
UNION ALL
SELECT 'duplicate_key' AS check_name, 'hub_order' AS table_name, '' AS detail, CAST(count(*) - count(DISTINCT hk_order) AS BIGINT) AS violations FROM hub_order
UNION ALL
SELECT 'duplicate_key' AS check_name, 'lnk_nation_region' AS table_name, '' AS detail, CAST(count(*) - count(DISTINCT hlk_nation_region) AS BIGINT) AS violations FROM lnk_nation_region
UNION ALL
SELECT 'duplicate_key' AS check_name, 'lnk_customer_nation' AS table_name, '' AS detail, CAST(count(*) - count(DISTINCT hlk_customer_nation) AS BIGINT) AS violations FROM lnk_customer_nation
UNION ALL
SELECT 'duplicate_key' AS check_name, 'lnk_supplier_nation' AS table_name, '' AS detail, CAST(count(*) - count(DISTINCT hlk_supplier_nation) AS BIGINT) AS violations FROM lnk_supplier_nation
UNION ALL
SELECT 'duplicate_key' AS check_name, 'lnk_order_customer' AS table_name, '' AS detail, CAST(count(*) - count(DISTINCT hlk_order_customer) AS BIGINT) AS violations FROM lnk_order_customer
UNION ALL
SELECT 'duplicate_key' AS check_name, 'lnk_part_supplier' AS table_name, '' AS detail, CAST(count(*) - count(DISTINCT hlk_part_supplier) AS BIGINT) AS violations FROM lnk_part_supplier
UNION ALL
SELECT 'duplicate_key' AS check_name, 'lnk_lineitem' AS table_name, '' AS detail, CAST(count(*) - count(DISTINCT hlk_lineitem) AS BIGINT) AS violations FROM lnk_lineitem
UNION ALL
SELECT 'duplicate_version', 'sat_region', '', CAST(count(*) - count(DISTINCT (hk_region, valid_from)) AS BIGINT) FROM sat_region
UNION ALL
SELECT 'repeated_hashdiff', 'sat_region', '', CAST(count(*) AS BIGINT) FROM (SELECT hashdiff, lag(hashdiff) OVER (PARTITION BY hk_region ORDER BY valid_from) AS prev FROM sat_region) WHERE prev = hashdiff
UNION ALL
SELECT 'duplicate_version', 'sat_nation', '', CAST(count(*) - count(DISTINCT (hk_nation, valid_from)) AS BIGINT) FROM sat_nation
UNION ALL
SELECT 'repeated_hashdiff', 'sat_nation', '', CAST(count(*) AS BIGINT) FROM (SELECT hashdiff, lag(hashdiff) OVER (PARTITION BY hk_nation ORDER BY valid_from) AS prev FROM sat_nation) WHERE prev = hashdiff
UNION ALL
SELECT 'duplicate_version', 'sat_customer', '', CAST(count(*) - count(DISTINCT (hk_customer, valid_from)) AS BIGINT) FROM sat_customer
UNION ALL
SELECT 'repeated_hashdiff', 'sat_customer', '', CAST(count(*) AS BIGINT) FROM (SELECT hashdiff, lag(hashdiff) OVER (PARTITION BY hk_customer ORDER BY valid_from) AS prev FROM sat_customer) WHERE prev = hashdiff
UNION ALL
SELECT 'duplicate_version', 'sat_customer_balance', '', CAST(count(*) - count(DISTINCT (hk_customer, valid_from)) AS BIGINT) FROM sat_customer_balance
UNION ALL
SELECT 'repeated_hashdiff', 'sat_customer_balance', '', CAST(count(*) AS BIGINT) FROM (SELECT hashdiff, lag(hashdiff) OVER (PARTITION BY hk_customer ORDER BY valid_from) AS prev FROM sat_customer_balance) WHERE prev = hashdiff
UNION ALL
SELECT 'duplicate_version', 'sat_supplier', '', CAST(count(*) - count(DISTINCT (hk_supplier, valid_from)) AS BIGINT) FROM sat_supplier
UNION ALL
SELECT 'repeated_hashdiff', 'sat_supplier', '', CAST(count(*) AS BIGINT) FROM (SELECT hashdiff, lag(hashdiff) OVER (PARTITION BY hk_supplier ORDER BY valid_from) AS prev FROM sat_supplier) WHERE prev = hashdiff
UNION ALL
SELECT 'duplicate_version', 'sat_supplier_balance', '', CAST(count(*) - count(DISTINCT (hk_supplier, valid_from)) AS BIGINT) FROM sat_supplier_balance
UNION ALL
SELECT 'repeated_hashdiff', 'sat_supplier_balance', '', CAST(count(*) AS BIGINT) FROM (SELECT hashdiff, lag(hashdiff) OVER (PARTITION BY hk_supplier ORDER BY valid_from) AS prev FROM sat_supplier_balance) WHERE prev = hashdiff
UNION ALL
SELECT 'duplicate_version', 'sat_part', '', CAST(count(*) - count(DISTINCT (hk_part, valid_from)) AS BIGINT) FROM sat_part
UNION ALL
SELECT 'repeated_hashdiff', 'sat_part', '', CAST(count(*) AS BIGINT) FROM (SELECT hashdiff, lag(hashdiff) OVER (PARTITION BY hk_part ORDER BY valid_from) AS prev FROM sat_part) WHERE prev = hashdiff
UNION ALL
SELECT 'duplicate_version', 'sat_order', '', CAST(count(*) - count(DISTINCT (hk_order, valid_from)) AS BIGINT) FROM sat_order
UNION ALL
SELECT 'repeated_hashdiff', 'sat_order', '', CAST(count(*) AS BIGINT) FROM (SELECT hashdiff, lag(hashdiff) OVER (PARTITION BY hk_order ORDER BY valid_from) AS prev FROM sat_order) WHERE prev = hashdiff
UNION ALL
SELECT 'duplicate_version', 'sat_order_status', '', CAST(count(*) - count(DISTINCT (hk_order, valid_from)) AS BIGINT) FROM sat_order_status
UNION ALL
SELECT 'repeated_hashdiff', 'sat_order_status', '', CAST(count(*) AS BIGINT) FROM (SELECT hashdiff, lag(hashdiff) OVER (PARTITION BY hk_order ORDER BY valid_from) AS prev FROM sat_order_status) WHERE prev = hashdiff
UNION ALL
SELECT 'duplicate_version', 'sat_part_supplier', '', CAST(count(*) - count(DISTINCT (hlk_part_supplier, valid_from)) AS BIGINT) FROM sat_part_supplier
UNION ALL
SELECT 'repeated_hashdiff', 'sat_part_supplier', '', CAST(count(*) AS BIGINT) FROM (SELECT hashdiff, lag(hashdiff) OVER (PARTITION BY hlk_part_supplier ORDER BY valid_from) AS prev FROM sat_part_supplier) WHERE prev = hashdiff
UNION ALL
SELECT 'duplicate_version', 'sat_lineitem', '', CAST(count(*) - count(DISTINCT (hlk_lineitem, valid_from)) AS BIGINT) FROM sat_lineitem
UNION ALL
SELECT 'repeated_hashdiff', 'sat_lineitem', '', CAST(count(*) AS BIGINT) FROM (SELECT hashdiff, lag(hashdiff) OVER (PARTITION BY hlk_lineitem ORDER BY valid_from) AS prev FROM sat_lineitem) WHERE prev = hashdiff
UNION ALL
SELECT 'duplicate_version', 'sat_lineitem_status', '', CAST(count(*) - count(DISTINCT (hlk_lineitem, valid_from)) AS BIGINT) FROM sat_lineitem_status
UNION ALL
SELECT 'repeated_hashdiff', 'sat_lineitem_status', '', CAST(count(*) AS BIGINT) FROM (SELECT hashdiff, lag(hashdiff) OVER (PARTITION BY hlk_lineitem ORDER BY valid_from) AS prev FROM sat_lineitem_status) WHERE prev = hashdiff
UNION ALL
SELECT 'missing_parent', 'lnk_nation_region', 'hk_nation', CAST(count(*) AS BIGINT) FROM lnk_nation_region WHERE hk_nation NOT IN (SELECT hk_nation FROM hub_nation)
UNION ALL
SELECT 'missing_parent', 'lnk_nation_region', 'hk_region', CAST(count(*) AS BIGINT) FROM lnk_nation_region WHERE hk_region NOT IN (SELECT hk_region FROM hub_region)
UNION ALL
SELECT 'missing_parent', 'lnk_customer_nation', 'hk_customer', CAST(count(*) AS BIGINT) FROM lnk_customer_nation WHERE hk_customer NOT IN (SELECT hk_customer FROM hub_customer)
UNION ALL
SELECT 'missing_parent', 'lnk_customer_nation', 'hk_nation', CAST(count(*) AS BIGINT) FROM lnk_customer_nation WHERE hk_nation NOT IN (SELECT hk_nation FROM hub_nation)
UNION ALL
SELECT 'missing_parent', 'lnk_supplier_nation', 'hk_supplier', CAST(count(*) AS BIGINT) FROM lnk_supplier_nation WHERE hk_supplier NOT IN (SELECT hk_supplier FROM hub_supplier)
UNION ALL
SELECT 'missing_parent', 'lnk_supplier_nation', 'hk_nation', CAST(count(*) AS BIGINT) FROM lnk_supplier_nation WHERE hk_nation NOT IN (SELECT hk_nation FROM hub_nation)
UNION ALL
SELECT 'missing_parent', 'lnk_order_customer', 'hk_order', CAST(count(*) AS BIGINT) FROM lnk_order_customer WHERE hk_order NOT IN (SELECT hk_order FROM hub_order)
UNION ALL
SELECT 'missing_parent', 'lnk_order_customer', 'hk_customer', CAST(count(*) AS BIGINT) FROM lnk_order_customer WHERE hk_customer NOT IN (SELECT hk_customer FROM hub_customer)
UNION ALL
SELECT 'missing_parent', 'lnk_part_supplier', 'hk_part', CAST(count(*) AS BIGINT) FROM lnk_part_supplier WHERE hk_part NOT IN (SELECT hk_part FROM hub_part)
UNION ALL
SELECT 'missing_parent', 'lnk_part_supplier', 'hk_supplier', CAST(count(*) AS BIGINT) FROM lnk_part_supplier WHERE hk_supplier NOT IN (SELECT hk_supplier FROM hub_supplier)
UNION ALL
SELECT 'missing_parent', 'lnk_lineitem', 'hk_order', CAST(count(*) AS BIGINT) FROM lnk_lineitem WHERE hk_order NOT IN (SELECT hk_order FROM hub_order)
UNION ALL
SELECT 'missing_parent', 'lnk_lineitem', 'hlk_part_supplier', CAST(count(*) AS BIGINT) FROM lnk_lineitem WHERE hlk_part_supplier NOT IN (SELECT hlk_part_supplier FROM lnk_part_supplier)
UNION ALL
SELECT 'missing_hub', 'sat_region', '', CAST(count(DISTINCT hk_region) AS BIGINT) FROM sat_region WHERE hk_region NOT IN (SELECT hk_region FROM hub_region)
UNION ALL
SELECT 'missing_hub', 'sat_nation', '', CAST(count(DISTINCT hk_nation) AS BIGINT) FROM sat_nation WHERE hk_nation NOT IN (SELECT hk_nation FROM hub_nation)
UNION ALL
SELECT 'missing_hub', 'sat_customer', '', CAST(count(DISTINCT hk_customer) AS BIGINT) FROM sat_customer WHERE hk_customer NOT IN (SELECT hk_customer FROM hub_customer)
UNION ALL
SELECT 'missing_hub', 'sat_customer_balance', '', CAST(count(DISTINCT hk_customer) AS BIGINT) FROM sat_customer_balance WHERE hk_customer NOT IN (SELECT hk_customer FROM hub_customer)
UNION ALL
SELECT 'missing_hub', 'sat_supplier', '', CAST(count(DISTINCT hk_supplier) AS BIGINT) FROM sat_supplier WHERE hk_supplier NOT IN (SELECT hk_supplier FROM hub_supplier)
UNION ALL
SELECT 'missing_hub', 'sat_supplier_balance', '', CAST(count(DISTINCT hk_supplier) AS BIGINT) FROM sat_supplier_balance WHERE hk_supplier NOT IN (SELECT hk_supplier FROM hub_supplier)
UNION ALL
SELECT 'missing_hub', 'sat_part', '', CAST(count(DISTINCT hk_part) AS BIGINT) FROM sat_part WHERE hk_part NOT IN (SELECT hk_part FROM hub_part)
UNION ALL
SELECT 'missing_hub', 'sat_order', '', CAST(count(DISTINCT hk_order) AS BIGINT) FROM sat_order WHERE hk_order NOT IN (SELECT hk_order FROM hub_order)
UNION ALL
SELECT 'missing_hub', 'sat_order_status', '', CAST(count(DISTINCT hk_order) AS BIGINT) FROM sat_order_status WHERE hk_order NOT IN (SELECT hk_order FROM hub_order)
UNION ALL
SELECT 'missing_hub', 'sat_part_supplier', '', CAST(count(DISTINCT hlk_part_supplier) AS BIGINT) FROM sat_part_supplier WHERE hlk_part_supplier NOT IN (SELECT hlk_part_supplier FROM lnk_part_supplier)
UNION ALL
SELECT 'missing_hub', 'sat_lineitem', '', CAST(count(DISTINCT hlk_lineitem) AS BIGINT) FROM sat_lineitem WHERE hlk_lineitem NOT IN (SELECT hlk_lineitem FROM lnk_lineitem)
UNION ALL
SELECT 'missing_hub', 'sat_lineitem_status', '', CAST(count(DISTINCT hlk_lineitem) AS BIGINT) FROM sat_lineitem_status WHERE hlk_lineitem NOT IN (SELECT hlk_lineitem FROM lnk_lineitem);
