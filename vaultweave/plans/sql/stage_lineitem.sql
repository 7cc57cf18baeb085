-- Every raw row of raw_lineitem with its hash keys and fingerprints.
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
FROM raw_lineitem;
