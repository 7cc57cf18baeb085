-- hub_order after loading every extract batch in ascending order into an empty vault.
WITH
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
hub_order AS (
  SELECT hk_order, order_key, min(extract_ts) AS load_dts, 'erp' AS record_source
  FROM stage_order WHERE hk_order IS NOT NULL GROUP BY hk_order, order_key
)
SELECT * FROM hub_order;
