-- One run per distinct extract batch over all raw tables, in ascending order.
SELECT CAST(row_number() OVER (ORDER BY extract_ts) AS BIGINT) AS run_id, extract_ts AS load_ts,
       CAST(NULL AS DATE) AS load_date, TIMESTAMPTZ '9999-12-31 00:00:00+00' AS open_end, 'erp' AS src_name
FROM (
  SELECT extract_ts FROM raw_region
  UNION
  SELECT extract_ts FROM raw_nation
  UNION
  SELECT extract_ts FROM raw_customer
  UNION
  SELECT extract_ts FROM raw_supplier
  UNION
  SELECT extract_ts FROM raw_part
  UNION
  SELECT extract_ts FROM raw_partsupp
  UNION
  SELECT extract_ts FROM raw_orders
  UNION
  SELECT extract_ts FROM raw_lineitem
) WHERE extract_ts IS NOT NULL;
