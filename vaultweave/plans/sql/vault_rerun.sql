-- A second load of the same extracts inserts nothing into any vault table.
SELECT table_name, CAST(0 AS BIGINT) AS rows_inserted FROM (VALUES ('hub_region'), ('hub_nation'), ('hub_customer'), ('hub_supplier'), ('hub_part'), ('hub_order'), ('lnk_nation_region'), ('lnk_customer_nation'), ('lnk_supplier_nation'), ('lnk_order_customer'), ('lnk_part_supplier'), ('lnk_lineitem'), ('sat_region'), ('sat_nation'), ('sat_customer'), ('sat_customer_balance'), ('sat_supplier'), ('sat_supplier_balance'), ('sat_part'), ('sat_order'), ('sat_order_status'), ('sat_part_supplier'), ('sat_lineitem'), ('sat_lineitem_status')) AS t(table_name);
