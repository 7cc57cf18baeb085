"""The vault of the order-management source: 8 stages, 6 hubs, 6 links, 12 satellites.

Topology::

    hub_region --lnk_nation_region-- hub_nation --lnk_customer_nation-- hub_customer
                                         |                                   |
                                lnk_supplier_nation                 lnk_order_customer
                                         |                                   |
    hub_part ---lnk_part_supplier--- hub_supplier                        hub_order
                        |                                                    |
                        +---------------- lnk_lineitem (+ l_linenumber) -----+

Fast-changing attributes (balances, statuses) have satellites of their own, so
a balance change adds a balance version and leaves the stable attributes alone.
"""

from __future__ import annotations

from vaultweave.model import HubSpec, LinkSpec, SatelliteSpec, StageSpec, VaultModel

STAGES = (
    StageSpec(
        name="stage_region",
        source="raw_region",
        key="hk_region",
        renames=(("region_key", "regionkey"), ("r_name", "name"), ("r_comment", "comment")),
        hub_keys=(("hk_region", "regionkey"),),
        hashdiffs=(("hashdiff", ("r_name", "r_comment")),),
        output=("hk_region", "region_key", "r_name", "r_comment", "hashdiff", "extract_ts"),
    ),
    StageSpec(
        name="stage_nation",
        source="raw_nation",
        key="hk_nation",
        renames=(("nation_key", "nationkey"), ("n_name", "name"), ("n_comment", "comment")),
        hub_keys=(("hk_nation", "nationkey"), ("hk_region", "regionkey")),
        hashdiffs=(("hashdiff", ("n_name", "n_comment")),),
        output=("hk_nation", "nation_key", "hk_region", "n_name", "n_comment", "hashdiff",
                "extract_ts"),
        keep_order=("src_regionkey",),
    ),
    StageSpec(
        name="stage_customer",
        source="raw_customer",
        key="hk_customer",
        renames=(
            ("cust_key", "custkey"), ("c_name", "name"), ("c_address", "address"),
            ("c_phone", "phone"), ("c_mktsegment", "mktsegment"), ("c_comment", "comment"),
            ("c_acctbal", "acctbal"),
        ),
        hub_keys=(("hk_customer", "custkey"), ("hk_nation", "nationkey")),
        hashdiffs=(
            ("hashdiff_main", ("c_name", "c_address", "c_phone", "c_mktsegment", "c_comment")),
            ("hashdiff_balance", ("c_acctbal",)),
        ),
        output=("hk_customer", "cust_key", "hk_nation", "c_name", "c_address", "c_phone",
                "c_mktsegment", "c_comment", "c_acctbal", "hashdiff_main", "hashdiff_balance",
                "extract_ts"),
        keep_order=("src_nationkey",),
    ),
    StageSpec(
        name="stage_supplier",
        source="raw_supplier",
        key="hk_supplier",
        renames=(
            ("supp_key", "suppkey"), ("s_name", "name"), ("s_address", "address"),
            ("s_phone", "phone"), ("s_comment", "comment"), ("s_acctbal", "acctbal"),
        ),
        hub_keys=(("hk_supplier", "suppkey"), ("hk_nation", "nationkey")),
        hashdiffs=(
            ("hashdiff_main", ("s_name", "s_address", "s_phone", "s_comment")),
            ("hashdiff_balance", ("s_acctbal",)),
        ),
        output=("hk_supplier", "supp_key", "hk_nation", "s_name", "s_address", "s_phone",
                "s_comment", "s_acctbal", "hashdiff_main", "hashdiff_balance", "extract_ts"),
        keep_order=("src_nationkey",),
    ),
    StageSpec(
        name="stage_part",
        source="raw_part",
        key="hk_part",
        renames=(
            ("part_key", "partkey"), ("p_name", "name"), ("p_mfgr", "mfgr"), ("p_brand", "brand"),
            ("p_type", "type"), ("p_size", "size"), ("p_container", "container"),
            ("p_retailprice", "retailprice"), ("p_comment", "comment"),
        ),
        hub_keys=(("hk_part", "partkey"),),
        hashdiffs=(
            ("hashdiff", ("p_name", "p_mfgr", "p_brand", "p_type", "p_size", "p_container",
                          "p_retailprice", "p_comment")),
        ),
        output=("hk_part", "part_key", "p_name", "p_mfgr", "p_brand", "p_type", "p_size",
                "p_container", "p_retailprice", "p_comment", "hashdiff", "extract_ts"),
    ),
    StageSpec(
        name="stage_order",
        source="raw_orders",
        key="hk_order",
        renames=(
            ("order_key", "orderkey"), ("o_totalprice", "totalprice"),
            ("o_orderdate", "orderdate"), ("o_orderpriority", "orderpriority"),
            ("o_clerk", "clerk"), ("o_shippriority", "shippriority"),
            ("o_comment", "comment"), ("o_orderstatus", "orderstatus"),
        ),
        hub_keys=(("hk_order", "orderkey"), ("hk_customer", "custkey")),
        hashdiffs=(
            ("hashdiff_main", ("o_totalprice", "o_orderdate", "o_orderpriority", "o_clerk",
                               "o_shippriority", "o_comment")),
            ("hashdiff_status", ("o_orderstatus",)),
        ),
        output=("hk_order", "order_key", "hk_customer", "o_totalprice", "o_orderdate",
                "o_orderpriority", "o_clerk", "o_shippriority", "o_comment", "o_orderstatus",
                "hashdiff_main", "hashdiff_status", "extract_ts"),
        keep_order=("src_custkey",),
    ),
    StageSpec(
        name="stage_partsupp",
        source="raw_partsupp",
        key="hlk_part_supplier",
        renames=(
            ("ps_availqty", "availqty"), ("ps_supplycost", "supplycost"),
            ("ps_comment", "comment"),
        ),
        hub_keys=(("hk_part", "partkey"), ("hk_supplier", "suppkey")),
        link_keys=(("hlk_part_supplier", ("hk_part", "hk_supplier"), ()),),
        hashdiffs=(("hashdiff", ("ps_availqty", "ps_supplycost", "ps_comment")),),
        output=("hk_part", "hk_supplier", "hlk_part_supplier", "ps_availqty", "ps_supplycost",
                "ps_comment", "hashdiff", "extract_ts"),
    ),
    StageSpec(
        name="stage_lineitem",
        source="raw_lineitem",
        key="hlk_lineitem",
        renames=(
            ("l_linenumber", "linenumber"), ("l_quantity", "quantity"),
            ("l_extendedprice", "extendedprice"), ("l_discount", "discount"), ("l_tax", "tax"),
            ("l_returnflag", "returnflag"), ("l_shipdate", "shipdate"),
            ("l_commitdate", "commitdate"), ("l_receiptdate", "receiptdate"),
            ("l_shipinstruct", "shipinstruct"), ("l_shipmode", "shipmode"),
            ("l_comment", "comment"), ("l_linestatus", "linestatus"),
        ),
        hub_keys=(("hk_order", "orderkey"), ("hk_part", "partkey"), ("hk_supplier", "suppkey")),
        link_keys=(
            ("hlk_part_supplier", ("hk_part", "hk_supplier"), ()),
            ("hlk_lineitem", ("hk_order", "hlk_part_supplier"), ("l_linenumber",)),
        ),
        hashdiffs=(
            ("hashdiff_main", ("l_quantity", "l_extendedprice", "l_discount", "l_tax",
                               "l_returnflag", "l_shipdate", "l_commitdate", "l_receiptdate",
                               "l_shipinstruct", "l_shipmode", "l_comment")),
            ("hashdiff_status", ("l_linestatus",)),
        ),
        output=("hk_order", "hlk_part_supplier", "l_linenumber", "hlk_lineitem", "l_quantity",
                "l_extendedprice", "l_discount", "l_tax", "l_returnflag", "l_shipdate",
                "l_commitdate", "l_receiptdate", "l_shipinstruct", "l_shipmode", "l_comment",
                "l_linestatus", "hashdiff_main", "hashdiff_status", "extract_ts"),
    ),
)

HUBS = (
    HubSpec("hub_region", "stage_region", "hk_region", "region_key"),
    HubSpec("hub_nation", "stage_nation", "hk_nation", "nation_key"),
    HubSpec("hub_customer", "stage_customer", "hk_customer", "cust_key"),
    HubSpec("hub_supplier", "stage_supplier", "hk_supplier", "supp_key"),
    HubSpec("hub_part", "stage_part", "hk_part", "part_key"),
    HubSpec("hub_order", "stage_order", "hk_order", "order_key"),
)

LINKS = (
    LinkSpec("lnk_nation_region", "stage_nation", "hlk_nation_region",
             ("hk_nation", "hk_region"), parent_tables=("hub_nation", "hub_region")),
    LinkSpec("lnk_customer_nation", "stage_customer", "hlk_customer_nation",
             ("hk_customer", "hk_nation"), parent_tables=("hub_customer", "hub_nation")),
    LinkSpec("lnk_supplier_nation", "stage_supplier", "hlk_supplier_nation",
             ("hk_supplier", "hk_nation"), parent_tables=("hub_supplier", "hub_nation")),
    LinkSpec("lnk_order_customer", "stage_order", "hlk_order_customer",
             ("hk_order", "hk_customer"), parent_tables=("hub_order", "hub_customer")),
    LinkSpec("lnk_part_supplier", "stage_partsupp", "hlk_part_supplier",
             ("hk_part", "hk_supplier"), parent_tables=("hub_part", "hub_supplier")),
    LinkSpec("lnk_lineitem", "stage_lineitem", "hlk_lineitem",
             ("hk_order", "hlk_part_supplier"), ("l_linenumber",),
             parent_tables=("hub_order", "lnk_part_supplier")),
)

SATELLITES = (
    SatelliteSpec("sat_region", "stage_region", "hk_region", "hashdiff",
                  ("r_name", "r_comment"), "hub_region"),
    SatelliteSpec("sat_nation", "stage_nation", "hk_nation", "hashdiff",
                  ("n_name", "n_comment"), "hub_nation"),
    SatelliteSpec("sat_customer", "stage_customer", "hk_customer", "hashdiff_main",
                  ("c_name", "c_address", "c_phone", "c_mktsegment", "c_comment"),
                  "hub_customer", personal=("c_name", "c_address", "c_phone", "c_comment")),
    SatelliteSpec("sat_customer_balance", "stage_customer", "hk_customer", "hashdiff_balance",
                  ("c_acctbal",), "hub_customer"),
    SatelliteSpec("sat_supplier", "stage_supplier", "hk_supplier", "hashdiff_main",
                  ("s_name", "s_address", "s_phone", "s_comment"), "hub_supplier"),
    SatelliteSpec("sat_supplier_balance", "stage_supplier", "hk_supplier", "hashdiff_balance",
                  ("s_acctbal",), "hub_supplier"),
    SatelliteSpec("sat_part", "stage_part", "hk_part", "hashdiff",
                  ("p_name", "p_mfgr", "p_brand", "p_type", "p_size", "p_container",
                   "p_retailprice", "p_comment"), "hub_part"),
    SatelliteSpec("sat_order", "stage_order", "hk_order", "hashdiff_main",
                  ("o_totalprice", "o_orderdate", "o_orderpriority", "o_clerk",
                   "o_shippriority", "o_comment"), "hub_order"),
    SatelliteSpec("sat_order_status", "stage_order", "hk_order", "hashdiff_status",
                  ("o_orderstatus",), "hub_order"),
    SatelliteSpec("sat_part_supplier", "stage_partsupp", "hlk_part_supplier", "hashdiff",
                  ("ps_availqty", "ps_supplycost", "ps_comment"), "lnk_part_supplier"),
    SatelliteSpec("sat_lineitem", "stage_lineitem", "hlk_lineitem", "hashdiff_main",
                  ("l_quantity", "l_extendedprice", "l_discount", "l_tax", "l_returnflag",
                   "l_shipdate", "l_commitdate", "l_receiptdate", "l_shipinstruct",
                   "l_shipmode", "l_comment"), "lnk_lineitem"),
    SatelliteSpec("sat_lineitem_status", "stage_lineitem", "hlk_lineitem", "hashdiff_status",
                  ("l_linestatus",), "lnk_lineitem"),
)

ORDER_VAULT = VaultModel(STAGES, HUBS, LINKS, SATELLITES)
