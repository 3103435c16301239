-- Row counts of the raw tables and the marts, by name.
select * from (
select 'dim_calendar' as table_name, count(*) as row_count from dim_calendar
union all
select 'dim_store' as table_name, count(*) as row_count from dim_store
union all
select 'dim_product' as table_name, count(*) as row_count from dim_product
union all
select 'dim_supplier' as table_name, count(*) as row_count from dim_supplier
union all
select 'dim_promotion' as table_name, count(*) as row_count from dim_promotion
union all
select 'fact_sales' as table_name, count(*) as row_count from fact_sales
union all
select 'fact_return' as table_name, count(*) as row_count from fact_return
union all
select 'fact_shrink_event' as table_name, count(*) as row_count from fact_shrink_event
union all
select 'fact_purchase_order' as table_name, count(*) as row_count from fact_purchase_order
union all
select 'fact_shipment' as table_name, count(*) as row_count from fact_shipment
union all
select 'fact_inventory_snapshot' as table_name, count(*) as row_count from fact_inventory_snapshot
union all
select 'mart_store_category_profitability', (select count(*) from mart_store_category_profitability)
union all
select 'mart_executive_summary', (select count(*) from mart_executive_summary)
union all
select 'mart_return_shrink_leakage', (select count(*) from mart_return_shrink_leakage)
union all
select 'mart_inventory_health', (select count(*) from mart_inventory_health)
union all
select 'mart_fulfillment_reliability', (select count(*) from mart_fulfillment_reliability)
union all
select 'mart_supplier_performance', (select count(*) from mart_supplier_performance)
) order by table_name
