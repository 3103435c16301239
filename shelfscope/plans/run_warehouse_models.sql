-- Rows per staging, enriched and mart model.
select 'fiscal_calendar' as model_name, (select count(*) from fiscal_calendar) as row_count
union all
select 'stg_stores' as model_name, (select count(*) from stg_stores) as row_count
union all
select 'stg_products' as model_name, (select count(*) from stg_products) as row_count
union all
select 'stg_suppliers' as model_name, (select count(*) from stg_suppliers) as row_count
union all
select 'stg_promotions' as model_name, (select count(*) from stg_promotions) as row_count
union all
select 'stg_sales' as model_name, (select count(*) from stg_sales) as row_count
union all
select 'stg_returns' as model_name, (select count(*) from stg_returns) as row_count
union all
select 'stg_shrink_events' as model_name, (select count(*) from stg_shrink_events) as row_count
union all
select 'stg_purchase_orders' as model_name, (select count(*) from stg_purchase_orders) as row_count
union all
select 'stg_shipments' as model_name, (select count(*) from stg_shipments) as row_count
union all
select 'stg_inventory_snapshots' as model_name, (select count(*) from stg_inventory_snapshots) as row_count
union all
select 'int_sales_enriched' as model_name, (select count(*) from int_sales_enriched) as row_count
union all
select 'int_returns_enriched' as model_name, (select count(*) from int_returns_enriched) as row_count
union all
select 'int_shrink_enriched' as model_name, (select count(*) from int_shrink_enriched) as row_count
union all
select 'int_inventory_enriched' as model_name, (select count(*) from int_inventory_enriched) as row_count
union all
select 'int_fulfillment_enriched' as model_name, (select count(*) from int_fulfillment_enriched) as row_count
union all
select 'mart_store_category_profitability' as model_name, (select count(*) from mart_store_category_profitability) as row_count
union all
select 'mart_executive_summary' as model_name, (select count(*) from mart_executive_summary) as row_count
union all
select 'mart_return_shrink_leakage' as model_name, (select count(*) from mart_return_shrink_leakage) as row_count
union all
select 'mart_inventory_health' as model_name, (select count(*) from mart_inventory_health) as row_count
union all
select 'mart_fulfillment_reliability' as model_name, (select count(*) from mart_fulfillment_reliability) as row_count
union all
select 'mart_supplier_performance' as model_name, (select count(*) from mart_supplier_performance) as row_count
