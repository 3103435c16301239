-- Orphan rows and values per declared relationship.
select 'fact_sales' as child_table, 'store_id' as child_column, count(*) as orphan_rows, count(distinct store_id) as orphan_values from fact_sales where store_id is not null and store_id not in (select store_id from dim_store where store_id is not null)
union all
select 'fact_return' as child_table, 'store_id' as child_column, count(*) as orphan_rows, count(distinct store_id) as orphan_values from fact_return where store_id is not null and store_id not in (select store_id from dim_store where store_id is not null)
union all
select 'fact_shrink_event' as child_table, 'store_id' as child_column, count(*) as orphan_rows, count(distinct store_id) as orphan_values from fact_shrink_event where store_id is not null and store_id not in (select store_id from dim_store where store_id is not null)
union all
select 'fact_purchase_order' as child_table, 'store_id' as child_column, count(*) as orphan_rows, count(distinct store_id) as orphan_values from fact_purchase_order where store_id is not null and store_id not in (select store_id from dim_store where store_id is not null)
union all
select 'fact_shipment' as child_table, 'store_id' as child_column, count(*) as orphan_rows, count(distinct store_id) as orphan_values from fact_shipment where store_id is not null and store_id not in (select store_id from dim_store where store_id is not null)
union all
select 'fact_inventory_snapshot' as child_table, 'store_id' as child_column, count(*) as orphan_rows, count(distinct store_id) as orphan_values from fact_inventory_snapshot where store_id is not null and store_id not in (select store_id from dim_store where store_id is not null)
union all
select 'fact_sales' as child_table, 'product_id' as child_column, count(*) as orphan_rows, count(distinct product_id) as orphan_values from fact_sales where product_id is not null and product_id not in (select product_id from dim_product where product_id is not null)
union all
select 'fact_return' as child_table, 'product_id' as child_column, count(*) as orphan_rows, count(distinct product_id) as orphan_values from fact_return where product_id is not null and product_id not in (select product_id from dim_product where product_id is not null)
union all
select 'fact_shrink_event' as child_table, 'product_id' as child_column, count(*) as orphan_rows, count(distinct product_id) as orphan_values from fact_shrink_event where product_id is not null and product_id not in (select product_id from dim_product where product_id is not null)
union all
select 'fact_purchase_order' as child_table, 'product_id' as child_column, count(*) as orphan_rows, count(distinct product_id) as orphan_values from fact_purchase_order where product_id is not null and product_id not in (select product_id from dim_product where product_id is not null)
union all
select 'fact_shipment' as child_table, 'product_id' as child_column, count(*) as orphan_rows, count(distinct product_id) as orphan_values from fact_shipment where product_id is not null and product_id not in (select product_id from dim_product where product_id is not null)
union all
select 'fact_inventory_snapshot' as child_table, 'product_id' as child_column, count(*) as orphan_rows, count(distinct product_id) as orphan_values from fact_inventory_snapshot where product_id is not null and product_id not in (select product_id from dim_product where product_id is not null)
union all
select 'fact_sales' as child_table, 'date_id' as child_column, count(*) as orphan_rows, count(distinct date_id) as orphan_values from fact_sales where date_id is not null and date_id not in (select date_id from dim_calendar where date_id is not null)
union all
select 'fact_return' as child_table, 'date_id' as child_column, count(*) as orphan_rows, count(distinct date_id) as orphan_values from fact_return where date_id is not null and date_id not in (select date_id from dim_calendar where date_id is not null)
union all
select 'fact_shrink_event' as child_table, 'date_id' as child_column, count(*) as orphan_rows, count(distinct date_id) as orphan_values from fact_shrink_event where date_id is not null and date_id not in (select date_id from dim_calendar where date_id is not null)
union all
select 'fact_inventory_snapshot' as child_table, 'date_id' as child_column, count(*) as orphan_rows, count(distinct date_id) as orphan_values from fact_inventory_snapshot where date_id is not null and date_id not in (select date_id from dim_calendar where date_id is not null)
union all
select 'fact_purchase_order' as child_table, 'supplier_id' as child_column, count(*) as orphan_rows, count(distinct supplier_id) as orphan_values from fact_purchase_order where supplier_id is not null and supplier_id not in (select supplier_id from dim_supplier where supplier_id is not null)
union all
select 'fact_shipment' as child_table, 'supplier_id' as child_column, count(*) as orphan_rows, count(distinct supplier_id) as orphan_values from fact_shipment where supplier_id is not null and supplier_id not in (select supplier_id from dim_supplier where supplier_id is not null)
union all
select 'fact_sales' as child_table, 'promotion_id' as child_column, count(*) as orphan_rows, count(distinct promotion_id) as orphan_values from fact_sales where promotion_id is not null and promotion_id not in (select promotion_id from dim_promotion where promotion_id is not null)
union all
select 'fact_return' as child_table, 'sales_id' as child_column, count(*) as orphan_rows, count(distinct sales_id) as orphan_values from fact_return where sales_id is not null and sales_id not in (select sales_id from fact_sales where sales_id is not null)
union all
select 'fact_shipment' as child_table, 'purchase_order_id' as child_column, count(*) as orphan_rows, count(distinct purchase_order_id) as orphan_values from fact_shipment where purchase_order_id is not null and purchase_order_id not in (select purchase_order_id from fact_purchase_order where purchase_order_id is not null)
