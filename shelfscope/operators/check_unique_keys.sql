-- Primary-key values that occur more than once.
select 'dim_calendar' as table_name, 'date_id' as key_column, cast(date_id as varchar) as key_value, count(*) as occurrences from dim_calendar where date_id is not null group by date_id having count(*) > 1
union all
select 'dim_store' as table_name, 'store_id' as key_column, cast(store_id as varchar) as key_value, count(*) as occurrences from dim_store where store_id is not null group by store_id having count(*) > 1
union all
select 'dim_product' as table_name, 'product_id' as key_column, cast(product_id as varchar) as key_value, count(*) as occurrences from dim_product where product_id is not null group by product_id having count(*) > 1
union all
select 'dim_supplier' as table_name, 'supplier_id' as key_column, cast(supplier_id as varchar) as key_value, count(*) as occurrences from dim_supplier where supplier_id is not null group by supplier_id having count(*) > 1
union all
select 'dim_promotion' as table_name, 'promotion_id' as key_column, cast(promotion_id as varchar) as key_value, count(*) as occurrences from dim_promotion where promotion_id is not null group by promotion_id having count(*) > 1
union all
select 'fact_sales' as table_name, 'sales_id' as key_column, cast(sales_id as varchar) as key_value, count(*) as occurrences from fact_sales where sales_id is not null group by sales_id having count(*) > 1
union all
select 'fact_return' as table_name, 'return_id' as key_column, cast(return_id as varchar) as key_value, count(*) as occurrences from fact_return where return_id is not null group by return_id having count(*) > 1
union all
select 'fact_shrink_event' as table_name, 'shrink_event_id' as key_column, cast(shrink_event_id as varchar) as key_value, count(*) as occurrences from fact_shrink_event where shrink_event_id is not null group by shrink_event_id having count(*) > 1
union all
select 'fact_purchase_order' as table_name, 'po_line_id' as key_column, cast(po_line_id as varchar) as key_value, count(*) as occurrences from fact_purchase_order where po_line_id is not null group by po_line_id having count(*) > 1
union all
select 'fact_shipment' as table_name, 'shipment_id' as key_column, cast(shipment_id as varchar) as key_value, count(*) as occurrences from fact_shipment where shipment_id is not null group by shipment_id having count(*) > 1
union all
select 'fact_inventory_snapshot' as table_name, 'inventory_snapshot_id' as key_column, cast(inventory_snapshot_id as varchar) as key_value, count(*) as occurrences from fact_inventory_snapshot where inventory_snapshot_id is not null group by inventory_snapshot_id having count(*) > 1
