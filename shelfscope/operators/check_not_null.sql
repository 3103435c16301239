-- NULL count for every column of every raw table.
select 'dim_calendar' as table_name, 'date_id' as column_name, count(*) as row_count, count(*) - count(date_id) as null_count from dim_calendar
union all
select 'dim_calendar' as table_name, 'calendar_date' as column_name, count(*) as row_count, count(*) - count(calendar_date) as null_count from dim_calendar
union all
select 'dim_calendar' as table_name, 'year' as column_name, count(*) as row_count, count(*) - count(year) as null_count from dim_calendar
union all
select 'dim_calendar' as table_name, 'quarter' as column_name, count(*) as row_count, count(*) - count(quarter) as null_count from dim_calendar
union all
select 'dim_calendar' as table_name, 'month' as column_name, count(*) as row_count, count(*) - count(month) as null_count from dim_calendar
union all
select 'dim_calendar' as table_name, 'month_name' as column_name, count(*) as row_count, count(*) - count(month_name) as null_count from dim_calendar
union all
select 'dim_calendar' as table_name, 'week_of_year' as column_name, count(*) as row_count, count(*) - count(week_of_year) as null_count from dim_calendar
union all
select 'dim_calendar' as table_name, 'day_of_week' as column_name, count(*) as row_count, count(*) - count(day_of_week) as null_count from dim_calendar
union all
select 'dim_calendar' as table_name, 'day_name' as column_name, count(*) as row_count, count(*) - count(day_name) as null_count from dim_calendar
union all
select 'dim_calendar' as table_name, 'is_weekend' as column_name, count(*) as row_count, count(*) - count(is_weekend) as null_count from dim_calendar
union all
select 'dim_calendar' as table_name, 'is_holiday_season' as column_name, count(*) as row_count, count(*) - count(is_holiday_season) as null_count from dim_calendar
union all
select 'dim_store' as table_name, 'store_id' as column_name, count(*) as row_count, count(*) - count(store_id) as null_count from dim_store
union all
select 'dim_store' as table_name, 'store_name' as column_name, count(*) as row_count, count(*) - count(store_name) as null_count from dim_store
union all
select 'dim_store' as table_name, 'region' as column_name, count(*) as row_count, count(*) - count(region) as null_count from dim_store
union all
select 'dim_store' as table_name, 'state' as column_name, count(*) as row_count, count(*) - count(state) as null_count from dim_store
union all
select 'dim_store' as table_name, 'city' as column_name, count(*) as row_count, count(*) - count(city) as null_count from dim_store
union all
select 'dim_store' as table_name, 'store_format' as column_name, count(*) as row_count, count(*) - count(store_format) as null_count from dim_store
union all
select 'dim_store' as table_name, 'store_size_sqft' as column_name, count(*) as row_count, count(*) - count(store_size_sqft) as null_count from dim_store
union all
select 'dim_store' as table_name, 'opened_date' as column_name, count(*) as row_count, count(*) - count(opened_date) as null_count from dim_store
union all
select 'dim_store' as table_name, 'risk_profile' as column_name, count(*) as row_count, count(*) - count(risk_profile) as null_count from dim_store
union all
select 'dim_store' as table_name, 'fulfillment_enabled' as column_name, count(*) as row_count, count(*) - count(fulfillment_enabled) as null_count from dim_store
union all
select 'dim_product' as table_name, 'product_id' as column_name, count(*) as row_count, count(*) - count(product_id) as null_count from dim_product
union all
select 'dim_product' as table_name, 'sku' as column_name, count(*) as row_count, count(*) - count(sku) as null_count from dim_product
union all
select 'dim_product' as table_name, 'product_name' as column_name, count(*) as row_count, count(*) - count(product_name) as null_count from dim_product
union all
select 'dim_product' as table_name, 'category' as column_name, count(*) as row_count, count(*) - count(category) as null_count from dim_product
union all
select 'dim_product' as table_name, 'subcategory' as column_name, count(*) as row_count, count(*) - count(subcategory) as null_count from dim_product
union all
select 'dim_product' as table_name, 'brand_type' as column_name, count(*) as row_count, count(*) - count(brand_type) as null_count from dim_product
union all
select 'dim_product' as table_name, 'unit_price' as column_name, count(*) as row_count, count(*) - count(unit_price) as null_count from dim_product
union all
select 'dim_product' as table_name, 'unit_cost' as column_name, count(*) as row_count, count(*) - count(unit_cost) as null_count from dim_product
union all
select 'dim_product' as table_name, 'margin_rate' as column_name, count(*) as row_count, count(*) - count(margin_rate) as null_count from dim_product
union all
select 'dim_product' as table_name, 'return_risk_level' as column_name, count(*) as row_count, count(*) - count(return_risk_level) as null_count from dim_product
union all
select 'dim_product' as table_name, 'shrink_risk_level' as column_name, count(*) as row_count, count(*) - count(shrink_risk_level) as null_count from dim_product
union all
select 'dim_supplier' as table_name, 'supplier_id' as column_name, count(*) as row_count, count(*) - count(supplier_id) as null_count from dim_supplier
union all
select 'dim_supplier' as table_name, 'supplier_name' as column_name, count(*) as row_count, count(*) - count(supplier_name) as null_count from dim_supplier
union all
select 'dim_supplier' as table_name, 'supplier_region' as column_name, count(*) as row_count, count(*) - count(supplier_region) as null_count from dim_supplier
union all
select 'dim_supplier' as table_name, 'average_lead_time_days' as column_name, count(*) as row_count, count(*) - count(average_lead_time_days) as null_count from dim_supplier
union all
select 'dim_supplier' as table_name, 'reliability_score' as column_name, count(*) as row_count, count(*) - count(reliability_score) as null_count from dim_supplier
union all
select 'dim_supplier' as table_name, 'delay_risk_level' as column_name, count(*) as row_count, count(*) - count(delay_risk_level) as null_count from dim_supplier
union all
select 'dim_promotion' as table_name, 'promotion_id' as column_name, count(*) as row_count, count(*) - count(promotion_id) as null_count from dim_promotion
union all
select 'dim_promotion' as table_name, 'promotion_name' as column_name, count(*) as row_count, count(*) - count(promotion_name) as null_count from dim_promotion
union all
select 'dim_promotion' as table_name, 'promotion_type' as column_name, count(*) as row_count, count(*) - count(promotion_type) as null_count from dim_promotion
union all
select 'dim_promotion' as table_name, 'discount_pct' as column_name, count(*) as row_count, count(*) - count(discount_pct) as null_count from dim_promotion
union all
select 'dim_promotion' as table_name, 'start_date' as column_name, count(*) as row_count, count(*) - count(start_date) as null_count from dim_promotion
union all
select 'dim_promotion' as table_name, 'end_date' as column_name, count(*) as row_count, count(*) - count(end_date) as null_count from dim_promotion
union all
select 'dim_promotion' as table_name, 'category' as column_name, count(*) as row_count, count(*) - count(category) as null_count from dim_promotion
union all
select 'dim_promotion' as table_name, 'channel' as column_name, count(*) as row_count, count(*) - count(channel) as null_count from dim_promotion
union all
select 'fact_sales' as table_name, 'sales_id' as column_name, count(*) as row_count, count(*) - count(sales_id) as null_count from fact_sales
union all
select 'fact_sales' as table_name, 'transaction_id' as column_name, count(*) as row_count, count(*) - count(transaction_id) as null_count from fact_sales
union all
select 'fact_sales' as table_name, 'date_id' as column_name, count(*) as row_count, count(*) - count(date_id) as null_count from fact_sales
union all
select 'fact_sales' as table_name, 'store_id' as column_name, count(*) as row_count, count(*) - count(store_id) as null_count from fact_sales
union all
select 'fact_sales' as table_name, 'product_id' as column_name, count(*) as row_count, count(*) - count(product_id) as null_count from fact_sales
union all
select 'fact_sales' as table_name, 'promotion_id' as column_name, count(*) as row_count, count(*) - count(promotion_id) as null_count from fact_sales
union all
select 'fact_sales' as table_name, 'channel' as column_name, count(*) as row_count, count(*) - count(channel) as null_count from fact_sales
union all
select 'fact_sales' as table_name, 'quantity_sold' as column_name, count(*) as row_count, count(*) - count(quantity_sold) as null_count from fact_sales
union all
select 'fact_sales' as table_name, 'unit_price' as column_name, count(*) as row_count, count(*) - count(unit_price) as null_count from fact_sales
union all
select 'fact_sales' as table_name, 'discount_pct' as column_name, count(*) as row_count, count(*) - count(discount_pct) as null_count from fact_sales
union all
select 'fact_sales' as table_name, 'final_sale_price' as column_name, count(*) as row_count, count(*) - count(final_sale_price) as null_count from fact_sales
union all
select 'fact_sales' as table_name, 'gross_revenue' as column_name, count(*) as row_count, count(*) - count(gross_revenue) as null_count from fact_sales
union all
select 'fact_sales' as table_name, 'net_sales_revenue' as column_name, count(*) as row_count, count(*) - count(net_sales_revenue) as null_count from fact_sales
union all
select 'fact_sales' as table_name, 'unit_cost' as column_name, count(*) as row_count, count(*) - count(unit_cost) as null_count from fact_sales
union all
select 'fact_sales' as table_name, 'gross_margin' as column_name, count(*) as row_count, count(*) - count(gross_margin) as null_count from fact_sales
union all
select 'fact_sales' as table_name, 'created_at' as column_name, count(*) as row_count, count(*) - count(created_at) as null_count from fact_sales
union all
select 'fact_return' as table_name, 'return_id' as column_name, count(*) as row_count, count(*) - count(return_id) as null_count from fact_return
union all
select 'fact_return' as table_name, 'sales_id' as column_name, count(*) as row_count, count(*) - count(sales_id) as null_count from fact_return
union all
select 'fact_return' as table_name, 'date_id' as column_name, count(*) as row_count, count(*) - count(date_id) as null_count from fact_return
union all
select 'fact_return' as table_name, 'store_id' as column_name, count(*) as row_count, count(*) - count(store_id) as null_count from fact_return
union all
select 'fact_return' as table_name, 'product_id' as column_name, count(*) as row_count, count(*) - count(product_id) as null_count from fact_return
union all
select 'fact_return' as table_name, 'channel' as column_name, count(*) as row_count, count(*) - count(channel) as null_count from fact_return
union all
select 'fact_return' as table_name, 'return_reason' as column_name, count(*) as row_count, count(*) - count(return_reason) as null_count from fact_return
union all
select 'fact_return' as table_name, 'returned_units' as column_name, count(*) as row_count, count(*) - count(returned_units) as null_count from fact_return
union all
select 'fact_return' as table_name, 'refund_amount' as column_name, count(*) as row_count, count(*) - count(refund_amount) as null_count from fact_return
union all
select 'fact_return' as table_name, 'return_condition' as column_name, count(*) as row_count, count(*) - count(return_condition) as null_count from fact_return
union all
select 'fact_return' as table_name, 'created_at' as column_name, count(*) as row_count, count(*) - count(created_at) as null_count from fact_return
union all
select 'fact_shrink_event' as table_name, 'shrink_event_id' as column_name, count(*) as row_count, count(*) - count(shrink_event_id) as null_count from fact_shrink_event
union all
select 'fact_shrink_event' as table_name, 'date_id' as column_name, count(*) as row_count, count(*) - count(date_id) as null_count from fact_shrink_event
union all
select 'fact_shrink_event' as table_name, 'store_id' as column_name, count(*) as row_count, count(*) - count(store_id) as null_count from fact_shrink_event
union all
select 'fact_shrink_event' as table_name, 'product_id' as column_name, count(*) as row_count, count(*) - count(product_id) as null_count from fact_shrink_event
union all
select 'fact_shrink_event' as table_name, 'shrink_reason' as column_name, count(*) as row_count, count(*) - count(shrink_reason) as null_count from fact_shrink_event
union all
select 'fact_shrink_event' as table_name, 'shrink_units' as column_name, count(*) as row_count, count(*) - count(shrink_units) as null_count from fact_shrink_event
union all
select 'fact_shrink_event' as table_name, 'estimated_shrink_value' as column_name, count(*) as row_count, count(*) - count(estimated_shrink_value) as null_count from fact_shrink_event
union all
select 'fact_shrink_event' as table_name, 'investigation_flag' as column_name, count(*) as row_count, count(*) - count(investigation_flag) as null_count from fact_shrink_event
union all
select 'fact_shrink_event' as table_name, 'created_at' as column_name, count(*) as row_count, count(*) - count(created_at) as null_count from fact_shrink_event
union all
select 'fact_purchase_order' as table_name, 'purchase_order_id' as column_name, count(*) as row_count, count(*) - count(purchase_order_id) as null_count from fact_purchase_order
union all
select 'fact_purchase_order' as table_name, 'po_line_id' as column_name, count(*) as row_count, count(*) - count(po_line_id) as null_count from fact_purchase_order
union all
select 'fact_purchase_order' as table_name, 'supplier_id' as column_name, count(*) as row_count, count(*) - count(supplier_id) as null_count from fact_purchase_order
union all
select 'fact_purchase_order' as table_name, 'product_id' as column_name, count(*) as row_count, count(*) - count(product_id) as null_count from fact_purchase_order
union all
select 'fact_purchase_order' as table_name, 'store_id' as column_name, count(*) as row_count, count(*) - count(store_id) as null_count from fact_purchase_order
union all
select 'fact_purchase_order' as table_name, 'order_date' as column_name, count(*) as row_count, count(*) - count(order_date) as null_count from fact_purchase_order
union all
select 'fact_purchase_order' as table_name, 'expected_delivery_date' as column_name, count(*) as row_count, count(*) - count(expected_delivery_date) as null_count from fact_purchase_order
union all
select 'fact_purchase_order' as table_name, 'ordered_units' as column_name, count(*) as row_count, count(*) - count(ordered_units) as null_count from fact_purchase_order
union all
select 'fact_purchase_order' as table_name, 'unit_cost' as column_name, count(*) as row_count, count(*) - count(unit_cost) as null_count from fact_purchase_order
union all
select 'fact_purchase_order' as table_name, 'order_status' as column_name, count(*) as row_count, count(*) - count(order_status) as null_count from fact_purchase_order
union all
select 'fact_shipment' as table_name, 'shipment_id' as column_name, count(*) as row_count, count(*) - count(shipment_id) as null_count from fact_shipment
union all
select 'fact_shipment' as table_name, 'purchase_order_id' as column_name, count(*) as row_count, count(*) - count(purchase_order_id) as null_count from fact_shipment
union all
select 'fact_shipment' as table_name, 'supplier_id' as column_name, count(*) as row_count, count(*) - count(supplier_id) as null_count from fact_shipment
union all
select 'fact_shipment' as table_name, 'product_id' as column_name, count(*) as row_count, count(*) - count(product_id) as null_count from fact_shipment
union all
select 'fact_shipment' as table_name, 'store_id' as column_name, count(*) as row_count, count(*) - count(store_id) as null_count from fact_shipment
union all
select 'fact_shipment' as table_name, 'shipped_date' as column_name, count(*) as row_count, count(*) - count(shipped_date) as null_count from fact_shipment
union all
select 'fact_shipment' as table_name, 'expected_delivery_date' as column_name, count(*) as row_count, count(*) - count(expected_delivery_date) as null_count from fact_shipment
union all
select 'fact_shipment' as table_name, 'delivered_date' as column_name, count(*) as row_count, count(*) - count(delivered_date) as null_count from fact_shipment
union all
select 'fact_shipment' as table_name, 'shipped_units' as column_name, count(*) as row_count, count(*) - count(shipped_units) as null_count from fact_shipment
union all
select 'fact_shipment' as table_name, 'delivered_units' as column_name, count(*) as row_count, count(*) - count(delivered_units) as null_count from fact_shipment
union all
select 'fact_shipment' as table_name, 'delayed_flag' as column_name, count(*) as row_count, count(*) - count(delayed_flag) as null_count from fact_shipment
union all
select 'fact_shipment' as table_name, 'delay_days' as column_name, count(*) as row_count, count(*) - count(delay_days) as null_count from fact_shipment
union all
select 'fact_inventory_snapshot' as table_name, 'inventory_snapshot_id' as column_name, count(*) as row_count, count(*) - count(inventory_snapshot_id) as null_count from fact_inventory_snapshot
union all
select 'fact_inventory_snapshot' as table_name, 'date_id' as column_name, count(*) as row_count, count(*) - count(date_id) as null_count from fact_inventory_snapshot
union all
select 'fact_inventory_snapshot' as table_name, 'store_id' as column_name, count(*) as row_count, count(*) - count(store_id) as null_count from fact_inventory_snapshot
union all
select 'fact_inventory_snapshot' as table_name, 'product_id' as column_name, count(*) as row_count, count(*) - count(product_id) as null_count from fact_inventory_snapshot
union all
select 'fact_inventory_snapshot' as table_name, 'beginning_inventory_units' as column_name, count(*) as row_count, count(*) - count(beginning_inventory_units) as null_count from fact_inventory_snapshot
union all
select 'fact_inventory_snapshot' as table_name, 'ending_inventory_units' as column_name, count(*) as row_count, count(*) - count(ending_inventory_units) as null_count from fact_inventory_snapshot
union all
select 'fact_inventory_snapshot' as table_name, 'received_units' as column_name, count(*) as row_count, count(*) - count(received_units) as null_count from fact_inventory_snapshot
union all
select 'fact_inventory_snapshot' as table_name, 'sold_units' as column_name, count(*) as row_count, count(*) - count(sold_units) as null_count from fact_inventory_snapshot
union all
select 'fact_inventory_snapshot' as table_name, 'returned_units' as column_name, count(*) as row_count, count(*) - count(returned_units) as null_count from fact_inventory_snapshot
union all
select 'fact_inventory_snapshot' as table_name, 'shrink_units' as column_name, count(*) as row_count, count(*) - count(shrink_units) as null_count from fact_inventory_snapshot
union all
select 'fact_inventory_snapshot' as table_name, 'stockout_flag' as column_name, count(*) as row_count, count(*) - count(stockout_flag) as null_count from fact_inventory_snapshot
union all
select 'fact_inventory_snapshot' as table_name, 'overstock_flag' as column_name, count(*) as row_count, count(*) - count(overstock_flag) as null_count from fact_inventory_snapshot
union all
select 'fact_inventory_snapshot' as table_name, 'inventory_value' as column_name, count(*) as row_count, count(*) - count(inventory_value) as null_count from fact_inventory_snapshot
