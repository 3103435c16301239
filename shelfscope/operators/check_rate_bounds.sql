-- Mart rows whose rates fall outside [0, 1].
with m0 as (select * from mart_executive_summary),
m1 as (select * from mart_inventory_health),
m2 as (select * from mart_fulfillment_reliability),
m3 as (select * from mart_supplier_performance)
select 'mart_executive_summary' as mart_name, 'gross_margin_rate' as rate_name, count(*) filter (where gross_margin_rate < 0 or gross_margin_rate > 1) as invalid_rows from m0
union all
select 'mart_executive_summary' as mart_name, 'unit_return_rate' as rate_name, count(*) filter (where unit_return_rate < 0 or unit_return_rate > 1) as invalid_rows from m0
union all
select 'mart_executive_summary' as mart_name, 'stockout_snapshot_rate' as rate_name, count(*) filter (where stockout_snapshot_rate < 0 or stockout_snapshot_rate > 1) as invalid_rows from m0
union all
select 'mart_executive_summary' as mart_name, 'overstock_snapshot_rate' as rate_name, count(*) filter (where overstock_snapshot_rate < 0 or overstock_snapshot_rate > 1) as invalid_rows from m0
union all
select 'mart_executive_summary' as mart_name, 'fulfillment_delay_rate' as rate_name, count(*) filter (where fulfillment_delay_rate < 0 or fulfillment_delay_rate > 1) as invalid_rows from m0
union all
select 'mart_inventory_health' as mart_name, 'stockout_rate' as rate_name, count(*) filter (where stockout_rate < 0 or stockout_rate > 1) as invalid_rows from m1
union all
select 'mart_inventory_health' as mart_name, 'overstock_rate' as rate_name, count(*) filter (where overstock_rate < 0 or overstock_rate > 1) as invalid_rows from m1
union all
select 'mart_inventory_health' as mart_name, 'sell_through_rate' as rate_name, count(*) filter (where sell_through_rate < 0) as invalid_rows from m1
union all
select 'mart_fulfillment_reliability' as mart_name, 'delay_rate' as rate_name, count(*) filter (where delay_rate < 0 or delay_rate > 1) as invalid_rows from m2
union all
select 'mart_fulfillment_reliability' as mart_name, 'on_time_delivery_rate' as rate_name, count(*) filter (where on_time_delivery_rate < 0 or on_time_delivery_rate > 1) as invalid_rows from m2
union all
select 'mart_fulfillment_reliability' as mart_name, 'short_shipment_rate' as rate_name, count(*) filter (where short_shipment_rate < 0 or short_shipment_rate > 1) as invalid_rows from m2
union all
select 'mart_supplier_performance' as mart_name, 'delay_rate' as rate_name, count(*) filter (where delay_rate < 0 or delay_rate > 1) as invalid_rows from m3
union all
select 'mart_supplier_performance' as mart_name, 'short_shipment_rate' as rate_name, count(*) filter (where short_shipment_rate < 0 or short_shipment_rate > 1) as invalid_rows from m3
