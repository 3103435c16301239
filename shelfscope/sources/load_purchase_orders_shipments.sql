-- Post-load summaries of order lines and shipments.
select 'fact_purchase_order' as table_name, count(*) as row_count, count(distinct po_line_id) as distinct_ids,
       count(distinct purchase_order_id) as distinct_orders, cast(sum(ordered_units) as bigint) as total_units,
       min(order_date) as min_date, max(order_date) as max_date
from fact_purchase_order
union all
select 'fact_shipment', count(*), count(distinct shipment_id), count(distinct purchase_order_id),
       cast(sum(shipped_units) as bigint), min(shipped_date), max(shipped_date)
from fact_shipment
