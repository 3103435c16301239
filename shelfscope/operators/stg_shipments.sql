-- Shipments with transit days and short-shipment measures.
select shipment_id, purchase_order_id, delayed_flag, delay_days,
       cast(date_diff('day', shipped_date, delivered_date) as integer) as actual_transit_days,
       shipped_units - delivered_units as short_shipped_units,
       coalesce(delivered_units < shipped_units, false) as short_shipment_flag
from fact_shipment
