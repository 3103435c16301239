-- Order lines with expected lead time and ordered cost.
select po_line_id, purchase_order_id, order_status,
       cast(date_diff('day', order_date, expected_delivery_date) as integer) as expected_lead_time_days,
       cast(ordered_units * unit_cost as decimal(21,2)) as ordered_cost
from fact_purchase_order
