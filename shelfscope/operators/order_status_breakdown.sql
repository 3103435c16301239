-- Order lines, orders, units and ordered cost per status.
select order_status, count(*) as order_lines, count(distinct purchase_order_id) as distinct_orders,
       cast(sum(ordered_units) as bigint) as ordered_units,
       cast(sum(ordered_units * unit_cost) as decimal(32,2)) as ordered_cost
from fact_purchase_order group by order_status
order by order_lines desc, order_status asc nulls first
