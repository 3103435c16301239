-- Shipment-weighted delay rate per declared supplier risk level.
with m as (select * from mart_supplier_performance)
select delay_risk_level, count(*) as supplier_category_quarter_rows,
       cast(sum(shipment_count) as bigint) as shipment_count,
       cast(sum(delayed_shipments) as bigint) as delayed_shipments,
       round(case when sum(shipment_count) = 0 then null
                  else cast(sum(delayed_shipments) as double) / sum(shipment_count) end, 4) as weighted_delay_rate,
       round(avg(avg_delay_days), 2) as avg_delay_days
from m group by all
order by weighted_delay_rate desc nulls last, delay_risk_level asc nulls first
