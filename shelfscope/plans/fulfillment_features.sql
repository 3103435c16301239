-- Fulfillment mart rolled up per fiscal year and category.
with m_ful as (select * from mart_fulfillment_reliability)
select fiscal_year, category, cast(sum(shipment_count) as bigint) as fulfillment_shipment_count,
       case when sum(shipment_count) = 0 then null else cast(sum(delayed_shipments) as double) / sum(shipment_count) end as fulfillment_delay_rate,
       case when sum(shipment_count) = 0 then null else cast(sum(short_shipments) as double) / sum(shipment_count) end as fulfillment_short_shipment_rate,
       avg(avg_delay_days) as fulfillment_avg_delay_days, avg(avg_actual_lead_time_days) as fulfillment_avg_lead_time_days
from m_ful group by all
