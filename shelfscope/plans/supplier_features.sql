-- Supplier mart rolled up per fiscal year and category.
with m_sup as (select * from mart_supplier_performance)
select fiscal_year, category, count(distinct supplier_id) as supplier_count, cast(sum(shipment_count) as bigint) as supplier_shipment_count,
       case when sum(shipment_count) = 0 then null else cast(sum(delayed_shipments) as double) / sum(shipment_count) end as supplier_delay_rate,
       case when sum(shipment_count) = 0 then null else cast(sum(short_shipments) as double) / sum(shipment_count) end as supplier_short_shipment_rate,
       avg(avg_delay_days) as supplier_avg_delay_days, avg(avg_actual_lead_time_days) as supplier_avg_lead_time_days,
       avg(cast(reliability_score as double)) as supplier_reliability_score
from m_sup group by all
