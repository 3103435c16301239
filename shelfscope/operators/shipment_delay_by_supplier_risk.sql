-- Delay rate and mean delay per supplier delay-risk level.
select su.delay_risk_level, count(*) as shipments, count(*) filter (where sh.delayed_flag) as delayed,
       cast(count(*) filter (where sh.delayed_flag) as double) / count(*) as delay_rate,
       avg(sh.delay_days) as avg_delay_days
from fact_shipment sh left join dim_supplier su on sh.supplier_id = su.supplier_id
group by su.delay_risk_level
order by delay_rate desc nulls last, delay_risk_level asc nulls first
