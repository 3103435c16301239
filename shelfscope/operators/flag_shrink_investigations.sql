-- Investigation decision per stock-loss event.
with e as (select e.shrink_event_id, e.shrink_reason, e.shrink_units, e.investigation_flag,
                  cast(e.shrink_units * p.unit_cost as decimal(22,2)) as v, s.risk_profile
           from fact_shrink_event e
           left join dim_product p on e.product_id = p.product_id
           left join dim_store s on e.store_id = s.store_id),
d as (select *, coalesce(shrink_reason = 'Organized Retail Crime', false) or coalesce(v >= 250, false)
                 or coalesce(shrink_units >= 5, false)
                 or coalesce(lower(trim(risk_profile)) = 'high' and v >= 100, false) as si from e)
select shrink_event_id, v as computed_value, si as should_investigate, investigation_flag as recorded_flag,
       coalesce(investigation_flag <> si, false) as disagrees
from d
