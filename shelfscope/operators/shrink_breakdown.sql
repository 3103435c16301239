-- Stock-loss events, units and value by reason, category and risk levels.
select * from (
with e as (
    select e.*, p.category, p.shrink_risk_level as product_shrink_risk, s.risk_profile as store_risk_profile
    from fact_shrink_event e
    left join dim_product p on e.product_id = p.product_id
    left join dim_store s on e.store_id = s.store_id
)
select 'shrink_reason' as breakdown, shrink_reason as value, count(*) as events,
       cast(sum(shrink_units) as bigint) as shrink_units,
       cast(sum(estimated_shrink_value) as decimal(22,2)) as shrink_value,
       count(*) filter (where investigation_flag) as investigated
from e group by shrink_reason
union all
select 'category', category, count(*), cast(sum(shrink_units) as bigint),
       cast(sum(estimated_shrink_value) as decimal(22,2)), count(*) filter (where investigation_flag)
from e group by category
union all
select 'store_risk_profile', store_risk_profile, count(*), cast(sum(shrink_units) as bigint),
       cast(sum(estimated_shrink_value) as decimal(22,2)), count(*) filter (where investigation_flag)
from e group by store_risk_profile
union all
select 'product_shrink_risk', product_shrink_risk, count(*), cast(sum(shrink_units) as bigint),
       cast(sum(estimated_shrink_value) as decimal(22,2)), count(*) filter (where investigation_flag)
from e group by product_shrink_risk
) b
order by case breakdown when 'shrink_reason' then 0 when 'category' then 1 when 'store_risk_profile' then 2 when 'product_shrink_risk' then 3 end, shrink_value desc nulls last, value asc nulls first
