-- Stores per risk profile as stored.
select risk_profile, count(*) as store_count from dim_store group by risk_profile
order by store_count desc, risk_profile asc nulls last
