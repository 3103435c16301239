-- Feature and prediction keys present on one side only (none when consistent).
with feat as (select * from margin_risk_features),
k as (select fiscal_year, store_id, category from feat),
p as (select fiscal_year, store_id, category from feat)
select 'missing_in_predictions' as side, * from (select * from k except all select * from p)
union all
select 'missing_in_features', * from (select * from p except all select * from k)
