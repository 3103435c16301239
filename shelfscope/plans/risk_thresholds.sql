-- Exact margin-risk-rate percentiles and the current-year flag.
with feat as (select * from margin_risk_features),
q as (select quantile_cont(margin_risk_rate, 0.5) as p50, quantile_cont(margin_risk_rate, 0.75) as p75,
             quantile_cont(margin_risk_rate, 0.9) as p90 from feat)
select fiscal_year, store_id, category, margin_risk_rate, p50, p75, p90,
       cast(margin_risk_rate >= p75 as integer) as current_high_risk
from feat cross join q
