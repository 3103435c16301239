-- Net revenue in flagged store-categories per fiscal year.
with feat as (select * from margin_risk_features),
sc as (
    select fiscal_year, store_id, category, margin_risk_rate, net_sales_revenue,
           1 / (1 + exp(-(20 * margin_risk_rate - 2))) as risk_probability, 0.3932 as decision_threshold
    from feat
),
scb as (
    select *, cast(risk_probability >= decision_threshold as integer) as predicted_high_margin_risk,
           case when risk_probability >= greatest(decision_threshold + 0.25, 0.75) then 'Critical'
                when risk_probability >= decision_threshold then 'High Risk'
                when risk_probability >= greatest(0.6 * decision_threshold, 0.25) then 'Watch' else 'Low' end as predicted_risk_band
    from sc
)
select fiscal_year, coalesce(sum(case when predicted_high_margin_risk = 1 then net_sales_revenue end), 0) as revenue_exposed,
       count(*) filter (where predicted_high_margin_risk = 1) as flagged_count,
       count(*) filter (where predicted_risk_band = 'Critical') as critical_count,
       sum(net_sales_revenue) as total_revenue,
       case when sum(net_sales_revenue) = 0 then null
            else coalesce(sum(case when predicted_high_margin_risk = 1 then net_sales_revenue end), 0) / sum(net_sales_revenue) end as exposed_share
from scb group by fiscal_year
