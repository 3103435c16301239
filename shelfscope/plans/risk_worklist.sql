-- Near-threshold worklist for fiscal 2024 ranked by probability.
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
),
y as (select * from scb where fiscal_year = 2024),
m as (select * from y where abs(risk_probability - decision_threshold) <= 0.10),
pick as (select * from m union all select * from y where not exists (select 1 from m))
select cast(row_number() over (order by risk_probability desc, store_id, category) as integer) as worklist_rank,
       fiscal_year, store_id, category, risk_probability, predicted_risk_band
from pick order by worklist_rank
