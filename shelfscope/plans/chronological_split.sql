-- Training, test and score-only rows.
with feat as (select * from margin_risk_features),
thr as (select quantile_cont(margin_risk_rate, 0.75) as t from feat),
lab as (
    select f.*, n.margin_risk_rate as next_year_margin_risk_rate, thr.t as target_threshold_p75_margin_risk_rate,
           cast(case when n.margin_risk_rate >= thr.t then 1 when n.margin_risk_rate < thr.t then 0 end as integer) as high_margin_risk_next_year
    from feat f cross join thr
    left join feat n on n.store_id = f.store_id and n.category = f.category and n.fiscal_year = f.fiscal_year + 1
)
select fiscal_year, store_id, category,
       case when high_margin_risk_next_year is not null and fiscal_year = 2023 then 'train'
            when high_margin_risk_next_year is not null and fiscal_year = 2024 then 'test' else 'score_only' end as split
from lab
