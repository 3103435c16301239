-- Overall and per-year counts over the stand-in scores.
with feat as (select * from margin_risk_features),
thr as (select quantile_cont(margin_risk_rate, 0.75) as t from feat),
lab as (
    select f.*, n.margin_risk_rate as next_year_margin_risk_rate, thr.t as target_threshold_p75_margin_risk_rate,
           cast(case when n.margin_risk_rate >= thr.t then 1 when n.margin_risk_rate < thr.t then 0 end as integer) as high_margin_risk_next_year
    from feat f cross join thr
    left join feat n on n.store_id = f.store_id and n.category = f.category and n.fiscal_year = f.fiscal_year + 1
),
sc as (
    select fiscal_year, store_id, category, 1 / (1 + exp(-(20 * margin_risk_rate - 2))) as risk_probability
    from feat
),
j as (select s.*, cast(s.risk_probability >= 0.3932 as integer) as flag, l.high_margin_risk_next_year as y
      from sc s left join lab l on s.fiscal_year = l.fiscal_year and s.store_id = l.store_id and s.category = l.category)
select 'all' as scope, count(*) as rows, count(distinct store_id) as distinct_stores, count(distinct category) as distinct_categories,
       avg(risk_probability) as avg_probability, count(*) filter (where flag = 1) as flagged,
       count(y) as rows_with_outcome, count(*) - count(y) as rows_without_outcome
from j
union all
select coalesce(cast(fiscal_year as varchar), 'null'), count(*), count(distinct store_id), count(distinct category),
       avg(risk_probability), count(*) filter (where flag = 1), count(y), count(*) - count(y)
from j group by fiscal_year
