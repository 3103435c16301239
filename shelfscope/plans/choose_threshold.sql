-- Threshold with the best recall above the precision floor.
with feat as (select * from margin_risk_features),
thr as (select quantile_cont(margin_risk_rate, 0.75) as t from feat),
lab as (
    select f.*, n.margin_risk_rate as next_year_margin_risk_rate, thr.t as target_threshold_p75_margin_risk_rate,
           cast(case when n.margin_risk_rate >= thr.t then 1 when n.margin_risk_rate < thr.t then 0 end as integer) as high_margin_risk_next_year
    from feat f cross join thr
    left join feat n on n.store_id = f.store_id and n.category = f.category and n.fiscal_year = f.fiscal_year + 1
),
pairs as (select least(greatest(margin_risk_rate, 0), 1) as score, high_margin_risk_next_year as label
          from lab where fiscal_year = 2024 and high_margin_risk_next_year is not null),
ps as (select score as threshold, sum(label) as pos, count(*) - sum(label) as neg from pairs group by score),
cum as (select threshold, sum(pos) over (order by threshold desc rows between unbounded preceding and current row) as tp,
               sum(neg) over (order by threshold desc rows between unbounded preceding and current row) as fp
        from ps),
curve as (
    select threshold, cast(tp as bigint) as tp, cast(fp as bigint) as fp, cast(tp as double) / (tp + fp) as precision,
           case when (select sum(label) from pairs) > 0 then cast(tp as double) / (select sum(label) from pairs) else 0 end as recall
    from cum
),
curve2 as (select *, case when precision + recall > 0 then 2 * precision * recall / (precision + recall) else 0 end as f1 from curve),
met as (select * from curve2 where precision >= 0.55 order by recall desc, f1 desc, precision desc, threshold limit 1),
best as (
    select threshold, precision, recall, f1, true as floor_met from met
    union all
    select threshold, precision, recall, f1, false from
        (select * from curve2 order by f1 desc, recall desc, precision desc, threshold limit 1)
    where not exists (select 1 from met)
)
select * from best
