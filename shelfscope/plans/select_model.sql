-- Stand-in candidates scored on fiscal 2024 and the one selected.
with feat as (select * from margin_risk_features),
thr as (select quantile_cont(margin_risk_rate, 0.75) as t from feat),
lab as (
    select f.*, n.margin_risk_rate as next_year_margin_risk_rate, thr.t as target_threshold_p75_margin_risk_rate,
           cast(case when n.margin_risk_rate >= thr.t then 1 when n.margin_risk_rate < thr.t then 0 end as integer) as high_margin_risk_next_year
    from feat f cross join thr
    left join feat n on n.store_id = f.store_id and n.category = f.category and n.fiscal_year = f.fiscal_year + 1
),
pairs0 as (select least(greatest(margin_risk_rate, 0), 1) as score, high_margin_risk_next_year as label
          from lab where fiscal_year = 2024 and high_margin_risk_next_year is not null),
ps0 as (select score as threshold, sum(label) as pos, count(*) - sum(label) as neg from pairs0 group by score),
cum0 as (select threshold, sum(pos) over (order by threshold desc rows between unbounded preceding and current row) as tp,
               sum(neg) over (order by threshold desc rows between unbounded preceding and current row) as fp from ps0),
cv0 as (select threshold, cast(tp as double) / (tp + fp) as precision,
                 case when (select sum(label) from pairs0) > 0 then cast(tp as double) / (select sum(label) from pairs0) else 0 end as recall
          from cum0),
c20 as (select *, case when precision + recall > 0 then 2 * precision * recall / (precision + recall) else 0 end as f1 from cv0),
met0 as (select * from c20 where precision >= 0.55 order by recall desc, f1 desc, precision desc, threshold limit 1),
best0 as (select threshold from met0
            union all select threshold from (select * from c20 order by f1 desc, recall desc, precision desc, threshold limit 1)
            where not exists (select 1 from met0)),
cnt0 as (select count(*) filter (where label = 0 and score >= (select threshold from best0)) as fp,
                  count(*) filter (where label = 1 and score < (select threshold from best0)) as fn,
                  count(*) filter (where label = 1 and score >= (select threshold from best0)) as tp from pairs0),
auc0 as (select coalesce(avg(case when p.score > n.score then 1.0 when p.score = n.score then 0.5 else 0.0 end), 0) as roc_auc
           from pairs0 p join pairs0 n on p.label = 1 and n.label = 0),
m0 as (select 0 as ord, 'margin_risk_rate' as candidate, (select threshold from best0) as threshold,
                case when tp + fp = 0 then 0 else cast(tp as double) / (tp + fp) end as precision,
                case when tp + fn = 0 then 0 else cast(tp as double) / (tp + fn) end as recall,
                case when 2 * tp + fp + fn = 0 then 0 else 2.0 * tp / (2 * tp + fp + fn) end as f1,
                (select roc_auc from auc0) as roc_auc
         from cnt0),pairs1 as (select least(greatest(markdown_loss_rate, 0), 1) as score, high_margin_risk_next_year as label
          from lab where fiscal_year = 2024 and high_margin_risk_next_year is not null),
ps1 as (select score as threshold, sum(label) as pos, count(*) - sum(label) as neg from pairs1 group by score),
cum1 as (select threshold, sum(pos) over (order by threshold desc rows between unbounded preceding and current row) as tp,
               sum(neg) over (order by threshold desc rows between unbounded preceding and current row) as fp from ps1),
cv1 as (select threshold, cast(tp as double) / (tp + fp) as precision,
                 case when (select sum(label) from pairs1) > 0 then cast(tp as double) / (select sum(label) from pairs1) else 0 end as recall
          from cum1),
c21 as (select *, case when precision + recall > 0 then 2 * precision * recall / (precision + recall) else 0 end as f1 from cv1),
met1 as (select * from c21 where precision >= 0.55 order by recall desc, f1 desc, precision desc, threshold limit 1),
best1 as (select threshold from met1
            union all select threshold from (select * from c21 order by f1 desc, recall desc, precision desc, threshold limit 1)
            where not exists (select 1 from met1)),
cnt1 as (select count(*) filter (where label = 0 and score >= (select threshold from best1)) as fp,
                  count(*) filter (where label = 1 and score < (select threshold from best1)) as fn,
                  count(*) filter (where label = 1 and score >= (select threshold from best1)) as tp from pairs1),
auc1 as (select coalesce(avg(case when p.score > n.score then 1.0 when p.score = n.score then 0.5 else 0.0 end), 0) as roc_auc
           from pairs1 p join pairs1 n on p.label = 1 and n.label = 0),
m1 as (select 1 as ord, 'markdown_loss_rate' as candidate, (select threshold from best1) as threshold,
                case when tp + fp = 0 then 0 else cast(tp as double) / (tp + fp) end as precision,
                case when tp + fn = 0 then 0 else cast(tp as double) / (tp + fn) end as recall,
                case when 2 * tp + fp + fn = 0 then 0 else 2.0 * tp / (2 * tp + fp + fn) end as f1,
                (select roc_auc from auc1) as roc_auc
         from cnt1),pairs2 as (select least(greatest(refund_rate_value, 0), 1) as score, high_margin_risk_next_year as label
          from lab where fiscal_year = 2024 and high_margin_risk_next_year is not null),
ps2 as (select score as threshold, sum(label) as pos, count(*) - sum(label) as neg from pairs2 group by score),
cum2 as (select threshold, sum(pos) over (order by threshold desc rows between unbounded preceding and current row) as tp,
               sum(neg) over (order by threshold desc rows between unbounded preceding and current row) as fp from ps2),
cv2 as (select threshold, cast(tp as double) / (tp + fp) as precision,
                 case when (select sum(label) from pairs2) > 0 then cast(tp as double) / (select sum(label) from pairs2) else 0 end as recall
          from cum2),
c22 as (select *, case when precision + recall > 0 then 2 * precision * recall / (precision + recall) else 0 end as f1 from cv2),
met2 as (select * from c22 where precision >= 0.55 order by recall desc, f1 desc, precision desc, threshold limit 1),
best2 as (select threshold from met2
            union all select threshold from (select * from c22 order by f1 desc, recall desc, precision desc, threshold limit 1)
            where not exists (select 1 from met2)),
cnt2 as (select count(*) filter (where label = 0 and score >= (select threshold from best2)) as fp,
                  count(*) filter (where label = 1 and score < (select threshold from best2)) as fn,
                  count(*) filter (where label = 1 and score >= (select threshold from best2)) as tp from pairs2),
auc2 as (select coalesce(avg(case when p.score > n.score then 1.0 when p.score = n.score then 0.5 else 0.0 end), 0) as roc_auc
           from pairs2 p join pairs2 n on p.label = 1 and n.label = 0),
m2 as (select 2 as ord, 'refund_rate_value' as candidate, (select threshold from best2) as threshold,
                case when tp + fp = 0 then 0 else cast(tp as double) / (tp + fp) end as precision,
                case when tp + fn = 0 then 0 else cast(tp as double) / (tp + fn) end as recall,
                case when 2 * tp + fp + fn = 0 then 0 else 2.0 * tp / (2 * tp + fp + fn) end as f1,
                (select roc_auc from auc2) as roc_auc
         from cnt2),
allm as (select * from m0 union all select * from m1 union all select * from m2),
pick as (
    select ord from allm where precision >= 0.55 order by recall desc, roc_auc desc, f1 desc, ord limit 1
),
pick2 as (
    select ord from pick
    union all select ord from (select ord from allm order by f1 desc, recall desc, roc_auc desc, ord limit 1)
    where not exists (select 1 from pick)
)
select candidate, threshold, precision, recall, f1, roc_auc, ord = (select ord from pick2) as selected
from allm
