-- Stockout weeks during waits for late deliveries, against the usual rate.
with late as (
    select row_number() over () as n, s.supplier_id, p.category, s.store_id, s.product_id,
           s.expected_delivery_date as a, s.delivered_date as b
    from fact_shipment s left join dim_product p on s.product_id = p.product_id
    where s.delivered_date > s.expected_delivery_date
),
l as materialized (select store_id, product_id, week_start, stockout_flag from inventory_ledger),
waits as (
    select t.n, count(*) as weeks, count(*) filter (where l.stockout_flag) as stockouts
    from late t join week_calendar w on w.last_date >= t.a and w.last_date < t.b
    join l on l.store_id = t.store_id and l.product_id = t.product_id and l.week_start = w.week_start
    group by t.n
),
usual as (
    select supplier_id, category, avg(cast(stockout_flag as integer)) as rate
    from (select distinct supplier_id, category, store_id, product_id from late) p join l using (store_id, product_id)
    group by all
),
g as (
    select supplier_id, category, count(*) as late_shipments, cast(coalesce(sum(weeks), 0) as bigint) as waited_weeks,
           cast(coalesce(sum(stockouts), 0) as bigint) as stockout_weeks
    from late left join waits using (n) group by all
)
select g.*, cast(stockout_weeks as double) / nullif(waited_weeks, 0) as waiting_stockout_rate, u.rate as usual_stockout_rate
from g left join usual u on g.supplier_id is not distinct from u.supplier_id and g.category is not distinct from u.category
