-- Post-load summary of the returns with integrity counts.
with cur as (
    select * exclude (rn) from (
        select *, row_number() over (partition by sales_id order by created_at desc) as rn
        from fact_sales) where rn = 1
),
j as (select r.*, s.sales_id as sid, s.quantity_sold from fact_return r left join cur s on r.sales_id = s.sales_id)
select count(*) as row_count, count(distinct return_id) as distinct_return_ids,
       cast(sum(returned_units) as bigint) as total_returned_units, cast(sum(refund_amount) as decimal(22,2)) as total_refund,
       count(*) filter (where sid is null) as orphan_returns,
       count(*) filter (where returned_units > quantity_sold) as over_returned,
       count(*) filter (where refund_amount <= 0) as non_positive_refunds
from j
