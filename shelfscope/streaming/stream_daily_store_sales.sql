-- Daily sales totals per store over current lines.
with cur as (
    select * exclude (rn) from (
        select *, row_number() over (partition by sales_id order by created_at desc) as rn
        from fact_sales) where rn = 1
)
select date_id, store_id, count(*) as lines, cast(sum(quantity_sold) as bigint) as units,
       cast(sum(net_sales_revenue) as decimal(22,2)) as net_revenue
from cur group by date_id, store_id
