-- Lines, units and revenue per stored channel value.
with cur as (
    select * exclude (rn) from (
        select *, row_number() over (partition by sales_id order by created_at desc) as rn
        from fact_sales) where rn = 1
)
select channel, count(*) as sales_lines, cast(sum(quantity_sold) as bigint) as units_sold,
       cast(sum(net_sales_revenue) as decimal(22,2)) as net_sales_revenue
from cur group by channel
order by net_sales_revenue desc nulls last, channel asc nulls first
