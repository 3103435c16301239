-- Categories ranked within each fiscal year by leakage rate.
with m as (select * from mart_return_shrink_leakage),
g as (
    select fiscal_year, category, cast(sum(units_sold) as bigint) as units_sold,
           cast(round(sum(net_sales_revenue), 2) as decimal(32,2)) as net_sales_revenue,
           cast(round(sum(refund_amount), 2) as decimal(32,2)) as refund_amount,
           cast(round(sum(shrink_value), 2) as decimal(32,2)) as shrink_value,
           cast(round(sum(return_shrink_leakage_value), 2) as decimal(33,2)) as return_shrink_leakage_value,
           round(case when sum(net_sales_revenue) = 0 then null
                      else cast(sum(return_shrink_leakage_value) as double) / cast(sum(net_sales_revenue) as double) end, 4) as leakage_rate
    from m group by all
)
select *, cast(dense_rank() over (partition by fiscal_year order by leakage_rate desc nulls last) as integer) as leakage_rank
from g
order by fiscal_year asc nulls first, leakage_rank, category asc nulls first
