-- Revenue at each quarter's close, late lines and corrections.
with days as (
    select *, max(calendar_date) over (partition by fiscal_year, fiscal_quarter) + interval 1 day as closes
    from fiscal_calendar where fiscal_quarter is not null
),
versions as (select distinct sales_id, created_at, date_id, coalesce(net_sales_revenue, 0) as revenue from fact_sales),
latest as (select sales_id, max(created_at) as created_at from versions group by sales_id),
now as (
    select v.*, d.fiscal_year, d.fiscal_quarter, d.closes
    from versions v join latest l on v.sales_id is not distinct from l.sales_id and v.created_at = l.created_at
    join days d on v.date_id = d.date_id
),
earlier as (
    select n.sales_id, max(v.created_at) as created_at, arg_max(v.revenue, v.created_at) as revenue
    from now n join versions v on v.sales_id is not distinct from n.sales_id and v.created_at < n.closes
    group by n.sales_id
)
select n.fiscal_year, n.fiscal_quarter,
       cast(coalesce(sum(e.revenue), 0) as decimal(22,2)) as reported_revenue,
       count(*) filter (where e.created_at is null) as late_lines,
       cast(coalesce(sum(n.revenue) filter (where e.created_at is null), 0) as decimal(22,2)) as late_revenue,
       count(*) filter (where n.created_at > e.created_at) as corrected_lines,
       cast(coalesce(sum(n.revenue - e.revenue) filter (where n.created_at > e.created_at), 0) as decimal(22,2)) as correction_amount,
       cast(sum(n.revenue) as decimal(22,2)) as current_revenue
from now n left join earlier e on n.sales_id is not distinct from e.sales_id
group by all
