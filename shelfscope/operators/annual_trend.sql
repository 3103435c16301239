-- Executive quarters rolled up to fiscal years.
with m as (select * from mart_executive_summary)
select fiscal_year, cast(sum(total_transactions) as bigint) as total_transactions,
       cast(sum(units_sold) as bigint) as units_sold,
       cast(round(sum(net_sales_revenue), 2) as decimal(32,2)) as net_sales_revenue,
       cast(round(sum(gross_margin), 2) as decimal(32,2)) as gross_margin,
       round(case when sum(net_sales_revenue) = 0 then null
                  else cast(sum(gross_margin) as double) / cast(sum(net_sales_revenue) as double) end, 4) as gross_margin_rate,
       cast(round(sum(refund_amount), 2) as decimal(32,2)) as refund_amount,
       cast(round(sum(shrink_value), 2) as decimal(32,2)) as shrink_value,
       cast(round(sum(markdown_loss), 2) as decimal(38,2)) as markdown_loss,
       cast(round(sum(margin_at_risk), 2) as decimal(38,2)) as margin_at_risk
from m group by fiscal_year order by fiscal_year nulls last
