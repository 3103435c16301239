-- Quarterly KPI sheet from the executive mart, in period order.
with m as (select * from mart_executive_summary)
select fiscal_year, fiscal_quarter, total_transactions, units_sold,
       cast(round(net_sales_revenue, 2) as decimal(22,2)) as net_sales_revenue,
       cast(round(gross_margin, 2) as decimal(22,2)) as gross_margin,
       round(gross_margin_rate, 4) as gross_margin_rate,
       cast(round(refund_amount, 2) as decimal(22,2)) as refund_amount,
       cast(round(shrink_value, 2) as decimal(22,2)) as shrink_value,
       cast(round(markdown_loss, 2) as decimal(32,2)) as markdown_loss,
       cast(round(margin_at_risk, 2) as decimal(33,2)) as margin_at_risk,
       round(stockout_snapshot_rate, 4) as stockout_snapshot_rate,
       round(overstock_snapshot_rate, 4) as overstock_snapshot_rate,
       round(fulfillment_delay_rate, 4) as fulfillment_delay_rate
from m order by fiscal_year nulls last, fiscal_quarter nulls last
