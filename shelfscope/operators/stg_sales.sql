-- Sales lines as read, with margin rate and markdown measures.
select sales_id, created_at, quantity_sold, net_sales_revenue,
       case when net_sales_revenue = 0 then null
            else cast(gross_margin as double) / cast(net_sales_revenue as double) end as gross_margin_rate,
       cast(unit_price - final_sale_price as decimal(11,2)) as markdown_amount_per_unit,
       cast(quantity_sold * (unit_price - final_sale_price) as decimal(22,2)) as markdown_loss
from fact_sales
