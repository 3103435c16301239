-- Top ten store-categories per year and measure by rate times volume.
with feat as (select * from margin_risk_features),
s as (
    select 'margin_risk' as measure, fiscal_year, store_id, category, margin_risk_rate * net_sales_revenue as score from feat
    union all select 'stockout', fiscal_year, store_id, category, inventory_stockout_rate * net_sales_revenue from feat
    union all select 'overstock', fiscal_year, store_id, category, inventory_overstock_rate * avg_inventory_value from feat
),
r as (select *, cast(row_number() over (partition by measure, fiscal_year order by score desc, store_id, category) as integer) as priority_rank
      from s where score is not null)
select measure, fiscal_year, priority_rank, store_id, category, score from r where priority_rank <= 10
