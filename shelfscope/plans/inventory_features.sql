-- Unweighted means of the inventory mart per year, region, format and category.
with m_inv as (select * from mart_inventory_health)
select fiscal_year, region, store_format, category, avg(stockout_rate) as inventory_stockout_rate,
       avg(overstock_rate) as inventory_overstock_rate, avg(sell_through_rate) as inventory_sell_through_rate,
       avg(avg_weeks_of_supply_proxy) as avg_weeks_of_supply, avg(avg_inventory_value) as avg_inventory_value
from m_inv group by all
