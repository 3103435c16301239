-- Products with unit margin and price band.
select product_id, category, unit_price, unit_cost,
       cast(unit_price - unit_cost as decimal(11,2)) as unit_margin,
       case when unit_price >= 100 then 'High Price' when unit_price >= 25 then 'Mid Price'
            else 'Low Price' end as price_band
from dim_product
