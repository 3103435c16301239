-- Change in gross margin by price, cost, volume and range.
with p as (
    select fiscal_year as y, store_id, category, product_id, coalesce(sum(quantity_sold), 0) as q,
           coalesce(sum(net_sales_revenue), 0) as r, coalesce(sum(gross_margin), 0) as m
    from int_sales_enriched where fiscal_year is not null group by all
),
pairs as (
    select y as fiscal_year, store_id, category, product_id, 0 as q0, 0 as r0, 0 as m0, q as q1, r as r1, m as m1 from p where y in (2024, 2025)
    union all
    select y + 1, store_id, category, product_id, q, r, m, 0, 0, 0 from p where y in (2023, 2024)
),
b as (
    select fiscal_year, store_id, category, product_id, sum(q0)::double as q0, sum(r0)::double as r0, sum(m0) as m0,
           sum(q1)::double as q1, sum(r1)::double as r1, sum(m1) as m1
    from pairs group by all
)
select cast(fiscal_year as integer) as fiscal_year, store_id, category, cast(sum(m0) as decimal(22,2)) as previous_margin,
       sum(case when q0 > 0 and q1 > 0 then r1 - q1 * r0 / q0 else 0 end) as price_effect,
       sum(case when q0 > 0 and q1 > 0 then q1 * (r0 - m0) / q0 - (r1 - m1) else 0 end) as cost_effect,
       sum(case when q0 > 0 and q1 > 0 then (q1 / q0 - 1) * m0 else 0 end) as volume_effect,
       sum(case when q0 > 0 and q1 > 0 then 0 else m1::double - m0 end) as range_effect,
       cast(sum(m1) as decimal(22,2)) as current_margin
from b group by all
