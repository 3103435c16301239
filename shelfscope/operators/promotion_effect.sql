-- Units and margin per day of each promotion, against the 28 days before.
with lines as (
    select f.calendar_date as day, p.category, s.channel, s.quantity_sold, s.gross_margin
    from (select * from fact_sales qualify row_number() over (partition by sales_id order by created_at desc) = 1) s
    join fiscal_calendar f on s.date_id = f.date_id
    join dim_product p on s.product_id = p.product_id
),
spans as (
    select promotion_id, category, channel, start_date as a, end_date as b, true as own
    from dim_promotion where start_date is not null and end_date is not null
    union all
    select promotion_id, category, channel, start_date - 28, start_date - 1, false
    from dim_promotion where start_date is not null and end_date is not null
),
n as (
    select promotion_id, own, count(*) as days
    from spans join fiscal_calendar on calendar_date between a and b group by all
),
t as (
    select promotion_id, own, coalesce(sum(quantity_sold), 0)::double as units, coalesce(sum(gross_margin), 0)::double as margin
    from spans s join lines l on l.day between s.a and s.b
     and (s.category = 'All Categories' and l.category is not null or s.category = l.category)
     and (s.channel = 'All Channels' and l.channel is not null or s.channel = l.channel)
    group by all
),
d as (select n.promotion_id, n.own, n.days, coalesce(units, 0) / days as units, coalesce(margin, 0) / days as margin
      from n left join t on n.promotion_id = t.promotion_id and n.own = t.own)
select p.promotion_id, cast(coalesce(a.days, 0) as integer) as promotion_days, cast(coalesce(b.days, 0) as integer) as base_days,
       a.units as units_per_day, a.margin as margin_per_day, b.units as base_units_per_day, b.margin as base_margin_per_day,
       a.units / nullif(b.units, 0) - 1 as unit_lift, (a.margin - b.margin) * a.days as margin_effect
from dim_promotion p
left join d a on p.promotion_id = a.promotion_id and a.own
left join d b on p.promotion_id = b.promotion_id and not b.own
