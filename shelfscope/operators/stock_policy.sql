-- Safety stock, overstock level and opening stock per store and product.
with wk as (
    select date_id, calendar_date, is_holiday_season,
           (select min(calendar_date) from dim_calendar)
             + cast(7 * (date_diff('day', (select min(calendar_date) from dim_calendar), calendar_date) // 7) as integer) as week_start
    from dim_calendar
),
cur as (
    select * exclude (rn) from (
        select *, row_number() over (partition by sales_id order by created_at desc) as rn
        from fact_sales) where rn = 1
),
u as (
    select w.week_start, s.store_id, s.product_id, s.quantity_sold as sold, 0 as ret, 0 as shr, 0 as rec
    from cur s join wk w on s.date_id = w.date_id
    union all
    select w.week_start, r.store_id, r.product_id, 0, r.returned_units, 0, 0
    from (select distinct * from fact_return) r join wk w on r.date_id = w.date_id
    union all
    select w.week_start, e.store_id, e.product_id, 0, 0, e.shrink_units, 0
    from fact_shrink_event e join wk w on e.date_id = w.date_id
    union all
    select w.week_start, sh.store_id, sh.product_id, 0, 0, 0, sh.delivered_units
    from fact_shipment sh join wk w on sh.delivered_date = w.calendar_date
),
mv as (
    select week_start, store_id, product_id, cast(coalesce(sum(sold), 0) as bigint) as sold_units,
           cast(coalesce(sum(ret), 0) as bigint) as returned_units, cast(coalesce(sum(shr), 0) as bigint) as shrink_units,
           cast(coalesce(sum(rec), 0) as bigint) as received_units
    from u where store_id is not null and product_id is not null group by all
),
av as (
    select m.store_id, m.product_id, p.category,
           greatest(coalesce(avg(case when m.sold_units > 0 then m.sold_units end), 0.25), 0.25) as a
    from mv m left join dim_product p on m.product_id = p.product_id group by all
),
sp as (
    select store_id, product_id, a as avg_weekly_units,
           cast(greatest(1, ceil(a * case when category in ('Food & Beverage', 'Household Essentials') then 0.75
                                          when category in ('Beauty', 'Hardlines') then 1.10 else 1.25 end)) as integer) as safety_stock,
           cast(greatest(case category when 'Food & Beverage' then 18 when 'Household Essentials' then 22 when 'Beauty' then 24
                                       when 'Apparel & Accessories' then 28 when 'Hardlines' then 28
                                       when 'Home Furnishings & Decor' then 32 else 24 end,
                         ceil(a * case category when 'Food & Beverage' then 7 when 'Household Essentials' then 9 when 'Beauty' then 11
                                       when 'Apparel & Accessories' then 13 when 'Hardlines' then 13
                                       when 'Home Furnishings & Decor' then 15 else 10 end)) as integer) as overstock_level,
           a * 3 + 2 as cover_units
    from av
),
pol as (
    select store_id, product_id, avg_weekly_units, safety_stock, overstock_level,
           cast(greatest(safety_stock + 2, ceil(cover_units)) as integer) as opening_units
    from sp
)
select * from pol
