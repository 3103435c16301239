-- Weekly units per store and product by ISO year and week.
with cur as (
    select * exclude (rn) from (
        select *, row_number() over (partition by sales_id order by created_at desc) as rn
        from fact_sales) where rn = 1
),
wd as (
    select s.store_id, s.product_id, cast(isoyear(c.calendar_date) as integer) as iso_year,
           cast(weekofyear(c.calendar_date) as integer) as iso_week, min(c.calendar_date) as first_sale_date,
           cast(sum(s.quantity_sold) as bigint) as units, bool_or(c.is_holiday_season) as any_holiday
    from cur s join dim_calendar c on s.date_id = c.date_id
    where s.store_id is not null and s.product_id is not null
    group by all
),
wdp as (
    select wd.store_id, wd.product_id, wd.iso_year, wd.iso_week, wd.first_sale_date, wd.units, p.category, p.unit_cost, wd.any_holiday
    from wd left join dim_product p on wd.product_id = p.product_id
)
select * from wdp
