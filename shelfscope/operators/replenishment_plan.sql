-- Purchase orders planned from weekly demand by cadence, cover and pack.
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
),
sc as (select product_id, supplier_id, count(*) as n from fact_purchase_order
       where product_id is not null and supplier_id is not null group by all),
ms as (select product_id, supplier_id from (
           select *, row_number() over (partition by product_id order by n desc, supplier_id) as rn from sc) where rn = 1),
due as (
    select w.*, case category when 'Food & Beverage' then 1 when 'Household Essentials' then 2 when 'Beauty' then 3
                               when 'Home Furnishings & Decor' then 5 else 4 end as cadence,
                case when category in ('Food & Beverage', 'Household Essentials') then 12 when category = 'Beauty' then 6 else 4 end as pack
    from wdp w
)
select d.store_id, d.product_id, d.iso_year, d.iso_week, ms.supplier_id,
       greatest(d.first_sale_date, date '2023-01-29') as order_date,
       cast(d.pack * ceil(ceil(greatest(d.units, 1) * 2) / d.pack) as bigint) as planned_units,
       greatest(d.first_sale_date, date '2023-01-29') + su.average_lead_time_days as expected_delivery_date,
       greatest(d.first_sale_date, date '2023-01-29') + su.average_lead_time_days > date '2026-01-31' as open_at_end
from due d left join ms on d.product_id = ms.product_id
left join dim_supplier su on ms.supplier_id = su.supplier_id
where d.iso_week % d.cadence = 0
