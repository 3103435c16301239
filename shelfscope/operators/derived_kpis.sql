-- Discount, cost of goods sold, shrink unit rate and supplier fill rate.
with fcal as (select * from fiscal_calendar),
cur as (
    select * exclude (rn) from (
        select *, row_number() over (partition by sales_id order by created_at desc) as rn
        from fact_sales) where rn = 1
), se as (
    select s.*, f.fiscal_year, f.fiscal_quarter, st.store_name, st.region, st.store_format, p.category,
           cast(s.quantity_sold * (s.unit_price - s.final_sale_price) as decimal(22,2)) as markdown_loss
    from cur s
    left join fcal f on s.date_id = f.date_id
    left join dim_store st on s.store_id = st.store_id
    left join dim_product p on s.product_id = p.product_id
),
re as (
    select r.*, f.fiscal_year, f.fiscal_quarter, p.category,
           coalesce(r.return_condition in ('Damaged', 'Unsellable'), false) as return_loss_flag
    from (select distinct * from fact_return) r
    left join fcal f on r.date_id = f.date_id
    left join dim_product p on r.product_id = p.product_id
),
she as (
    select e.*, f.fiscal_year, f.fiscal_quarter, p.category,
           coalesce(e.shrink_reason in ('Theft', 'Organized Retail Crime'), false) as theft_related_flag
    from fact_shrink_event e
    left join fcal f on e.date_id = f.date_id
    left join dim_product p on e.product_id = p.product_id
),
ie as (
    select i.inventory_snapshot_id, i.date_id, f.fiscal_year, f.fiscal_quarter, f.fiscal_week, i.store_id,
           st.region, st.store_format, i.product_id, p.category, i.beginning_inventory_units,
           i.ending_inventory_units, i.received_units, i.sold_units, i.returned_units, i.shrink_units,
           i.beginning_inventory_units + i.received_units + i.returned_units as available_inventory_units,
           case when i.beginning_inventory_units = 0 then null
                else cast(i.sold_units as double) / i.beginning_inventory_units end as sell_through_rate,
           i.stockout_flag, i.overstock_flag,
           coalesce(i.sold_units > 0 and i.ending_inventory_units = 0, false) as hard_stockout_flag,
           i.inventory_value,
           case when i.sold_units = 0 then null
                else cast(i.ending_inventory_units as double) / i.sold_units end as weeks_of_supply_proxy,
           case when i.stockout_flag then 'Stockout Risk' when i.overstock_flag then 'Overstock Risk'
                else 'Healthy' end as inventory_health_status
    from fact_inventory_snapshot i
    left join fcal f on i.date_id = f.date_id
    left join dim_store st on i.store_id = st.store_id
    left join dim_product p on i.product_id = p.product_id
),
fe as (
    select sh.shipment_id, po.po_line_id, sh.purchase_order_id, sh.supplier_id, su.supplier_name,
           su.supplier_region, su.delay_risk_level,
           su.supplier_reliability_band,
           su.reliability_score, sh.store_id, sh.product_id, p.category, po.order_date, sh.shipped_date,
           sh.delivered_date, po.ordered_units, sh.shipped_units, sh.delivered_units,
           sh.shipped_units - sh.delivered_units as short_shipped_units, sh.delayed_flag,
           coalesce(sh.delivered_units < sh.shipped_units, false) as short_shipment_flag, sh.delay_days,
           cast(date_diff('day', po.order_date, sh.delivered_date) as integer) as actual_lead_time_days,
           cast(date_diff('day', sh.shipped_date, sh.delivered_date) as integer) as actual_transit_days,
           case when sh.delayed_flag then 'Delayed'
                when coalesce(sh.delivered_units < sh.shipped_units, false) then 'Short Shipped'
                else 'On Time / Complete' end as fulfillment_status
    from fact_shipment sh
    left join fact_purchase_order po on sh.purchase_order_id = po.purchase_order_id
    left join (select *, case when reliability_score >= 90 then 'Reliable' when reliability_score >= 80 then 'Moderate'
                           else 'Unstable' end as supplier_reliability_band from dim_supplier) su
      on sh.supplier_id = su.supplier_id
    left join dim_product p on sh.product_id = p.product_id
),
fd as (
    select fe.*, f.fiscal_year, f.fiscal_quarter, f.fiscal_week
    from fe join fcal f on fe.delivered_date = f.calendar_date
    where f.fiscal_year is not null
),
s as (select fiscal_year, category, sum(gross_revenue - net_sales_revenue) as discount_amount,
             sum(quantity_sold * unit_cost) as cogs from se group by all),
i as (select fiscal_year, category, sum(shrink_units) as sh, sum(available_inventory_units) as av from ie group by all),
f as (select fiscal_year, category, sum(delivered_units) as dl, sum(ordered_units) as od from fd group by all)
select s.fiscal_year, s.category, cast(s.discount_amount as decimal(23,2)) as discount_amount,
       cast(s.cogs as decimal(32,2)) as cost_of_goods_sold,
       case when i.av = 0 then null else cast(i.sh as double) / i.av end as shrink_unit_rate,
       case when f.od = 0 then null else cast(f.dl as double) / f.od end as supplier_fill_rate
from s
left join i on s.fiscal_year = i.fiscal_year and s.category = i.category
left join f on s.fiscal_year = f.fiscal_year and s.category = f.category
