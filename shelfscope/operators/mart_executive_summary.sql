-- Per fiscal year and quarter: all five facts with their rates and margin at risk.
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
), ie as (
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
), fe as (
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
s as (select fiscal_year, fiscal_quarter, count(distinct transaction_id) as total_transactions,
             count(*) as sales_lines, sum(quantity_sold) as units_sold, sum(gross_revenue) as gross_revenue,
             sum(net_sales_revenue) as net_sales_revenue, sum(gross_margin) as gross_margin,
             sum(markdown_loss) as markdown_loss
      from se group by all),
r as (select fiscal_year, fiscal_quarter, count(*) as return_lines, sum(returned_units) as returned_units,
             sum(refund_amount) as refund_amount from re group by all),
sh as (select fiscal_year, fiscal_quarter, count(*) as shrink_events, sum(shrink_units) as shrink_units,
              sum(estimated_shrink_value) as shrink_value,
              count(*) filter (where investigation_flag) as investigation_events from she group by all),
i as (select fiscal_year, fiscal_quarter, count(*) as inventory_snapshots,
             avg(inventory_value) as avg_snapshot_inventory_value,
             count(*) filter (where stockout_flag) as stockout_snapshots,
             count(*) filter (where overstock_flag) as overstock_snapshots from ie group by all),
f as (select fiscal_year, fiscal_quarter, count(*) as shipment_count,
             count(*) filter (where delayed_flag) as delayed_shipments, avg(delay_days) as avg_delay_days,
             sum(short_shipped_units) as short_shipped_units from fd group by all)
select s.fiscal_year, s.fiscal_quarter, s.total_transactions, s.sales_lines,
       cast(s.units_sold as bigint) as units_sold, cast(s.gross_revenue as decimal(22,2)) as gross_revenue,
       cast(s.net_sales_revenue as decimal(22,2)) as net_sales_revenue,
       cast(s.gross_margin as decimal(22,2)) as gross_margin,
       case when s.net_sales_revenue = 0 then null
            else cast(s.gross_margin as double) / cast(s.net_sales_revenue as double) end as gross_margin_rate,
       cast(s.markdown_loss as decimal(32,2)) as markdown_loss,
       cast(coalesce(r.return_lines, 0) as bigint) as return_lines,
       cast(coalesce(r.returned_units, 0) as bigint) as returned_units,
       cast(coalesce(r.refund_amount, 0) as decimal(22,2)) as refund_amount,
       cast(s.net_sales_revenue - coalesce(r.refund_amount, 0) as decimal(23,2)) as return_adjusted_revenue,
       case when s.units_sold = 0 then null
            else cast(coalesce(r.returned_units, 0) as double) / s.units_sold end as unit_return_rate,
       cast(coalesce(sh.shrink_events, 0) as bigint) as shrink_events,
       cast(coalesce(sh.shrink_units, 0) as bigint) as shrink_units,
       cast(coalesce(sh.shrink_value, 0) as decimal(22,2)) as shrink_value,
       cast(coalesce(sh.investigation_events, 0) as bigint) as investigation_events,
       cast(s.gross_margin - coalesce(sh.shrink_value, 0) as decimal(23,2)) as shrink_adjusted_margin,
       cast(coalesce(i.inventory_snapshots, 0) as bigint) as inventory_snapshots,
       cast(coalesce(i.avg_snapshot_inventory_value, 0) as double) as avg_snapshot_inventory_value,
       cast(coalesce(i.stockout_snapshots, 0) as bigint) as stockout_snapshots,
       cast(coalesce(i.overstock_snapshots, 0) as bigint) as overstock_snapshots,
       case when i.inventory_snapshots = 0 then null
            else cast(i.stockout_snapshots as double) / i.inventory_snapshots end as stockout_snapshot_rate,
       case when i.inventory_snapshots = 0 then null
            else cast(i.overstock_snapshots as double) / i.inventory_snapshots end as overstock_snapshot_rate,
       cast(coalesce(f.shipment_count, 0) as bigint) as shipment_count,
       cast(coalesce(f.delayed_shipments, 0) as bigint) as delayed_shipments,
       cast(coalesce(f.avg_delay_days, 0) as double) as avg_delay_days,
       cast(coalesce(f.short_shipped_units, 0) as bigint) as short_shipped_units,
       case when f.shipment_count = 0 then null
            else cast(f.delayed_shipments as double) / f.shipment_count end as fulfillment_delay_rate,
       cast(coalesce(s.markdown_loss, 0) + coalesce(r.refund_amount, 0) + coalesce(sh.shrink_value, 0)
            as decimal(33,2)) as margin_at_risk
from s
left join r on s.fiscal_year = r.fiscal_year and s.fiscal_quarter = r.fiscal_quarter
left join sh on s.fiscal_year = sh.fiscal_year and s.fiscal_quarter = sh.fiscal_quarter
left join i on s.fiscal_year = i.fiscal_year and s.fiscal_quarter = i.fiscal_quarter
left join f on s.fiscal_year = f.fiscal_year and s.fiscal_quarter = f.fiscal_quarter
