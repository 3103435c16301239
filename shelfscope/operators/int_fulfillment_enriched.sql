-- Shipments joined to their order lines and suppliers, with lead time and status.
with fcal as (select * from fiscal_calendar),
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
)
select * exclude (supplier_name) from fe
