-- Store-category-year feature rows.
with m_prof as (select * from mart_store_category_profitability),
m_inv as (select * from mart_inventory_health),
m_ful as (select * from mart_fulfillment_reliability),
m_sup as (select * from mart_supplier_performance),
inv as (select fiscal_year, region, store_format, category, avg(stockout_rate) as inventory_stockout_rate,
               avg(overstock_rate) as inventory_overstock_rate, avg(sell_through_rate) as inventory_sell_through_rate,
               avg(avg_weeks_of_supply_proxy) as avg_weeks_of_supply, avg(avg_inventory_value) as avg_inventory_value
        from m_inv group by all),
ful as (select fiscal_year, category, sum(shipment_count) as fulfillment_shipment_count,
               case when sum(shipment_count) = 0 then null else cast(sum(delayed_shipments) as double) / sum(shipment_count) end as fulfillment_delay_rate,
               case when sum(shipment_count) = 0 then null else cast(sum(short_shipments) as double) / sum(shipment_count) end as fulfillment_short_shipment_rate,
               avg(avg_delay_days) as fulfillment_avg_delay_days, avg(avg_actual_lead_time_days) as fulfillment_avg_lead_time_days
        from m_ful group by all),
sup as (select fiscal_year, category, count(distinct supplier_id) as supplier_count, sum(shipment_count) as supplier_shipment_count,
               case when sum(shipment_count) = 0 then null else cast(sum(delayed_shipments) as double) / sum(shipment_count) end as supplier_delay_rate,
               case when sum(shipment_count) = 0 then null else cast(sum(short_shipments) as double) / sum(shipment_count) end as supplier_short_shipment_rate,
               avg(avg_delay_days) as supplier_avg_delay_days, avg(avg_actual_lead_time_days) as supplier_avg_lead_time_days,
               avg(cast(reliability_score as double)) as supplier_reliability_score
        from m_sup group by all),
fb as (
    select p.fiscal_year, p.store_id, p.store_name, p.region, p.store_format, p.category,
           cast(p.net_sales_revenue as double) as net_sales_revenue, cast(p.gross_margin as double) as gross_margin, cast(p.gross_margin_rate as double) as gross_margin_rate, cast(p.margin_at_risk as double) as margin_at_risk, cast(p.markdown_loss as double) as markdown_loss, cast(p.refund_amount as double) as refund_amount, cast(p.shrink_value as double) as shrink_value, cast(p.transactions as double) as transactions, cast(p.units_sold as double) as units_sold,
           cast(i.inventory_stockout_rate as double) as inventory_stockout_rate, cast(i.inventory_overstock_rate as double) as inventory_overstock_rate, cast(i.inventory_sell_through_rate as double) as inventory_sell_through_rate, cast(i.avg_weeks_of_supply as double) as avg_weeks_of_supply, cast(i.avg_inventory_value as double) as avg_inventory_value,
           cast(f.fulfillment_shipment_count as double) as fulfillment_shipment_count, cast(f.fulfillment_delay_rate as double) as fulfillment_delay_rate, cast(f.fulfillment_short_shipment_rate as double) as fulfillment_short_shipment_rate, cast(f.fulfillment_avg_delay_days as double) as fulfillment_avg_delay_days, cast(f.fulfillment_avg_lead_time_days as double) as fulfillment_avg_lead_time_days,
           cast(s.supplier_count as double) as supplier_count, cast(s.supplier_shipment_count as double) as supplier_shipment_count, cast(s.supplier_delay_rate as double) as supplier_delay_rate, cast(s.supplier_short_shipment_rate as double) as supplier_short_shipment_rate, cast(s.supplier_avg_delay_days as double) as supplier_avg_delay_days, cast(s.supplier_avg_lead_time_days as double) as supplier_avg_lead_time_days, cast(s.supplier_reliability_score as double) as supplier_reliability_score
    from m_prof p
    left join inv i on p.fiscal_year = i.fiscal_year and p.region = i.region and p.store_format = i.store_format and p.category = i.category
    left join ful f on p.fiscal_year = f.fiscal_year and p.category = f.category
    left join sup s on p.fiscal_year = s.fiscal_year and p.category = s.category
    where p.net_sales_revenue > 0
),
feat as (
    select *, coalesce(case when net_sales_revenue = 0 then null else cast(margin_at_risk as double) / net_sales_revenue end, 0) as margin_risk_rate,
           coalesce(case when net_sales_revenue = 0 then null else cast(markdown_loss as double) / net_sales_revenue end, 0) as markdown_loss_rate,
           coalesce(case when net_sales_revenue = 0 then null else cast(refund_amount as double) / net_sales_revenue end, 0) as refund_rate_value,
           coalesce(case when net_sales_revenue = 0 then null else cast(shrink_value as double) / net_sales_revenue end, 0) as shrink_rate_value,
           coalesce(case when units_sold = 0 then null else cast(gross_margin as double) / units_sold end, 0) as gross_margin_dollars_per_unit,
           coalesce(case when transactions = 0 then null else cast(net_sales_revenue as double) / transactions end, 0) as revenue_per_transaction,
           coalesce(case when transactions = 0 then null else cast(units_sold as double) / transactions end, 0) as units_per_transaction
    from fb
)
select * from feat
