-- Weekly snapshots with fiscal period, store, product, weeks of supply and health status.
with fcal as (select * from fiscal_calendar),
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
)
select * from ie
