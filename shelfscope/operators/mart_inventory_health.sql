-- Per fiscal week, snapshot date, region, format and category: stock health.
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
select fiscal_year, fiscal_week, date_id, region, store_format, category,
       count(*) as snapshot_count,
       cast(sum(beginning_inventory_units) as bigint) as beginning_inventory_units,
       cast(sum(received_units) as bigint) as received_units,
       cast(sum(returned_units) as bigint) as returned_units,
       cast(sum(sold_units) as bigint) as sold_units,
       cast(sum(shrink_units) as bigint) as shrink_units,
       cast(sum(ending_inventory_units) as bigint) as ending_inventory_units,
       avg(cast(inventory_value as double)) as avg_inventory_value,
       cast(sum(inventory_value) as decimal(22,2)) as cumulative_snapshot_inventory_value,
       count(*) filter (where stockout_flag) as stockout_snapshots,
       count(*) filter (where hard_stockout_flag) as hard_stockout_snapshots,
       count(*) filter (where overstock_flag) as overstock_snapshots,
       cast(count(*) filter (where stockout_flag) as double) / count(*) as stockout_rate,
       cast(count(*) filter (where overstock_flag) as double) / count(*) as overstock_rate,
       case when sum(beginning_inventory_units) = 0 then null
            else cast(sum(sold_units) as double) / sum(beginning_inventory_units) end as sell_through_rate,
       avg(weeks_of_supply_proxy) as avg_weeks_of_supply_proxy
from ie
group by all
