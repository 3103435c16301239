-- Values outside the declared lists.
select 'fact_sales' as table_name, 'channel' as column_name, cast(channel as varchar) as value, count(*) as occurrences from fact_sales where channel is not null and channel not in ('Store', 'Online', 'Drive Up', 'Same-Day Delivery') group by channel
union all
select 'fact_return' as table_name, 'channel' as column_name, cast(channel as varchar) as value, count(*) as occurrences from fact_return where channel is not null and channel not in ('Store', 'Online', 'Drive Up', 'Same-Day Delivery') group by channel
union all
select 'dim_product' as table_name, 'category' as column_name, cast(category as varchar) as value, count(*) as occurrences from dim_product where category is not null and category not in ('Apparel & Accessories', 'Beauty', 'Household Essentials', 'Food & Beverage', 'Home Furnishings & Decor', 'Hardlines') group by category
union all
select 'dim_promotion' as table_name, 'category' as column_name, cast(category as varchar) as value, count(*) as occurrences from dim_promotion where category is not null and category not in ('Apparel & Accessories', 'Beauty', 'Household Essentials', 'Food & Beverage', 'Home Furnishings & Decor', 'Hardlines', 'All Categories') group by category
union all
select 'dim_promotion' as table_name, 'channel' as column_name, cast(channel as varchar) as value, count(*) as occurrences from dim_promotion where channel is not null and channel not in ('Store', 'Online', 'Drive Up', 'Same-Day Delivery', 'All Channels') group by channel
union all
select 'dim_store' as table_name, 'risk_profile' as column_name, cast(risk_profile as varchar) as value, count(*) as occurrences from dim_store where risk_profile is not null and risk_profile not in ('Low', 'Medium', 'High') group by risk_profile
union all
select 'dim_product' as table_name, 'return_risk_level' as column_name, cast(return_risk_level as varchar) as value, count(*) as occurrences from dim_product where return_risk_level is not null and return_risk_level not in ('Low', 'Medium', 'High') group by return_risk_level
union all
select 'dim_product' as table_name, 'shrink_risk_level' as column_name, cast(shrink_risk_level as varchar) as value, count(*) as occurrences from dim_product where shrink_risk_level is not null and shrink_risk_level not in ('Low', 'Medium', 'High') group by shrink_risk_level
union all
select 'dim_supplier' as table_name, 'delay_risk_level' as column_name, cast(delay_risk_level as varchar) as value, count(*) as occurrences from dim_supplier where delay_risk_level is not null and delay_risk_level not in ('Low', 'Medium', 'High') group by delay_risk_level
union all
select 'fact_purchase_order' as table_name, 'order_status' as column_name, cast(order_status as varchar) as value, count(*) as occurrences from fact_purchase_order where order_status is not null and order_status not in ('Delivered', 'Cancelled', 'Open') group by order_status
