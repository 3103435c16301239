-- Per year and feature: mean, deviation and shift from the training year.
with feat as (select * from margin_risk_features),
lg as (select 'net_sales_revenue' as feature, fiscal_year, cast(net_sales_revenue as double) as value from feat union all select 'gross_margin' as feature, fiscal_year, cast(gross_margin as double) as value from feat union all select 'gross_margin_rate' as feature, fiscal_year, cast(gross_margin_rate as double) as value from feat union all select 'margin_at_risk' as feature, fiscal_year, cast(margin_at_risk as double) as value from feat union all select 'markdown_loss' as feature, fiscal_year, cast(markdown_loss as double) as value from feat union all select 'refund_amount' as feature, fiscal_year, cast(refund_amount as double) as value from feat union all select 'shrink_value' as feature, fiscal_year, cast(shrink_value as double) as value from feat union all select 'transactions' as feature, fiscal_year, cast(transactions as double) as value from feat union all select 'units_sold' as feature, fiscal_year, cast(units_sold as double) as value from feat union all select 'inventory_stockout_rate' as feature, fiscal_year, cast(inventory_stockout_rate as double) as value from feat union all select 'inventory_overstock_rate' as feature, fiscal_year, cast(inventory_overstock_rate as double) as value from feat union all select 'inventory_sell_through_rate' as feature, fiscal_year, cast(inventory_sell_through_rate as double) as value from feat union all select 'avg_weeks_of_supply' as feature, fiscal_year, cast(avg_weeks_of_supply as double) as value from feat union all select 'avg_inventory_value' as feature, fiscal_year, cast(avg_inventory_value as double) as value from feat union all select 'fulfillment_shipment_count' as feature, fiscal_year, cast(fulfillment_shipment_count as double) as value from feat union all select 'fulfillment_delay_rate' as feature, fiscal_year, cast(fulfillment_delay_rate as double) as value from feat union all select 'fulfillment_short_shipment_rate' as feature, fiscal_year, cast(fulfillment_short_shipment_rate as double) as value from feat union all select 'fulfillment_avg_delay_days' as feature, fiscal_year, cast(fulfillment_avg_delay_days as double) as value from feat union all select 'fulfillment_avg_lead_time_days' as feature, fiscal_year, cast(fulfillment_avg_lead_time_days as double) as value from feat union all select 'supplier_count' as feature, fiscal_year, cast(supplier_count as double) as value from feat union all select 'supplier_shipment_count' as feature, fiscal_year, cast(supplier_shipment_count as double) as value from feat union all select 'supplier_delay_rate' as feature, fiscal_year, cast(supplier_delay_rate as double) as value from feat union all select 'supplier_short_shipment_rate' as feature, fiscal_year, cast(supplier_short_shipment_rate as double) as value from feat union all select 'supplier_avg_delay_days' as feature, fiscal_year, cast(supplier_avg_delay_days as double) as value from feat union all select 'supplier_avg_lead_time_days' as feature, fiscal_year, cast(supplier_avg_lead_time_days as double) as value from feat union all select 'supplier_reliability_score' as feature, fiscal_year, cast(supplier_reliability_score as double) as value from feat union all select 'margin_risk_rate' as feature, fiscal_year, cast(margin_risk_rate as double) as value from feat union all select 'markdown_loss_rate' as feature, fiscal_year, cast(markdown_loss_rate as double) as value from feat union all select 'refund_rate_value' as feature, fiscal_year, cast(refund_rate_value as double) as value from feat union all select 'shrink_rate_value' as feature, fiscal_year, cast(shrink_rate_value as double) as value from feat union all select 'gross_margin_dollars_per_unit' as feature, fiscal_year, cast(gross_margin_dollars_per_unit as double) as value from feat union all select 'revenue_per_transaction' as feature, fiscal_year, cast(revenue_per_transaction as double) as value from feat union all select 'units_per_transaction' as feature, fiscal_year, cast(units_per_transaction as double) as value from feat),
st as (select feature, fiscal_year, count(*) as rows, count(value) as non_null, avg(value) as mean,
              stddev_pop(value) as std_pop from lg group by all),
b as (select feature, mean as train_mean, std_pop as train_std from st where fiscal_year = 2023)
select st.*, b.train_mean,
       case when b.train_std = 0 then null else (st.mean - b.train_mean) / b.train_std end as standardized_shift
from st left join b on st.feature = b.feature
