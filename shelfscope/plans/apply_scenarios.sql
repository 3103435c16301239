-- Every feature row under every what-if preset.
with feat as (select * from margin_risk_features),
presets(scenario, m_inventory_stockout_rate, m_inventory_overstock_rate, m_avg_weeks_of_supply, m_refund_rate_value, m_shrink_rate_value, m_markdown_loss_rate, m_supplier_avg_lead_time_days, m_fulfillment_avg_lead_time_days) as (values ('Inventory recovery', 0.7, 0.7, 0.7, null, null, null, null, null), ('Return reduction', null, null, null, 0.55, null, 0.75, null, null), ('Leakage reduction', null, null, null, 0.6, 0.6, 0.6, null, null), ('Supply chain improvement', null, null, null, null, null, null, 0.8, 0.85), ('Operational stress test', 1.6, 1.5, 1.5, 1.75, 2.0, 1.5, 1.2, 1.2), ('Custom', null, null, null, null, null, null, null, null)),
sr as (
    select f.fiscal_year, f.store_id, f.category, p.scenario,
           f.inventory_stockout_rate as b_inventory_stockout_rate, f.inventory_overstock_rate as b_inventory_overstock_rate, f.avg_weeks_of_supply as b_avg_weeks_of_supply, f.refund_rate_value as b_refund_rate_value, f.shrink_rate_value as b_shrink_rate_value, f.markdown_loss_rate as b_markdown_loss_rate, f.supplier_avg_lead_time_days as b_supplier_avg_lead_time_days, f.fulfillment_avg_lead_time_days as b_fulfillment_avg_lead_time_days,
           case when p.m_inventory_stockout_rate is null then f.inventory_stockout_rate else least(greatest(coalesce(f.inventory_stockout_rate, 0) * p.m_inventory_stockout_rate, 0), 1) end as a_inventory_stockout_rate, case when p.m_inventory_overstock_rate is null then f.inventory_overstock_rate else least(greatest(coalesce(f.inventory_overstock_rate, 0) * p.m_inventory_overstock_rate, 0), 1) end as a_inventory_overstock_rate, case when p.m_avg_weeks_of_supply is null then f.avg_weeks_of_supply else greatest(coalesce(f.avg_weeks_of_supply, 0) * p.m_avg_weeks_of_supply, 0) end as a_avg_weeks_of_supply, case when p.m_refund_rate_value is null then f.refund_rate_value else least(greatest(coalesce(f.refund_rate_value, 0) * p.m_refund_rate_value, 0), 1) end as a_refund_rate_value, case when p.m_shrink_rate_value is null then f.shrink_rate_value else least(greatest(coalesce(f.shrink_rate_value, 0) * p.m_shrink_rate_value, 0), 1) end as a_shrink_rate_value, case when p.m_markdown_loss_rate is null then f.markdown_loss_rate else least(greatest(coalesce(f.markdown_loss_rate, 0) * p.m_markdown_loss_rate, 0), 1) end as a_markdown_loss_rate, case when p.m_supplier_avg_lead_time_days is null then f.supplier_avg_lead_time_days else greatest(coalesce(f.supplier_avg_lead_time_days, 0) * p.m_supplier_avg_lead_time_days, 0) end as a_supplier_avg_lead_time_days, case when p.m_fulfillment_avg_lead_time_days is null then f.fulfillment_avg_lead_time_days else greatest(coalesce(f.fulfillment_avg_lead_time_days, 0) * p.m_fulfillment_avg_lead_time_days, 0) end as a_fulfillment_avg_lead_time_days
    from feat f cross join presets p
)
select fiscal_year, store_id, category, scenario, a_inventory_stockout_rate as inventory_stockout_rate, a_inventory_overstock_rate as inventory_overstock_rate, a_avg_weeks_of_supply as avg_weeks_of_supply, a_refund_rate_value as refund_rate_value, a_shrink_rate_value as shrink_rate_value, a_markdown_loss_rate as markdown_loss_rate, a_supplier_avg_lead_time_days as supplier_avg_lead_time_days, a_fulfillment_avg_lead_time_days as fulfillment_avg_lead_time_days from sr
