-- Mart totals against enriched-fact totals.
with m as (select * from mart_store_category_profitability),
e as (select * from int_sales_enriched),
r as (select * from int_returns_enriched),
s as (select * from int_shrink_enriched),
t as (select (select sum(net_sales_revenue) from m) as m_net, (select sum(net_sales_revenue) from e) as e_net,
             (select sum(refund_amount) from m) as m_ref, (select sum(refund_amount) from r) as e_ref,
             (select sum(shrink_value) from m) as m_sh, (select sum(estimated_shrink_value) from s) as e_sh)
select 'net_sales_revenue' as measure, cast(m_net as decimal(32,2)) as mart_total, cast(e_net as decimal(32,2)) as enriched_total,
       cast(m_net - e_net as decimal(33,2)) as difference from t
union all select 'refund_amount', m_ref, e_ref, m_ref - e_ref from t
union all select 'shrink_value', m_sh, e_sh, m_sh - e_sh from t
