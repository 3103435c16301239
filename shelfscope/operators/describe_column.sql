-- Count, mean, deviation and exact quartiles of refund amounts.
select count(refund_amount) as non_null_count, avg(cast(refund_amount as double)) as mean,
       stddev_samp(cast(refund_amount as double)) as stddev, cast(min(refund_amount) as double) as min,
       quantile_cont(cast(refund_amount as double), 0.25) as p25,
       quantile_cont(cast(refund_amount as double), 0.5) as p50,
       quantile_cont(cast(refund_amount as double), 0.75) as p75,
       cast(max(refund_amount) as double) as max
from fact_return
