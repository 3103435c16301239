-- Returns as read, with the loss flag for damaged or unsellable goods.
select return_id, sales_id, returned_units, refund_amount, return_condition,
       coalesce(return_condition in ('Damaged', 'Unsellable'), false) as return_loss_flag
from fact_return
