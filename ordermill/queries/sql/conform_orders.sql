SELECT id, customerId AS customer_id, addressId AS address_id, createdOn::DATE AS order_date,
       deliveryDate AS dispatch_time, deliveredOn AS delivery_time, createdOn AS created_on,
       (createdOn <= deliveryDate AND deliveryDate <= deliveredOn) IS NOT TRUE AS is_invalid,
       nullif(concat_ws(',', CASE WHEN createdOn IS NULL THEN 'no_creation_time' END,
                        CASE WHEN deliveryDate IS NULL THEN 'no_dispatch_time' END,
                        CASE WHEN deliveredOn IS NULL THEN 'no_delivery_time' END,
                        CASE WHEN deliveryDate < createdOn THEN 'dispatch_before_creation' END,
                        CASE WHEN deliveredOn < deliveryDate THEN 'delivery_before_dispatch' END), '') AS reject_reasons
FROM raw_orders
