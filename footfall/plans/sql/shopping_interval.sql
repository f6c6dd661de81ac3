SELECT customerId, shoppingInterval FROM interval_block
