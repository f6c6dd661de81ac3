SELECT * FROM retailer_block
