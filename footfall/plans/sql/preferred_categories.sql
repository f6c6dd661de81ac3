SELECT * FROM category_block
