SELECT * FROM scan_block
