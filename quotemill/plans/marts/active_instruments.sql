SELECT * FROM stock_metadata WHERE is_active
