SELECT * FROM typed_stock_counts QUALIFY row_no = min(row_no) OVER (PARTITION BY productid, locationid)
