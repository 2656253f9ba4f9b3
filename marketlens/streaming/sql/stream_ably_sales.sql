SELECT * FROM ably_sales_extract
