SELECT 'InvoiceNo' AS column_name, 'string' AS data_type, count(*) - count(InvoiceNo) AS null_count, 100.0 * (count(*) - count(InvoiceNo)) / count(*) AS null_percent, count(DISTINCT InvoiceNo) AS distinct_count FROM retail_lines
UNION ALL SELECT 'StockCode', 'string', count(*) - count(StockCode), 100.0 * (count(*) - count(StockCode)) / count(*), count(DISTINCT StockCode) FROM retail_lines
UNION ALL SELECT 'Description', 'string', count(*) - count(Description), 100.0 * (count(*) - count(Description)) / count(*), count(DISTINCT Description) FROM retail_lines
UNION ALL SELECT 'Quantity', 'bigint', count(*) - count(Quantity), 100.0 * (count(*) - count(Quantity)) / count(*), count(DISTINCT Quantity) FROM retail_lines
UNION ALL SELECT 'InvoiceDate', 'timestamp_ntz', count(*) - count(InvoiceDate), 100.0 * (count(*) - count(InvoiceDate)) / count(*), count(DISTINCT InvoiceDate) FROM retail_lines
UNION ALL SELECT 'UnitPrice', 'double', count(*) - count(UnitPrice), 100.0 * (count(*) - count(UnitPrice)) / count(*), count(DISTINCT UnitPrice) FROM retail_lines
UNION ALL SELECT 'CustomerID', 'bigint', count(*) - count(CustomerID), 100.0 * (count(*) - count(CustomerID)) / count(*), count(DISTINCT CustomerID) FROM retail_lines
UNION ALL SELECT 'Country', 'string', count(*) - count(Country), 100.0 * (count(*) - count(Country)) / count(*), count(DISTINCT Country) FROM retail_lines
