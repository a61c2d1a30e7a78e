-- Once the feed has been read, the table holds the allocation of all return lines.
SELECT * REPLACE (row_count::INTEGER AS row_count, max_row_count::INTEGER AS max_row_count) FROM round_allocation
