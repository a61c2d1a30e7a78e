-- Once the feed has been read, the table holds each ledger line's entry once.
SELECT DISTINCT * FROM ledger_entries
